import re
from collections import Counter

import numpy as np
import pytest

from podiumprep.llm.quality import assess_quality
from podiumprep.llm.quality.mcd import McdEstimator, chi_square_quantile
from podiumprep.llm.quality.statistics import compute_text_statistics
from tests.llm.corpus import EDGE_CASE_DOCS, Doc, create_documents_df, generate_text
from tests.support import frame, physical_plan

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_quality_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_brute_force(spark):
    rng = np.random.default_rng(0)
    tokens = ["a ", "a ", "a ", "b\n", "b\n", "A\t", "<é> ", " \n", "a\r\n"]
    texts = ["".join(rng.choice(tokens, size)) for size in range(80)]
    docs = [
        *(Doc(n, text) for n, text in enumerate(texts)),
        Doc(99, "ho " * 50_000),
        *EDGE_CASE_DOCS,
    ]
    docs_df = create_documents_df(spark, docs)
    stats_df = compute_text_statistics(
        docs_df.withColumn("original", docs_df.text), "original"
    )
    assert not re.search("Python|Arrow|Pandas", physical_plan(stats_df))
    for row in stats_df.select("original", *COUNT_COLUMNS).collect():
        assert row[1:] == brute_force_quality_counts(row.original or "")


def test_chi_square_quantiles_match_published_tables():
    quantiles = [
        chi_square_quantile(*case) for case in [(0.95, 1), (0.5, 6), (0.999, 10)]
    ]
    assert quantiles == pytest.approx([3.841, 5.348, 29.588], abs=1e-3)


def test_mcd_is_robust_to_20_percent_outliers_and_degenerate_groups(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[400.0, 360.0], [360.0, 400.0]])
    inliers = rng.multivariate_normal([50, -20], covariance, 4000)
    # Multivariate outliers: within the normal range on each axis, but far off the correlation line.
    outliers = rng.normal([80, -50], 1, (1000, 2))
    groups = {
        "clean": inliers,
        "spoilt": [*inliers, *outliers],
        "tied": [[3, 4]] * 9,
        None: [[1, 2]],
    }
    rows = [
        (name, list(map(float, point)))
        for name, group in groups.items()
        for point in group
    ]
    points_df = frame(spark, rows, "name string, vector array<double>")
    mcd = McdEstimator(["name"], 2, tolerance=1e-3)
    estimates = mcd.fit(points_df)
    fitted = {row.name: row for row in estimates.frame.collect()}

    scatter = np.linalg.inv(np.reshape(fitted["clean"].precision, (2, 2)))
    assert scatter == pytest.approx(covariance, rel=0.1)
    assert fitted["clean"].log_det == pytest.approx(np.linalg.slogdet(scatter)[1])
    assert fitted["spoilt"].center == pytest.approx([50, -20], abs=1.5)
    assert fitted["tied"].precision == pytest.approx([1, 0, 0, 1])
    assert fitted[None].center == pytest.approx([1, 2])
    outlier_counts_df = (
        mcd.with_distance(points_df, estimates)
        .where("distance > 30")
        .groupBy("name")
        .count()
    )
    assert dict(outlier_counts_df.collect()) == {"spoilt": 1000}


def test_mcd_fit_builds_no_bloom_filters_and_shuffles_twice_per_step(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(2)
    rows = [(n % 3, rng.normal(0, 20, 2).tolist()) for n in range(300)]
    frame(spark, rows, "name int, vector array<double>").write.parquet(
        f"{tmp_path}/points"
    )
    points_df = spark.read.parquet(f"{tmp_path}/points").where("name > 0")
    plans = []
    original_checkpoint = type(points_df).checkpoint

    def record_plan_and_checkpoint(df):
        plans.append(physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(type(points_df), "checkpoint", record_plan_and_checkpoint)
    assert (
        McdEstimator(["name"], 2, tolerance=0, max_steps=4).fit(points_df).frame.count()
        == 2
    )
    assert not any("might_contain" in plan for plan in plans)
    step_plans = [plan for plan in plans if "LOG2" in plan]
    assert [plan.count("Exchange hashpartitioning") for plan in step_plans] == [2] * 4


def test_low_quality_text_is_rejected_only_when_an_outlier_for_its_source(spark):
    def make_table_text(seed):
        return generate_text(seed).replace(" ", " | ")

    # Synthetic low-quality text: a navigation menu, all caps, excess symbols and an overlong word.
    bad_texts = [
        make_table_text(0),
        generate_text(1).upper(),
        generate_text(2).replace(" ", "$$$ "),
        "x" * 900 + generate_text(3, 12),
    ]
    docs = [
        *(Doc(n, text) for n, text in enumerate(bad_texts)),
        *(Doc(100 + n, generate_text(n, 15 + 9 * n).capitalize()) for n in range(40)),
        *(Doc(200 + n, make_table_text(n), source="tables") for n in range(20)),
        *(Doc(300 + n, generate_text("copied")) for n in range(25)),
        Doc(400, generate_text(0, 9)),
        Doc(
            401,
            f"{generate_text('twice', 5)} {generate_text(1, 40)} {generate_text('twice', 5)}",
        ),
        Doc(
            402,
            f"{generate_text('twice', 5)} {generate_text(1, 39)} {generate_text('twice', 5)}",
        ),
        *EDGE_CASE_DOCS,
    ]
    results = assess_quality(create_documents_df(spark, docs)).collect()
    assert len(results) == len(docs)
    base_failed_ids = {row.doc_id for row in results if row.base_failed}
    assert base_failed_ids == {400, 402, 9000, 9001, 9002, 9003, 9004, None}
    assert {
        row.doc_id for row in results if row.kept is not True
    } == base_failed_ids | {0, 1, 2, 3}
    assert all((row.distance is None) == row.base_failed for row in results)


def test_empty_table(spark):
    assert assess_quality(create_documents_df(spark, [])).collect() == []
