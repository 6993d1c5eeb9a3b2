from collections import defaultdict
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from podiumprep.llm import line_dedup
from podiumprep.llm.line_dedup import LineIndex, LineDedupConfig, dedupe_lines
from podiumprep.llm.line_runs import LineRuns
from podiumprep.session import temporary_settings
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    assert_extra_columns_unchanged,
    create_documents_df,
    distinct_in_corpus_order,
)
from tests.support import failing_commits, frame, physical_plan

FOOTER = "All rights are reserved by the made-up publisher."
INFREQUENT_LINE = "This line is long enough, but too few documents hold it."
CORPUS = [
    *(Doc(n, f"own line {n}\n{FOOTER}\n\n{'é' * 39}\n{'ö' * 40}\n") for n in range(12)),
    *(Doc(20 + n, f"{INFREQUENT_LINE}\n{INFREQUENT_LINE}") for n in (0, 1, 2, 3, 3)),
    Doc(30, f" \t{FOOTER.upper()}\r\n{'Ö' * 40}\n{FOOTER} "),
    Doc(31, FOOTER),
    Doc(9500, f"{FOOTER}\nthe last holder keeps both\n{FOOTER}"),
    Doc(None, "ö" * 40),
    *EDGE_CASE_DOCS,
]


def brute_force_line_dedup(ordered_docs, min_docs=5):
    def normalize(line):
        return line.strip(" \t\n\x0b\x0c\r").encode().lower().decode()

    docs_by_line = defaultdict(list)
    for doc in ordered_docs:
        for line in set(map(normalize, doc[1].split("\n"))):
            docs_by_line[line].append(doc)

    def should_keep(line, doc):
        return (
            len(line) < 40
            or len(docs_by_line[line]) < min_docs
            or docs_by_line[line][-1] == doc
        )

    return {
        d: [line for line in d[1].split("\n") if should_keep(normalize(line), d)]
        for d in ordered_docs
    }


@pytest.mark.parametrize("batches", [1, 4])
def test_matches_brute_force_for_any_batch_count(spark, batches):
    docs_df = create_documents_df(spark, CORPUS)
    expected = brute_force_line_dedup(distinct_in_corpus_order(docs_df))
    rows = dedupe_lines(
        docs_df.withColumn("original", docs_df.text), batches=batches
    ).collect()
    assert len(rows) == len(CORPUS)
    for row in rows:
        expected_lines = expected[row.doc_id, row.original or ""]
        assert row.text == (None if row.original is None else "\n".join(expected_lines))
        assert row.n_lines == (row.original or "").count("\n") + 1
        assert row.n_dropped == row.n_lines - len(expected_lines)
    assert_extra_columns_unchanged(rows)


def test_empty_table(spark):
    assert dedupe_lines(create_documents_df(spark, [])).collect() == []


def test_runs_cap_docs_per_line_and_merge_and_join_without_shuffle(spark, tmp_path):
    runs = LineRuns(spark, str(tmp_path), buckets=2, holders_per_line=2)
    schema = "line binary, doc_rank bigint, text_hash bigint"
    even_run, odd_run = (
        runs.write(runs.run_of(frame(spark, [(b"hot", n, 0) for n in ids], schema)))
        for ids in (range(0, 1000, 2), range(1, 1000, 2))
    )
    merged_df = runs.merged([even_run, odd_run])
    joined_df = runs.with_earlier_holders(even_run, [odd_run, odd_run])
    assert "Exchange" not in physical_plan(merged_df) + physical_plan(joined_df)
    assert [sorted(row.holders) for row in merged_df.collect()] == [
        [(998, 0), (999, 0)]
    ]
    assert [sorted(row.earlier) for row in joined_df.collect()] == [
        [(997, 0), (999, 0)]
    ]


def test_index_handles_out_of_order_ids_failed_commits_and_compaction(spark, tmp_path):
    config = LineDedupConfig(min_docs=3)
    batches = [
        [Doc(5, FOOTER), Doc(6, INFREQUENT_LINE)],
        [Doc(9, FOOTER), Doc(5, FOOTER)],
    ]
    batches.append([Doc(1, FOOTER), Doc(2, INFREQUENT_LINE)])

    def open_index():
        return LineIndex(spark, str(tmp_path), config, fan_out=2)

    decisions = [open_index().add(create_documents_df(spark, batches[0]), 1)]
    with failing_commits(), pytest.raises(OSError):
        open_index().add(create_documents_df(spark, [Doc(99, FOOTER)]), 2)
    decisions.append(open_index().add(create_documents_df(spark, batches[1]), 2))
    assert list(map(len, open_index().levels())) == [0, 1]
    open_index().add(create_documents_df(spark, batches[2]), 3)
    decisions.append(open_index().add(create_documents_df(spark, batches[2]), 3))
    assert list(map(len, open_index().levels())) == [1, 1]

    assert [row.doc_rank for row in decisions[2].revoked.collect()] == [5]
    cleaned_df = open_index().clean(
        create_documents_df(spark, sum(batches, [])), *decisions
    )
    texts = dict(cleaned_df.select("doc_id", "text").collect())
    assert texts == {1: "", 2: INFREQUENT_LINE, 5: "", 6: INFREQUENT_LINE, 9: FOOTER}
    for file in Path(tmp_path, "runs").rglob("*.parquet"):
        hashes = pq.read_table(file)["line"].to_pylist()
        assert hashes == sorted(hashes)
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]
    with pytest.raises(ValueError, match="expects batch 4"):
        open_index().add(create_documents_df(spark, []), 6)
    with pytest.raises(ValueError, match="rule"):
        LineIndex(spark, str(tmp_path)).add(create_documents_df(spark, []), 4)


def test_hashes_texts_once_and_sizes_index_by_line_count(spark):
    with (
        temporary_settings(spark, {"spark.sql.shuffle.partitions": "601"}),
        patch.object(line_dedup, "stored", wraps=line_dedup.stored) as stored_spy,
        patch.object(line_dedup, "LineRuns", wraps=LineRuns) as line_runs_spy,
    ):
        dedupe_lines(create_documents_df(spark, CORPUS), batches=2)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "601"
    plans = [physical_plan(call.args[0]) for call in stored_spy.call_args_list]
    assert "".join(plans).count("EvalPython") == 1
    assert "xxhash64" not in plans[0].partition("Generate")[0]
    assert {call.args[2] for call in line_runs_spy.call_args_list} == {
        spark.sparkContext.defaultParallelism
    }
