import math
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from podiumprep.llm.mixing import MixtureConfig, mix_sources, compute_smoothed_weights
from podiumprep.session import checkpoint, temporary_settings
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    assert_extra_columns_unchanged,
    create_documents_df,
    generate_text,
)
from tests.support import frame, physical_plan

# With these weights, ordering by deadline alone would put the first source blocks ahead of its share.
WEIGHTS = {"big": 10, "c": 3, "d": 2, "e": 1, "f": 1, "g": 1, "h": 1, None: 1}


def simulate_edf_schedule(weights, n_slots):
    """Simulate earliest-deadline-first scheduling of released blocks and return each slot's source."""
    shares = {
        name: Fraction(weight, sum(weights.values()))
        for name, weight in weights.items()
    }
    block_counts, schedule = Counter(), []
    for slot in range(n_slots):
        ready = [
            name
            for name in shares
            if math.floor(block_counts[name] / shares[name]) <= slot
        ]
        next_source = min(
            ready, key=lambda n: (math.ceil((block_counts[n] + 1) / shares[n]), n or "")
        )
        block_counts[next_source] += 1
        schedule.append(next_source)
        assert all(
            abs(block_counts[name] - shares[name] * (slot + 1)) < 1 for name in shares
        )
    return schedule


def collect_mixture(spark, docs, weights, **config_kwargs):
    weights_df = frame(spark, list(weights.items()), "source string, weight double")
    result_df = mix_sources(
        create_documents_df(spark, docs), weights_df, MixtureConfig(**config_kwargs)
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", physical_plan(result_df)
    )
    return result_df.orderBy("slot", "offset").collect()


def count_first_epoch_texts(chunks):
    texts_by_source = defaultdict(list)
    for chunk in chunks:
        if chunk.epoch == 0:
            texts = texts_by_source[chunk.source]
            texts.append(
                (
                    chunk.doc_id,
                    (texts.pop()[1] if chunk.start else "") + (chunk.text or ""),
                )
            )
    return Counter(sum(texts_by_source.values(), []))


def assert_within_one_block(chunks, weights):
    """Assert that every source stays within one block of its share.

    This holds if and only if each block is scheduled in its ``[release, deadline)`` window.
    """
    total = sum(map(Fraction, weights.values()))
    block_counts = Counter()
    for chunk in {(chunk.slot, chunk.source): chunk for chunk in chunks}.values():
        share = Fraction(weights[chunk.source]) / total
        block = block_counts[chunk.source]
        release = math.floor(block / share)
        deadline = math.ceil((block + 1) / share)
        assert release == chunk.release <= chunk.slot < chunk.deadline == deadline
        assert math.isclose(chunk.weight, share, rel_tol=1e-12)
        block_counts[chunk.source] += 1
    assert block_counts.keys() == weights.keys()


def test_schedule_matches_simulation_and_blocks_are_full(spark):
    sizes = {**dict.fromkeys(WEIGHTS, 4), "big": 70, "c": 1}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    docs = [
        Doc(n, generate_text(n, 5 + n % 50), source=source)
        for n, source in enumerate(sources)
    ]
    chunks = collect_mixture(spark, docs, WEIGHTS, block_chars=100, max_epochs=100)

    blocks = defaultdict(list)
    for chunk in chunks:
        assert chunk.offset == sum(previous.length for previous in blocks[chunk.slot])
        assert chunk.release <= chunk.slot < chunk.deadline
        assert chunk.weight == WEIGHTS[chunk.source] / 20
        blocks[chunk.slot].append(chunk)
    assert list(blocks) == list(range(len(blocks))) and len(blocks) > 160
    assert {sum(chunk.length for chunk in block) for block in blocks.values()} == {100}
    actual_sources = [{chunk.source for chunk in block} for block in blocks.values()]
    assert actual_sources == [
        {source} for source in simulate_edf_schedule(WEIGHTS, len(blocks))
    ]
    assert count_first_epoch_texts(chunks) == Counter(doc[:2] for doc in docs)
    assert_extra_columns_unchanged(chunks, but=("start", "weight"))


def test_handles_edge_case_rows_rare_sources_and_max_epochs(spark):
    rare_docs = [Doc(n, generate_text(n), source=f"rare {n}") for n in range(5)]
    excluded_docs = [
        Doc(50, "left out", source="zero"),
        Doc(51, "left out", source="unlisted"),
    ]
    weights = {
        "web": 50,
        None: 50,
        "zero": 0,
        "absent": 9,
        **{doc.source: 0.1 for doc in rare_docs},
    }
    chunks = collect_mixture(
        spark, [*EDGE_CASE_DOCS, *rare_docs, *excluded_docs], weights, max_epochs=2
    )
    expected_texts = {
        (doc.doc_id, doc.text or "") for doc in [*EDGE_CASE_DOCS, *rare_docs]
    }
    assert count_first_epoch_texts(chunks) == Counter(expected_texts)
    assert {chunk.epoch for chunk in chunks} == {0, 1}
    actual_weights = {
        chunk.source: chunk.weight for chunk in chunks if chunk.doc_id in range(5)
    }
    assert actual_weights == pytest.approx(
        {doc.source: 0.1 / 100.5 for doc in rare_docs}, rel=1e-12
    )


def test_respects_weights_with_thousands_of_sources(spark):
    weights = {"hot": 3000, **{f"tail {n}": 1 + n % 2 for n in range(4000)}}
    docs = [
        Doc(n, "x" * (8 * weights[name] - 1), source=name)
        for n, name in enumerate(weights)
    ]
    chunks = collect_mixture(spark, docs, weights, block_chars=4)
    assert [chunk.slot for chunk in chunks] == list(range(18_000))
    assert_within_one_block(chunks, weights)


def test_shares_do_not_drift_from_the_given_weights(spark):
    weights = {"a": math.pi, "b": math.e, "c": math.sqrt(2), "d": 0.003}
    docs = [
        Doc(n, "x" * int(5000 * weights[s]), source=s) for n, s in enumerate(weights)
    ]
    chunks = collect_mixture(spark, docs, weights, block_chars=2)
    assert {chunk.slot for chunk in chunks} == set(range(chunks[-1].slot + 1))
    assert chunks[-1].slot > 18_000
    assert_within_one_block(chunks, weights)


def test_skips_empty_slots_for_tiny_weight(spark):
    weights = {"web": 1, "minute": 2**-40}
    docs = [Doc(1, generate_text(1)), Doc(2, generate_text(2), source="minute")]
    chunks = collect_mixture(spark, docs, weights, block_chars=50)
    assert count_first_epoch_texts(chunks) == Counter(doc[:2] for doc in docs)
    assert_within_one_block(chunks, weights)
    with pytest.raises(ValueError, match="too small"):
        collect_mixture(spark, docs, {"web": 1, "minute": 1e-30})


def test_texts_are_shuffled_once(spark):
    docs_df = checkpoint(create_documents_df(spark, EDGE_CASE_DOCS))
    plan = physical_plan(mix_sources(docs_df, compute_smoothed_weights(docs_df)))
    assert "Exchange" not in plan.partition("SortMergeJoin")[0]


def test_few_sources_use_single_partition_and_no_bloom_filter(spark):
    docs_df = create_documents_df(
        spark, [Doc(n, generate_text(n), source=f"site{n % 3}") for n in range(30)]
    )
    weights_df = compute_smoothed_weights(docs_df)
    # Lower the scan size threshold so that Spark considers runtime Bloom filters for this corpus.
    threshold_key = (
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold"
    )
    with temporary_settings(spark, {threshold_key: "100kb"}):
        assert "might_contain" not in physical_plan(mix_sources(docs_df, weights_df))
    assert weights_df.rdd.getNumPartitions() == 1


def test_smoothing_upweights_small_sources(spark):
    docs_df = create_documents_df(spark, [Doc(1, "x" * 99), Doc(2, "abc", source=None)])
    assert dict(
        compute_smoothed_weights(docs_df, 0.5, max_lift=math.inf).collect()
    ) == {"web": 10, None: 2}
    assert dict(compute_smoothed_weights(docs_df, 0.5, max_lift=2.5).collect()) == {
        "web": 10,
        None: 1,
    }


def test_tiny_source_maintains_smoothed_weight_through_last_slot(spark):
    rows = [
        *(Doc(n, generate_text(n, 20)) for n in range(400)),
        Doc(400, generate_text(400, 20), source="tiny"),
    ]
    docs_df = create_documents_df(spark, rows)
    chunks_df = mix_sources(
        docs_df, compute_smoothed_weights(docs_df), MixtureConfig(block_chars=20)
    )
    blocks = sorted(chunks_df.select("slot", "source", "weight").distinct().collect())
    assert [block.slot for block in blocks] == list(range(len(blocks)))
    weights = {block.source: block.weight for block in blocks}
    block_counts = Counter()
    for n_slots, block in enumerate(blocks, start=1):
        block_counts[block.source] += 1
        assert all(
            abs(block_counts[name] - weight * n_slots) < 1
            for name, weight in weights.items()
        )


def test_empty_table(spark):
    assert collect_mixture(spark, [], WEIGHTS) == []
