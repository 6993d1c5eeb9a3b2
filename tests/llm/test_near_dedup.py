import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from podiumprep.llm.near_dedup import MinHash, near_duplicate_groups
from podiumprep.llm.near_dedup.components import find_connected_components
from podiumprep.llm.near_dedup.tiles import build_remaining_tiles
from podiumprep.operators.sizing import MAX_SMALL_BYTES_SETTING
from podiumprep.session import temporary_settings
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    create_documents_df,
    distinct_in_corpus_order,
    generate_text,
)
from tests.support import frame


def brute_force_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def shingles(text, size):
    words = text.encode().lower().split()
    starts = range(max(len(words) - size + 1, 1)) if words else ()
    return {tuple(words[start : start + size]) for start in starts}


def make_numbered_words(prefix, start, end):
    return " ".join(f"{prefix}{number}" for number in range(start, end))


def apply_random_edits(text, seed, num_edits):
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


CORPUS = [
    # Threshold boundary: docs 1 and 2 share 80 of 100 bigrams, docs 3 and 4 share 79.
    Doc(1, make_numbered_words("a", 0, 101)),
    Doc(2, make_numbered_words("a", 0, 81)),
    Doc(3, make_numbered_words("b", 0, 101)),
    Doc(4, make_numbered_words("b", 0, 80)),
    Doc(5, "SINGLE"),
    Doc(6, "Ärger im\tHaus"),
    Doc(7, "ärger im haus"),
    Doc(8, " Ärger  IM\nhaus "),
    Doc(9, generate_text("no id")),
    *(
        Doc(120 - n, make_numbered_words("chain", 8 * n, 8 * n + 100))
        for n in range(20)
    ),
    *(Doc(200 + n, generate_text("copied")) for n in range(30)),
    # A cluster where most pairs share an LSH bucket but only some meet the similarity threshold.
    *(
        Doc(300 + n, apply_random_edits(generate_text("cloud", 100), n, 3 + n % 2))
        for n in range(60)
    ),
    *(Doc(400 + n, generate_text(n)) for n in range(20)),
    *EDGE_CASE_DOCS,
]


@pytest.mark.parametrize(
    ("size", "percent", "block_weight"), [(2, 80, 6000), (5, 62, 200_000)]
)
def test_near_duplicate_groups_match_brute_force(spark, size, percent, block_weight):
    docs_df = create_documents_df(spark, CORPUS)
    ordered_docs = distinct_in_corpus_order(docs_df)
    shingle_sets = [shingles(text, size) for _, text in ordered_docs]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]
    roots = brute_force_components(range(len(shingle_sets)), edges)
    minhash = MinHash(
        size, percent, **({} if percent == 80 else {"bands": 64, "rows": 3})
    )
    groups_df = near_duplicate_groups(docs_df, minhash, block_weight)
    indices = [ordered_docs.index((doc.doc_id, doc.text or "")) for doc in CORPUS]
    expected = [
        (
            ordered_docs[n][0],
            len(shingle_sets[n]),
            ordered_docs[roots[n]][0],
            roots[n] == n,
        )
        for n in indices
    ]
    rows = groups_df.select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(expected, key=repr)
    assert (
        1
        < len({row.component_id for row in rows if 300 <= (row.doc_id or 0) < 360})
        < 60
    )


def test_empty_table(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_minhash_estimates_jaccard_similarity_with_binomial_variance():
    minhash = MinHash(shingle_words=1)
    estimates = []
    for trial in range(200):
        texts = make_numbered_words(f"{trial}w", 0, 90), make_numbered_words(
            f"{trial}w", 10, 100
        )
        signature_a, signature_b = minhash.minima(
            [minhash.sketch(text.encode())[2] for text in texts]
        )
        estimates.append((signature_a == signature_b).mean())
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)
    assert np.std(estimates) == pytest.approx((0.8 * 0.2 / 200) ** 0.5, rel=0.2)
    assert 0.6 * 200 < minhash.min_agreement < min(estimates) * 200


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((300, leaf) for leaf in range(200, 260))]
    edges += [tuple(rng.sample(range(400, 500), 2)) for _ in range(70)]
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    noisy_edges_df = frame(
        spark, [*edges, *edges[:5], (7, 7), (None, 3)], "node bigint, other bigint"
    )
    assert dict(find_connected_components(noisy_edges_df).collect()) == expected


def test_small_graph_is_shuffled_once_regardless_of_iteration_count(spark):
    path_df = spark.range(63, numPartitions=2).selectExpr(
        "id AS node", "id + 1 AS other"
    )
    sc, num_partitions = spark.sparkContext, 50
    sc.setLocalProperty("spark.jobGroup.id", "small graph")
    try:
        with temporary_settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            assert dict(find_connected_components(path_df).collect()) == dict.fromkeys(
                range(64), 0
            )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("small graph"))
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    assert (
        num_partitions
        < sum(stage.numCompletedTasks for stage in stages if stage)
        < 2 * num_partitions
    )


@pytest.mark.parametrize("small_bytes", [0, 1000], ids=["stays large", "becomes small"])
def test_large_graph_components_have_bounded_plan_size_estimate(spark, small_bytes):
    edges = [*zip(range(8), range(1, 9)), *combinations(range(20, 32), 2)]
    edges += [(50, leaf) for leaf in range(40, 45)]
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    noisy_edges_df = frame(
        spark, [*edges, *edges[:5], (7, 7), (None, 3)], "node bigint, other bigint"
    )
    with temporary_settings(spark, {MAX_SMALL_BYTES_SETTING: str(small_bytes)}):
        labels_df = find_connected_components(noisy_edges_df)
    assert sorted(labels_df.collect()) == sorted(expected.items())
    assert labels_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**20


def test_tiling_large_connected_bucket_scales_linearly(spark):
    members_df = spark.range(5000).select(
        lit(1).alias("bucket"),
        lit(0).alias("band"),
        col("id").alias("node"),
        least("id", lit(2)).alias("label"),
        lit(100).alias("n_shingles"),
    )
    tile_sizes_df = (
        build_remaining_tiles(members_df, block_weight=50_000).groupBy("tile").count()
    )
    total_rows, max_tile_size = tile_sizes_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows < 5200 and max_tile_size < 150
