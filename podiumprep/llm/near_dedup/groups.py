"""Cluster documents into near-duplicate groups.

1. Documents with identical shingle sets are collapsed into one node.
2. Nodes whose signatures match in a band share an LSH bucket.
3. Each bucket member is compared with the bucket's leader, connecting most groups in linear time.
4. Bucket members that are still not connected are compared pairwise, in tiles of bounded size.

Bucket sizes are not capped, and a bucket's full list of pairs is never materialized.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    struct,
)

from podiumprep.llm.documents import (
    DOC_KEY,
    select_with_key,
    dedupe_documents,
    text_bytes,
    exclude_documents,
)
from podiumprep.llm.execution import batched, stored
from podiumprep.llm.near_dedup.components import find_connected_components
from podiumprep.llm.near_dedup.minhash import SKETCH_SCHEMA, MinHash
from podiumprep.llm.near_dedup.tiles import (
    find_verified_edges,
    build_leader_tiles,
    build_remaining_tiles,
)


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_weight: int = 200_000
) -> DataFrame:
    """Group documents that are transitively connected by near-duplicate pairs.

    Returns one row per input row: its ``DOC_KEY``, ``doc_id``, ``n_shingles``, ``component_id``
    (the id of the group's first document) and ``kept`` (whether it is that document). A text that
    is null or has no words forms its own group. Documents without an id sort after those with
    one. Duplicate rows get the same result, and extra columns are ignored.

    ``block_weight`` is roughly half the number of shingles that a task compares at once. It does
    not affect the result.
    """
    sketch = batched(minhash.sketch, SKETCH_SCHEMA)(text_bytes()).alias("sketch")
    document = struct(*DOC_KEY, "doc_id").alias("document")
    sketches = select_with_key(docs, "doc_id", sketch).select(document, "sketch.*")
    sketches = stored(sketches, "minhash-sketches")
    shingle_sets = stored(_dedupe_shingle_sets(sketches), "minhash-sets")
    members = stored(_find_bucket_members(shingle_sets, minhash), "minhash-members")
    texts = stored(
        _get_node_texts(
            docs, shingle_sets.join(members.select("node"), "node", "semi")
        ),
        "minhash-texts",
    )

    labels = find_connected_components(
        stored(
            find_verified_edges(
                build_leader_tiles(members), shingle_sets, texts, minhash
            ),
            "minhash-links",
        )
    )
    tiles = build_remaining_tiles(
        stored(_attach_labels(members, labels), "minhash-labelled"), block_weight
    )
    new_edges = stored(
        find_verified_edges(tiles, shingle_sets, texts, minhash), "minhash-links"
    )
    if not new_edges.isEmpty():
        labels = find_connected_components(new_edges.union(labels))
    return _assign_document_components(sketches, _attach_labels(shingle_sets, labels))


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row for the first document of each near-duplicate group, with all its columns."""
    return dedupe_documents(
        exclude_documents(
            docs, near_duplicate_groups(docs, minhash).filter(~col("kept"))
        )
    )


def _dedupe_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return each distinct non-empty shingle set with its first document and a ``node`` id.

    The ids are stable only once the result is materialized.
    """
    return (
        sketches.filter(col("n_shingles") > 0)
        .groupBy("set_hash")
        .agg(F.min(struct("document", "n_shingles", "signature")).alias("first"))
        .select(monotonically_increasing_id().alias("node"), "set_hash", "first.*")
    )


def _find_bucket_members(shingle_sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the members of multi-node buckets, with each bucket's minimum node as ``leader``."""
    bucket_entries = shingle_sets.select(
        "node", "n_shingles", minhash.buckets(col("signature"))
    )
    shared_buckets = (
        bucket_entries.groupBy("bucket")
        .agg(F.min("node").alias("leader"), count("*").alias("size"))
        .filter(col("size") > 1)
        .drop("size")
    )
    # With both join sides materialized, Spark can split the skewed partition of a huge bucket.
    return bucket_entries.join(
        stored(shared_buckets, "minhash-buckets").hint("shuffle_hash"), "bucket"
    )


def _get_node_texts(docs: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Return the text of each node's first document."""
    node_doc_keys = shingle_sets.select("node", "document.*").hint("shuffle_hash")
    matched_docs = select_with_key(docs, text_bytes().alias("data")).join(
        node_doc_keys, list(DOC_KEY)
    )
    return matched_docs.dropDuplicates(list(DOC_KEY)).select("node", "data")


def _attach_labels(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    return nodes.join(labels, "node", "left").withColumn(
        "label", coalesce("label", "node")
    )


def _assign_document_components(
    sketches: DataFrame, labelled_sets: DataFrame
) -> DataFrame:
    first_doc_by_label = stored(
        labelled_sets.groupBy("label").agg(F.min("document").alias("first")),
        "minhash-groups",
    )
    first_doc_by_set = labelled_sets.join(first_doc_by_label, "label").select(
        "set_hash", "first"
    )
    first_doc = coalesce("first", "document")
    return sketches.join(first_doc_by_set, "set_hash", "left").select(
        "document.*",
        "n_shingles",
        first_doc.doc_id.alias("component_id"),
        first_doc.eqNullSafe(col("document")).alias("kept"),
    )
