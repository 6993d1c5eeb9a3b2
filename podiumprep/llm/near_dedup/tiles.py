"""Compare candidates in tiles: small groups whose left side is compared with their right side.

Tiles have one row per member: (``tile``, ``band``, ``node``, ``label``, ``left``, ``right``).
Pairs with the same label are already connected and are skipped. Pairs that match in a band before
``band`` are also skipped, since they are compared in that earlier band.
"""

from functools import cache, partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from podiumprep.llm.execution import batched, stored
from podiumprep.llm.near_dedup.minhash import MinHash

# Fixed overhead added to each member's shingle count, to limit the number of short texts per block.
_TILE_MEMBER_WEIGHT = 400


def build_leader_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per (bucket leader, member) pair, deduplicated across bands."""
    pairs = (
        members.filter(col("node") != col("leader")).select("leader", "node").distinct()
    )
    tile_members = pairs.select(
        xxhash64("leader", "node").alias("tile"),
        posexplode(array("leader", "node")).alias("side", "node"),
    )
    return tile_members.select(
        "tile",
        lit(0).alias("band"),
        "node",
        col("node").alias("label"),
        (col("side") == 0).alias("left"),
        (col("side") == 1).alias("right"),
    )


def build_remaining_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Build tiles that cover every pair of bucket members with different labels.

    Each bucket is hash-partitioned into blocks of about ``block_weight``, and a pair of blocks
    forms a tile. The component with the largest weight gets dedicated blocks, which are never
    paired with each other. The cost of a huge near-duplicate group is therefore its size times the
    number of other blocks, rather than quadratic in its size.
    """
    component_weights = members.groupBy("bucket", "label").agg(
        F.sum(col("n_shingles") + _TILE_MEMBER_WEIGHT).alias("weight")
    )
    bucket_layouts = component_weights.groupBy("bucket").agg(
        F.max(struct("weight", "label")).label.alias("main_label"),
        ceil(F.max("weight") / block_weight).alias("main_blocks"),
        ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("other_blocks"),
    )
    multi_component_buckets = stored(
        bucket_layouts.filter(col("other_blocks") > 0), "minhash-layouts"
    )

    in_main_component = col("label") == col("main_label")
    node_hash = xxhash64("node")
    main_blocks = col("main_blocks")
    other_blocks = col("other_blocks")
    block = when(
        in_main_component, other_blocks + pmod(node_hash, main_blocks)
    ).otherwise(pmod(node_hash, other_blocks))
    paired_blocks = sequence(
        lit(0),
        when(in_main_component, other_blocks).otherwise(other_blocks + main_blocks) - 1,
    )
    tile_members = members.join(multi_component_buckets, "bucket").select(
        "*", block.alias("block"), explode(paired_blocks).alias("opposite")
    )
    left_block = least("block", "opposite")
    right_block = greatest("block", "opposite")
    return tile_members.select(
        xxhash64("bucket", left_block, right_block).alias("tile"),
        "band",
        "node",
        "label",
        (col("block") == left_block).alias("left"),
        (col("block") == right_block).alias("right"),
    )


def find_verified_edges(
    tiles: DataFrame, shingle_sets: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return edges (``node``, ``other``) that connect all near duplicates paired in a tile.

    Candidates are screened by signature first, so only the texts of likely duplicates are shuffled
    to their tiles. Each tile yields fewer edges than it has members.
    """
    screen_udf = batched(
        partial(_screen_candidates, minhash),
        "array<struct<node:bigint,label:bigint,partners:array<bigint>>>",
    )
    verify_udf = batched(
        partial(_verify_candidates, minhash), "array<struct<node:bigint,other:bigint>>"
    )
    tile_member = struct("node", "label", "left", "right", "n_shingles", "signature")
    candidates = (
        tiles.join(shingle_sets.select("node", "n_shingles", "signature"), "node")
        .groupBy("tile", "band")
        .agg(collect_list(tile_member).alias("seats"))
        .filter(size("seats") > 1)
        .select("tile", inline(screen_udf("seats", "band")))
    )
    return (
        candidates.join(texts, "node")
        .groupBy("tile")
        .agg(collect_list(struct("node", "label", "partners", "data")).alias("seats"))
        .select(inline(verify_udf("seats")))
    )


def _screen_candidates(
    minhash: MinHash, seats: list[dict], band: int
) -> list[tuple[int, int, list[int]]]:
    """Return the tile members (``seats``) that have a likely duplicate in the tile.

    Each candidate pair is recorded once, in the partner list of one of its two members.
    """
    nodes, labels, sizes, is_left, is_right = (
        np.array([member[field] for member in seats])
        for field in ("node", "label", "n_shingles", "left", "right")
    )
    signatures = minhash.minima([member["signature"] for member in seats])
    partners: dict[int, list[int]] = {}
    is_candidate = np.zeros(len(seats), bool)
    for i in np.flatnonzero(is_left):
        min_sizes = np.minimum(sizes, sizes[i])
        max_sizes = np.maximum(sizes, sizes[i])
        is_eligible = (labels != labels[i]) & (
            100 * min_sizes >= minhash.min_percent * max_sizes
        )
        is_mirrored_pair = is_left & is_right[i] & (nodes < nodes[i])
        partner_indices = np.flatnonzero(is_right & is_eligible & ~is_mirrored_pair)
        if not len(partner_indices):
            continue
        hash_matches = (signatures[partner_indices] == signatures[i]).reshape(
            -1, minhash.bands, minhash.rows
        )
        is_similar = hash_matches.sum(axis=(1, 2)) >= minhash.min_agreement
        partner_indices = partner_indices[is_similar][
            ~hash_matches[is_similar, :band].all(axis=2).any(axis=1)
        ]
        if len(partner_indices):
            partners[i] = nodes[partner_indices].tolist()
            is_candidate[i] = is_candidate[partner_indices] = True
    return [
        (nodes[i], labels[i], partners.get(i, [])) for i in np.flatnonzero(is_candidate)
    ]


def _verify_candidates(minhash: MinHash, seats: list[dict]) -> list[tuple[int, int]]:
    """Verify candidate pairs on their full shingle sets, using union-find to skip connected pairs."""
    members_by_node = {member["node"]: member for member in seats}
    get_shingles = cache(lambda node: minhash.shingles(members_by_node[node]["data"]))
    parent = {member["label"]: member["label"] for member in seats}

    def find_root(node: int) -> int:
        label = members_by_node[node]["label"]
        while parent[label] != label:
            parent[label] = label = parent[parent[label]]
        return label

    edges = []
    for member in seats:
        node = member["node"]
        for partner in member["partners"]:
            if find_root(node) != find_root(partner) and minhash.are_near(
                get_shingles(node), get_shingles(partner)
            ):
                parent[find_root(node)] = find_root(partner)
                edges.append((node, partner))
    return edges
