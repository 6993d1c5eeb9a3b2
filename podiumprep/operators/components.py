"""Connected components, for resolving transitive links of any depth.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). The edge count never grows, long paths halve in every iteration,
and a node's neighbours are never collected in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from podiumprep.functions.columns import explode_records
from podiumprep.operators.joins import join_lookup
from podiumprep.operators.sizing import Sized, materialize


def label_components(
    nodes_df: DataFrame, node_col: str, edges_df: DataFrame, output_col: str
) -> DataFrame:
    """Label each node with the minimum node ID in its connected component.

    ``edges_df`` must have two columns of non-null node IDs.
    """
    endpoints = [col(column) for column in edges_df.columns]
    edges = _dedupe_edges(
        edges_df.select(greatest(*endpoints), least(*endpoints)).toDF("high", "low")
    )
    while not _has_converged(edges.frame):
        edges = _small_star(_large_star(edges))
    labels = edges.reduce(lambda df: df.toDF(node_col, output_col))
    return join_lookup(nodes_df, labels, [node_col]).withColumn(
        output_col, coalesce(output_col, node_col)
    )


def link_by_shared_value(df: DataFrame, node_col: str, value_col: str) -> DataFrame:
    """Return an edge from each node to the minimum node that shares its value."""
    pairs = materialize(df.select(node_col, value_col).dropna().distinct())
    min_nodes = pairs.reduce(
        lambda pairs_df: pairs_df.groupBy(value_col).agg(
            F.min(node_col).alias("_least")
        )
    )
    return join_lookup(pairs.frame, min_nodes, [value_col]).select(node_col, "_least")


def _large_star(edges: Sized) -> Sized:
    """Replace each edge's low endpoint with its minimum neighbour, if that is smaller."""
    joined_df = join_lookup(edges.frame, _find_min_neighbours(edges, of="low"), ["low"])
    return _dedupe_edges(
        joined_df.select("high", coalesce("least", "low").alias("low"))
    )


def _small_star(edges: Sized) -> Sized:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined_df = join_lookup(
        edges.frame, _find_min_neighbours(edges, of="high"), ["high"]
    )
    high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return _dedupe_edges(
        joined_df.select(high.alias("high"), col("least").alias("low"))
    )


def _find_min_neighbours(edges: Sized, of: str) -> Sized:
    return edges.reduce(
        lambda df: df.groupBy("high").agg(F.min("low")).toDF(of, "least")
    )


def _dedupe_edges(edges_df: DataFrame) -> Sized:
    return materialize(edges_df.filter(col("high") != col("low")).distinct())


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges_df.select(
        explode_records(
            {"node": col(endpoint), "is_leaf": endpoint == "high"}
            for endpoint in ("high", "low")
        )
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        (bool_or("is_leaf") & (count("*") > 1)).alias("unsettled")
    )
    return nodes_df.filter("unsettled").isEmpty()
