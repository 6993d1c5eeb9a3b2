"""Connected components by alternating large-star and small-star (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from podiumprep.operators.joins import join_lookup
from podiumprep.operators.sizing import Sized, materialize, measure
from podiumprep.session import checkpoint, stored


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the minimum node of its connected component as ``label``.

    ``edges`` has columns ``node`` and ``other``. Iterates, without a limit, until every component
    is a star centred on its minimum node. In a large graph, neighbours are aggregated rather than
    collected into lists, so the cost of a high-degree node is linear in its edges. Self-loops and
    edges with a null endpoint are ignored.
    """
    max_node = greatest("node", "other")
    min_node = least("node", "other")
    edges = edges.filter(max_node != min_node).select(
        max_node.alias("node"), min_node.alias("other")
    )
    while True:
        # A checkpoint would propagate Spark's size estimate, whose digits double with every join.
        graph = measure(stored(edges.distinct(), "star-edges"))
        edges = graph.frame
        if graph.small:
            return _find_components_single_partition(edges)
        min_neighbours = _find_min_neighbours(_symmetrize_edges(edges))
        if _has_converged(min_neighbours.frame):
            return min_neighbours.frame.select("node", "label")
        edges = _small_star(_large_star(edges, min_neighbours))


def _find_components_single_partition(edges: DataFrame) -> DataFrame:
    """Run the same algorithm with windows on one partition, avoiding shuffles and broadcasts.

    No step increases the edge count, so a graph that was measured as small stays small.
    """
    node = col("node")
    other = col("other")
    node_window = Window.partitionBy("node")
    min_label = least(node, F.min(other).over(node_window))
    degree = count("*").over(node_window)
    while True:
        labelled_edges = _symmetrize_edges(edges.coalesce(1)).withColumns(
            {"label": min_label, "degree": degree}
        )
        if _has_converged(labelled_edges):
            return labelled_edges.select("node", "label").distinct()
        large_star_edges = (
            labelled_edges.filter(other > node)
            .select("other", "label")
            .toDF("node", "other")
        )
        edges = checkpoint(
            _link_to_label(large_star_edges.withColumn("label", min_label)).distinct()
        )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(col("other").alias("node"), col("node").alias("other"))
    return edges.select(inline(array(struct("node", "other"), reversed_edge)))


def _has_converged(nodes: DataFrame) -> bool:
    return nodes.filter((col("label") < col("node")) & (col("degree") > 1)).isEmpty()


def _find_min_neighbours(edges: DataFrame) -> Sized:
    min_label = least("node", F.min("other")).alias("label")
    return materialize(edges.groupBy("node").agg(min_label, count("*").alias("degree")))


def _large_star(edges: DataFrame, min_neighbours: Sized) -> DataFrame:
    """Link each node's larger neighbours to the minimum node in its neighbourhood."""
    reversed_edges = edges.select(
        col("other").alias("node"), col("node").alias("greater")
    )
    labelled_edges = join_lookup(reversed_edges, min_neighbours, ["node"], "inner")
    return labelled_edges.select(
        col("greater").alias("node"), col("label").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum node among them."""
    return _link_to_label(
        join_lookup(edges, _find_min_neighbours(edges), ["node"], "inner")
    )


def _link_to_label(edges: DataFrame) -> DataFrame:
    endpoint = when(col("other") == col("label"), col("node")).otherwise(col("other"))
    return edges.select(endpoint.alias("node"), col("label").alias("other"))
