"""K-means clustering of rows on a few numeric columns."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, when

from podiumprep.functions.missing import nan_to_null
from podiumprep.models.linear import feature_vector
from podiumprep.session import checkpoint

_MAX_ITERATIONS = 50
# K-means has converged once no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.02


def cluster_points(
    df: DataFrame, columns: Sequence[str], k: int, seed: int = 0
) -> DataFrame:
    """Return each distinct point in ``columns`` with its ``row_count`` and ``cluster_no``.

    Rows with a missing value are dropped. K-means runs on the distinct points, standardised and
    weighted by row count, which is equivalent to running it on all rows. The result has exactly
    ``k`` clusters, numbered from 0, or one per point if there are fewer than ``k`` points.
    """
    complete_df = nan_to_null(df.select(*columns)).dropna()
    points_df = checkpoint(
        complete_df.groupBy(*columns).agg(F.count("*").alias("row_count"))
    )
    k = points_df.limit(k).count()
    if k < 2:
        return points_df.withColumn("cluster_no", lit(0))

    scaled_df = points_df.select("*", feature_vector(_standardise(points_df, columns)))
    estimator = KMeans(
        k=k,
        weightCol="row_count",
        predictionCol="cluster_no",
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
        seed=seed,
    )
    clustered_df = estimator.fit(scaled_df).transform(scaled_df).drop("features")
    return _fill_empty_clusters(clustered_df, columns, k)


def _standardise(points_df: DataFrame, columns: Sequence[str]) -> list[Column]:
    def compute_weighted_means(values: list[Column]) -> list[float]:
        count = col("row_count")
        return list(
            points_df.agg(
                *(F.sum(value * count) / F.sum(count) for value in values)
            ).first()
        )

    values = [col(name).cast("double") for name in columns]
    centred = [
        value - mean for value, mean in zip(values, compute_weighted_means(values))
    ]
    variances = compute_weighted_means([value * value for value in centred])
    return [
        value / (variance**0.5 or 1.0) for value, variance in zip(centred, variances)
    ]


def _fill_empty_clusters(
    clustered_df: DataFrame, columns: Sequence[str], k: int
) -> DataFrame:
    """Reassign a low-weight point to each empty cluster, without emptying any other cluster."""
    point = array(*(col(name).cast("double") for name in columns))
    min_points = dict(clustered_df.groupBy("cluster_no").agg(F.min(point)).collect())
    empty_clusters = sorted(set(range(k)) - set(min_points))
    if not empty_clusters:
        return clustered_df
    candidates_df = clustered_df.filter(
        ~point.isin([lit(min_point) for min_point in min_points.values()])
    )
    rows_to_move = (
        candidates_df.orderBy("row_count", point)
        .select(point)
        .take(len(empty_clusters))
    )
    reassignments = [
        when(point == lit(row[0]), cluster_no)
        for row, cluster_no in zip(rows_to_move, empty_clusters)
    ]
    return clustered_df.withColumn("cluster_no", coalesce(*reassignments, "cluster_no"))
