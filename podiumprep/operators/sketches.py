"""Sampling, and approximate aggregates that shuffle fixed-size sketches instead of raw values."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from podiumprep.functions.columns import explode_records, asc_nulls_last, named
from podiumprep.functions.missing import nan_to_null
from podiumprep.operators.distribution import QUARTILES
from podiumprep.operators.joins import join_lookup
from podiumprep.operators.ranking import top_k_per_group
from podiumprep.operators.sizing import materialize

ALL_LABEL = "all"

# 2^14 registers give a standard error of 0.8%.
_HLL_REGISTER_BITS = 14
# Number of tasks that partially merge sketches before the final single-task merge.
_MERGE_TASKS = 256


def approx_quartiles(
    df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate quartiles within ``rank_error`` per group and ``measure``, with an exact ``n``."""

    def summarize_column(name: str) -> dict[str, object]:
        percentiles = percentile_approx(
            named(name), list(QUARTILES.values()), round(1 / rank_error)
        )
        quartiles = {
            label: percentiles[index].cast("double")
            for index, label in enumerate(QUARTILES)
        }
        return {"measure": name, "n": count(named(name)), **quartiles}

    summary_df = (
        nan_to_null(df)
        .groupBy(*group_cols)
        .agg(explode_records(map(summarize_column, columns)))
    )
    return summary_df.filter(col("n") > 0)


def approx_distinct(
    df: DataFrame, columns_by_alias: Mapping[str, str], dimensions: Sequence[str]
) -> DataFrame:
    """Estimate distinct counts per ``category`` of each ``dimension``, and over all rows.

    ``columns_by_alias`` maps output names to the columns to count; ``row_count`` is exact. The
    overall row merges the HyperLogLog sketches of one dimension, so the data is scanned once.
    """
    hashes = [
        when(named(column).isNotNull(), xxhash64(named(column))).alias(name)
        for name, column in columns_by_alias.items()
    ]
    categories = explode_records(
        {"dimension": name, "category": named(name).cast("string")}
        for name in dimensions
    )
    sketches_df = materialize(
        df.select(categories, *hashes)
        .groupBy("dimension", "category")
        .agg(
            count("*").alias("row_count"),
            *(
                hll_sketch_agg(name, _HLL_REGISTER_BITS).alias(name)
                for name in columns_by_alias
            ),
        )
    ).frame
    overall_df = sketches_df.filter(col("dimension") == dimensions[0]).agg(
        lit(ALL_LABEL).alias("dimension"),
        lit(ALL_LABEL).alias("category"),
        zeroifnull(F.sum("row_count")).alias("row_count"),
        *(hll_union_agg(name).alias(name) for name in columns_by_alias),
    )
    return (
        sketches_df.filter(col("category").isNotNull())
        .unionByName(overall_df)
        .withColumns({name: hll_sketch_estimate(name) for name in columns_by_alias})
    )


def frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Find the values in roughly ``min_share`` or more of a column's non-null rows, in one pass.

    Every value with at least that share is returned, and none with less than half of it.
    ``estimated_count`` is off by at most ``min_share / 5`` of the exact ``total_count``.
    """
    max_reported = math.ceil(2 / min_share)
    max_tracked = math.ceil(20 / min_share)
    values_df = df.select(
        named(column).alias("value"),
        (spark_partition_id() % _MERGE_TASKS).alias("part"),
    )
    partial_sketches_df = (
        values_df.dropna()
        .groupBy("part")
        .agg(
            count("*").alias("total_count"),
            expr(f"approx_top_k_accumulate(value, {max_tracked})").alias("sketch"),
        )
    )
    # Combining zero sketches is an error, so group by a constant: empty input yields no groups.
    merged_df = partial_sketches_df.groupBy(lit(ALL_LABEL)).agg(
        F.sum("total_count").alias("total_count"),
        expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
    )
    estimates = inline(expr(f"approx_top_k_estimate(sketch, {max_reported})"))
    return (
        merged_df.select(estimates, "total_count")
        .filter(col("count") >= 0.75 * min_share * col("total_count"))
        .toDF(column, "estimated_count", "total_count")
    )


def sample_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    sample_size: int,
    row_id: str,
    seed: int = 0,
) -> DataFrame:
    """Sample ``sample_size`` rows per group, uniformly and without replacement.

    The unique ``row_id`` is hashed to a score between 0 and 1 and the lowest scores are kept, so
    the sample is deterministic across reruns and task retries. ``sample_no`` numbers the sampled
    rows, and ``group_rows`` is the size of the whole group.
    """
    group_sizes = materialize(
        df.groupBy(*group_cols).agg(count("*").alias("group_rows"))
    )
    hash_score = xxhash64(lit(seed), row_id) / 2.0**64 + 0.5

    # Sort only low scores. The probability that fewer than ``sample_size`` pass is below 1e-40.
    candidates_df = (
        join_lookup(df, group_sizes, group_cols, match_nulls=True)
        .withColumn("_ticket", hash_score)
        .filter(col("_ticket") * col("group_rows") <= 4 * sample_size + 100)
    )
    order_by = asc_nulls_last(["_ticket", row_id])
    return top_k_per_group(
        candidates_df, group_cols, order_by, sample_size, "sample_no"
    ).drop("_ticket")
