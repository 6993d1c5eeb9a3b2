"""Select the top-ranked rows of a DataFrame, globally or per group.

The per-group operators filter directly on a rank. Spark turns that into a limit on both sides of
the shuffle (``WindowGroupLimit``), so each map task shuffles only its local top rows, regardless
of group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    rank,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from podiumprep.functions.columns import explode_records, desc_nulls_last, named

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_k(
    df: DataFrame, order_by: Sequence[Column], k: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top ``k`` rows, ranked from 1. Each task sends only its local top ``k``."""
    top_df = df.orderBy(*order_by).limit(k).coalesce(1).sortWithinPartitions(*order_by)
    return top_df.select(
        (monotonically_increasing_id() + 1).cast("int").alias(rank_col), "*"
    )


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows per group, with a 1-based ``rank_col`` after the group columns."""
    if k > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        # Spark applies no pre-shuffle limit above this threshold, so rank per partition first.
        tagged_df = df.withColumn("_part", spark_partition_id())
        df = _filter_by_row_number(
            tagged_df, [*group_cols, "_part"], order_by, k, rank_col
        ).drop("_part", rank_col)
    other_cols = [column for column in df.columns if column not in group_cols]
    return _filter_by_row_number(df, group_cols, order_by, k, rank_col).select(
        *map(named, [*group_cols, rank_col, *other_cols])
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order_by``."""
    return _filter_by_row_number(df, keys, order_by, 1, "_rank").drop("_rank")


def filter_max_rows(
    df: DataFrame, column: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the rows with the maximum value of ``column`` in their group, including ties."""
    if not group_cols:
        return df.filter(
            named(column).eqNullSafe(df.agg(F.max(named(column))).scalar())
        )
    window = Window.partitionBy(*map(named, group_cols)).orderBy(
        *desc_nulls_last([column])
    )
    return df.withColumn("_rank", rank().over(window)).filter("_rank = 1").drop("_rank")


def mode_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each column's most frequent non-null value per key; ties go to the smallest value.

    All ``columns`` must have the same type. Keys with only nulls in all of them are omitted.
    Unlike ``mode``, this never holds all of a key's values in memory at once.
    """
    unpivoted = explode_records(
        {"_column": index, "_value": named(name)} for index, name in enumerate(columns)
    )
    grouped = (
        df.select(*keys, unpivoted)
        .dropna(subset="_value")
        .groupBy(*keys, "_column", "_value")
    )
    sort_key = struct(-col("_times"), "_value")
    mode_aggs = (
        F.min(when(col("_column") == index, sort_key))["_value"].alias(name)
        for index, name in enumerate(columns)
    )
    return grouped.agg(count("*").alias("_times")).groupBy(*keys).agg(*mode_aggs)


def _filter_by_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    window = Window.partitionBy(*map(named, group_cols)).orderBy(*order_by)
    return df.withColumn(rank_col, row_number().over(window)).filter(col(rank_col) <= k)
