"""Row numbers and running totals for data too large to sort in a single task.

Rows are range-partitioned, with the partition ID stored in ``_slice``. Each partition is processed
independently and offset by the total of the preceding partitions.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from podiumprep.functions.columns import asc_nulls_last, named
from podiumprep.operators.joins import join_lookup
from podiumprep.operators.sizing import Sized, materialize
from podiumprep.session import checkpoint


def number_rows(
    df: DataFrame, order_by: Sequence[Column], output_col: str = "position"
) -> DataFrame:
    """Sort globally and assign consecutive row numbers from 1. Ties are ordered arbitrarily."""
    sorted_df = _range_partition_and_sort(df, order_by)
    partition_stats = (
        sorted_df.groupBy("_slice").agg(count("*"), F.min("_serial")).collect()
    )

    # One offset per shuffle partition, added to ``_serial`` to get the global row number.
    offsets, next_position = {}, 1
    for partition_id, row_count, min_serial in sorted(partition_stats):
        offsets[partition_id] = next_position - min_serial
        next_position += row_count
    offset_list = [
        offsets.get(partition_id) for partition_id in range(max(offsets, default=0) + 1)
    ]
    offset = get(from_json(lit(json.dumps(offset_list)), "array<bigint>"), "_slice")
    return sorted_df.select(
        (col("_serial") + offset).alias(output_col), *map(named, df.columns)
    )


def running_total(
    table: Sized,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``amount`` within each group, including the current row."""

    def cumulative_sum(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        return F.sum(amount).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    if table.small:
        return table.frame.withColumn(output_col, cumulative_sum(*group_cols))

    keys = [*group_cols, "_slice"]
    sorted_df = _range_partition_and_sort(
        table.frame, [*asc_nulls_last(group_cols), *order_by]
    )
    subtotals_df = sorted_df.groupBy(*keys).agg(F.sum(amount).alias("_size"))
    offset = F.sum("_size").over(
        Window.partitionBy(*group_cols).orderBy("_slice")
    ) - col("_size")
    offsets = materialize(subtotals_df.select(*keys, offset.alias("_before")))
    return join_lookup(sorted_df, offsets, keys, match_nulls=True).select(
        *map(named, table.frame.columns),
        (col("_before") + cumulative_sum(*keys)).alias(output_col)
    )


def _range_partition_and_sort(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Range-partition and sort, adding a ``_serial`` that is consecutive within each partition.

    Ties are broken by input partition ID, so a skewed value spans many partitions. Range bounds
    are resampled on each run, so the result is checkpointed to give all consumers the same bounds.
    """
    return checkpoint(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by, col("_origin"))
        .sortWithinPartitions(*order_by)
        .drop("_origin")
        .withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
