"""Repartition once, ahead of transformations that barely reduce the row count.

Before a shuffle, Spark partially aggregates or ranks each input partition. When that removes few
rows, the whole partition is buffered in memory and spilled, then shuffled in full anyway.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, zeroifnull

from podiumprep.functions.columns import named
from podiumprep.functions.hashing import hash_columns
from podiumprep.session import get_int_setting, stored

ROWS_PER_TASK_SETTING = "spark.podiumprep.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000
ROWS_PER_PART_SETTING = "spark.podiumprep.rowsPerPart"
DEFAULT_ROWS_PER_PART = 10_000_000

_SAMPLED_ROWS_PER_TASK = 100

# Each part rescans the input, so capping the number of parts keeps the total work linear.
_MAX_PARTS = 4


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], proxy_df: DataFrame | None = None
) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` into partitions of bounded size.

    Any later grouping that includes these keys then needs no further shuffle. The input is returned
    unchanged if it fits in one task, or if a single skewed key exceeds the per-task row limit,
    since that key's rows do need partial aggregation before the shuffle.

    Sizes are estimated from a sample of the keys, which affects only the partitioning. ``proxy_df``
    is sampled instead if given; it should have about the same keys and be cheaper to read.
    """
    rows_per_task = _get_rows_per_task(df.sparkSession)
    key_cols = list(map(named, keys))
    fraction = min(_SAMPLED_ROWS_PER_TASK / rows_per_task, 1.0)
    sample_df = (
        (df if proxy_df is None else proxy_df)
        .select(*key_cols)
        .sample(fraction=fraction, seed=0)
    )
    key_counts_df = sample_df.groupBy(*key_cols).agg(
        (count("*") / fraction).alias("_rows")
    )
    total_rows, max_key_rows = key_counts_df.agg(
        zeroifnull(F.sum("_rows")), F.max("_rows")
    ).first()
    if total_rows <= rows_per_task or max_key_rows > rows_per_task:
        return df
    return df.repartition(estimate_task_count(df.sparkSession, total_rows), *key_cols)


def materialize_in_parts(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    purpose: str,
) -> DataFrame:
    """Materialize ``transform(df)``, which must process rows with different ``keys`` independently.

    Shuffle files take several times the space of the same rows in Parquet, so a large input is
    processed in parts, each releasing its shuffle files before the next starts. ``df`` is rescanned
    for every part and should be cheap to read.
    """
    rows_per_part = get_int_setting(
        df.sparkSession, ROWS_PER_PART_SETTING, DEFAULT_ROWS_PER_PART
    )
    num_parts = min(math.ceil(df.count() / rows_per_part), _MAX_PARTS)
    part_id = pmod(hash_columns(keys), lit(num_parts))
    parts = (
        [df.filter(part_id == i) for i in range(num_parts)] if num_parts > 1 else [df]
    )
    return reduce(
        DataFrame.union, [stored(transform(part_df), purpose) for part_df in parts]
    )


def estimate_task_count(spark: SparkSession, row_count: float) -> int:
    """Return the task count needed to fit ``row_count`` rows in memory, at least one per core."""
    return max(
        math.ceil(row_count / _get_rows_per_task(spark)),
        spark.sparkContext.defaultParallelism,
    )


def _get_rows_per_task(spark: SparkSession) -> int:
    return get_int_setting(spark, ROWS_PER_TASK_SETTING, DEFAULT_ROWS_PER_TASK)
