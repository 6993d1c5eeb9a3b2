"""Find and drop duplicate rows. Partial aggregation collapses duplicates before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, when

from podiumprep.functions.columns import named
from podiumprep.functions.hashing import fingerprint, hash_columns
from podiumprep.functions.missing import nan_to_null


def find_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return the rows that occur more than once, with their count in ``copies``."""
    grouped = nan_to_null(df).groupBy(*map(named, df.columns))
    return grouped.agg(count("*").alias("copies")).filter(col("copies") > 1)


def find_conflicting_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return non-null keys with conflicting rows, plus ``row_count`` and ``differing_columns``."""

    def name_if_differing(name: str) -> Column:
        value_hash = hash_columns([name])
        return when(F.min(value_hash) != F.max(value_hash), name)

    differing_names = map(name_if_differing, sorted(set(df.columns) - set(keys)))
    return (
        nan_to_null(df)
        .dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            count("*").alias("row_count"),
            concat_ws(",", *differing_names).alias("differing_columns"),
        )
        .filter(col("differing_columns") != "")
    )


def dedupe_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate on all columns, then keep ``columns`` (default: all) in schema order.

    The other columns are only needed to distinguish rows, so their fingerprint is shuffled instead.
    """
    dropped_cols = (
        [] if columns is None else [name for name in df.columns if name not in columns]
    )
    if not dropped_cols:
        return df.distinct()
    fingerprint_cols = fingerprint(dropped_cols)
    return (
        df.withColumns(fingerprint_cols)
        .drop(*dropped_cols)
        .distinct()
        .drop(*fingerprint_cols)
    )
