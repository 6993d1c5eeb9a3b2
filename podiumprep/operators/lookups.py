"""Build lookup tables and use them to repair columns.

The repair operators take a lookup with one row per ``key`` and a value column with the same name
as the target column. They never add or drop rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from podiumprep.operators.joins import join_lookup
from podiumprep.operators.sizing import Sized, measure

_VALUE, _LISTED = "_looked_up", "_listed"


def build_lookup(
    df: DataFrame,
    key: str,
    value: str,
    order_by: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Return the last value by ``order_by`` for each non-null key; ties go to the greatest value.

    Nulls in ``order_by`` sort first. ``count_as`` names an extra column with the number of
    distinct values per key, which exposes keys with conflicting values.
    """
    last_value = F.max(struct(*order_by, value))[value].alias(value)
    count_aggs = [count_distinct(value).alias(count_as)] if count_as else []
    return df.filter(col(key).isNotNull()).groupBy(key).agg(last_value, *count_aggs)


def invert_lookup(lookup_df: DataFrame, key: str, value: str) -> DataFrame:
    """Swap keys and values, keeping the greatest key when several share a value."""
    return build_lookup(lookup_df, key=value, value=key)


def lookup_replace(
    df: DataFrame,
    column: str,
    lookup: DataFrame | Sized,
    key: str,
    default: object = None,
) -> DataFrame:
    """Replace ``column`` with the lookup value in every row, or ``default`` for unmatched keys."""
    return _apply_lookup(df, column, lookup, key, _lookup_value_or(lit(default)))


def lookup_fill(
    df: DataFrame,
    column: str,
    lookup: DataFrame | Sized,
    key: str,
    default: object = None,
) -> DataFrame:
    """Like :func:`lookup_replace`, but only where ``column`` is null."""
    return _apply_lookup(
        df, column, lookup, key, coalesce(column, _lookup_value_or(lit(default)))
    )


def override_by_key(
    df: DataFrame,
    column: str,
    overrides: DataFrame | Sized,
    key: str,
    condition: Column | None = None,
) -> DataFrame:
    """Overwrite ``column`` for keys in ``overrides``, optionally only where ``condition`` holds."""
    current_value = col(column)
    override_value = _lookup_value_or(current_value)
    new_value = (
        override_value
        if condition is None
        else when(condition, override_value).otherwise(current_value)
    )
    return _apply_lookup(df, column, overrides, key, new_value)


def find_unresolved_keys(
    df: DataFrame, lookup_df: DataFrame, key: str, value: str
) -> DataFrame:
    """Return the non-null keys that resolve to no value, with their ``row_count``.

    ``listed`` is true if the key is in the lookup but maps to null.
    """
    key_counts_df = (
        df.filter(col(key).isNotNull()).groupBy(key).agg(count("*").alias("row_count"))
    )
    values_df = lookup_df.select(
        key, col(value).alias(_VALUE), lit(True).alias(_LISTED)
    )
    return (
        key_counts_df.join(values_df, key, "left")
        .filter(col(_VALUE).isNull())
        .select(key, "row_count", col(_LISTED).isNotNull().alias("listed"))
    )


def key_difference(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null keys of ``df`` that are not in ``other_df``."""
    return (
        df.select(key)
        .dropna()
        .distinct()
        .join(other_df.select(key).distinct(), key, "anti")
    )


def _lookup_value_or(fallback: Column) -> Column:
    return when(col(_LISTED), col(_VALUE)).otherwise(fallback)


def _apply_lookup(
    df: DataFrame, column: str, lookup: DataFrame | Sized, key: str, new_value: Column
) -> DataFrame:
    def select_values(lookup_df: DataFrame) -> DataFrame:
        return lookup_df.select(
            key, col(column).alias(_VALUE), lit(True).alias(_LISTED)
        )

    sized_lookup = (
        lookup.reduce(select_values)
        if isinstance(lookup, Sized)
        else measure(select_values(lookup))
    )
    return (
        join_lookup(df, sized_lookup, [key])
        .withColumn(column, new_value)
        .drop(_VALUE, _LISTED)
    )
