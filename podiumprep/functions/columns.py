"""Helpers for referencing, sorting and reshaping columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, inline, lit, struct


def named(name: str) -> Column:
    """Reference a column by its exact name, quoting it so that dots and backticks are literal."""
    return col("`" + name.replace("`", "``") + "`")


def asc_nulls_last(column_names: Iterable[str]) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [named(name).asc_nulls_last() for name in column_names]


def desc_nulls_last(column_names: Iterable[str]) -> list[Column]:
    """Return descending sort expressions with nulls last."""
    return [named(name).desc_nulls_last() for name in column_names]


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into one row per record; records map names to columns or literals."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return inline(array(*structs))


def with_pushdown_barrier(column: Column) -> Column:
    """Wrap an expression in a generator so predicate pushdown cannot inline it into each filter."""
    return explode(array(column))
