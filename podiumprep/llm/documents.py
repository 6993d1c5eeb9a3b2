"""Document keys, and helpers for joining per-document results back to the input rows."""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

DOC_KEY = ("doc_rank", "text_hash")
"""Non-null composite key that identifies a document and defines its sort order in the corpus."""

_NULL_ID_RANK = 2**63 - 1

ColumnBuilder = Callable[[Column], Mapping[str, Column]]


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def select_with_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the ``DOC_KEY`` columns, followed by the given columns."""
    return docs.select(
        *(key_expr.alias(name) for name, key_expr in zip(DOC_KEY, _doc_key_columns())),
        *columns,
    )


def with_derived_columns(
    docs: DataFrame, expr: Column, build_columns: ColumnBuilder
) -> DataFrame:
    """Evaluate ``expr`` once per row and add the columns that ``build_columns`` derives from it."""
    temp_col = temp_column_name()
    return (
        docs.withColumn(temp_col, expr)
        .withColumns(dict(build_columns(col(temp_col))))
        .drop(temp_col)
    )


def join_by_doc_key(
    docs: DataFrame,
    results_df: DataFrame,
    build_columns: ColumnBuilder,
    how: str = "left",
) -> DataFrame:
    """Join ``results_df`` on ``DOC_KEY`` and add the columns built from the matching row."""
    temp_col = temp_column_name()
    struct_df = results_df.select(struct("*").alias(temp_col))
    joined_df = docs.join(struct_df, _doc_key_join_condition(col(temp_col)), how)
    return joined_df.withColumns(dict(build_columns(col(temp_col)))).drop(temp_col)


def exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return the rows whose ``DOC_KEY`` is not in ``rejected_df``."""
    temp_col = temp_column_name()
    struct_df = rejected_df.select(struct(*DOC_KEY).alias(temp_col))
    return docs.join(struct_df, _doc_key_join_condition(col(temp_col)), "anti")


def dedupe_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate rows by ``DOC_KEY``."""
    key_cols = [temp_column_name() for _ in DOC_KEY]
    return (
        docs.withColumns(dict(zip(key_cols, _doc_key_columns())))
        .dropDuplicates(key_cols)
        .drop(*key_cols)
    )


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def _doc_key_columns() -> list[Column]:
    return [
        coalesce(col("doc_id").cast("long"), lit(_NULL_ID_RANK)),
        xxhash64(text_bytes()),
    ]


def _doc_key_join_condition(right_row: Column) -> list[Column]:
    return [
        key_expr == right_row[name]
        for name, key_expr in zip(DOC_KEY, _doc_key_columns())
    ]
