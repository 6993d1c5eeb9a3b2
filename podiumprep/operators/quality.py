"""Column profiling and row-level data quality checks. Each scans its input once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    concat_ws,
    count,
    count_if,
    get,
    length,
    lit,
    posexplode,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import LongType

from podiumprep.functions.columns import explode_records, named
from podiumprep.functions.missing import nan_to_null
from podiumprep.functions.text import is_plain_decimal, parse_as


def null_counts(
    frame: DataFrame, scopes: Mapping[str, Column | bool] | None = None
) -> DataFrame:
    """Return each column's 1-based position, name, type, row count and null count.

    ``scopes`` maps names to row filters. Each is counted separately and labelled in ``scope``.
    """

    def build_scope_counts(scope: str, in_scope: Column) -> dict[str, object]:
        null_aggs = (
            count_if(in_scope & named(name).isNull()) for name in frame.columns
        )
        return {
            "scope": scope,
            "row_count": count_if(in_scope),
            "gaps": array(*null_aggs),
        }

    totals = explode_records(
        build_scope_counts(name, lit(condition))
        for name, condition in (scopes or {"": True}).items()
    )
    per_column_df = nan_to_null(frame).agg(totals).select("*", posexplode("gaps"))
    return per_column_df.select(
        *(["scope"] if scopes else []),
        (col("pos") + 1).alias("position"),
        get(lit(frame.columns), "pos").alias("column_name"),
        get(lit([type_name for _, type_name in frame.dtypes]), "pos").alias(
            "column_type"
        ),
        "row_count",
        col("col").alias("null_count"),
    )


def control_totals(frame: DataFrame) -> DataFrame:
    """Return one row with the row count, null count and total text length, for reconciliation."""
    zero = lit(0).cast("long")
    nulls_per_row = sum(
        (named(name).isNull().cast("int") for name in frame.columns), zero
    )
    string_cols = (name for name, type_name in frame.dtypes if type_name == "string")
    chars_per_row = sum((zeroifnull(length(named(name))) for name in string_cols), zero)
    return nan_to_null(frame).agg(
        count("*").alias("row_count"),
        zeroifnull(F.sum(nulls_per_row)).alias("null_cells"),
        zeroifnull(F.sum(chars_per_row)).alias("text_length"),
    )


def distinct_counts(frame: DataFrame) -> DataFrame:
    """Return each column's exact distinct count, both excluding and including null.

    Values are unpivoted into one column per data type, so they keep their type, rows stay narrow
    and duplicates are removed map-side before the shuffle.
    """
    type_names = list(dict.fromkeys(type_name for _, type_name in frame.dtypes))
    slots_by_type = {
        type_name: f"slot_{index}" for index, type_name in enumerate(type_names)
    }
    unpivoted_df = nan_to_null(frame).select(
        explode_records(
            {
                "index": index,
                "missing": named(name).isNull(),
                **{
                    slot: named(name) if col_type == slot_type else None
                    for slot_type, slot in slots_by_type.items()
                },
            }
            for index, (name, col_type) in enumerate(frame.dtypes)
        )
    )
    counts_df = (
        unpivoted_df.distinct()
        .groupBy("index")
        .agg(
            count_if(~col("missing")).alias("distinct_present"),
            count("*").alias("distinct_with_missing"),
        )
    )
    columns_df = frame.sparkSession.tvf.posexplode(lit(frame.columns)).toDF(
        "index", "column_name"
    )
    return columns_df.join(counts_df, "index", "left").drop("index").fillna(0)


def category_counts(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` of every non-null ``category`` in each of ``columns``."""
    unpivoted_df = frame.select(
        explode_records(
            {"column_name": name, "category": named(name).cast("string")}
            for name in columns
        )
    )
    return (
        unpivoted_df.dropna()
        .groupBy("column_name", "category")
        .agg(count("*").alias("row_count"))
    )


def infer_types(frame: DataFrame) -> DataFrame:
    """Infer a type for each string column from all of its values.

    A column is ``string`` if any value is not a plain decimal, ``bigint`` if it holds 64-bit
    integers and has no nulls, and ``double`` otherwise.
    """

    def infer_column_type(position: int, name: str) -> dict[str, object]:
        value = named(name)
        non_numeric_count = count_if(~is_plain_decimal(value))
        all_integers = bool_and(parse_as(value, LongType()).isNotNull())
        inferred_type = when(non_numeric_count > 0, "string").when(
            all_integers, "bigint"
        )
        return {
            "position": position,
            "column_name": name,
            "inferred_type": inferred_type.otherwise("double"),
            "null_count": count_if(value.isNull()),
            "non_numeric_count": non_numeric_count,
        }

    return frame.agg(
        explode_records(
            infer_column_type(*column) for column in enumerate(frame.columns, start=1)
        )
    )


def check_rules(frame: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add ``failed_rules``, a comma-separated list of the rules that evaluate to false or null."""
    failures = [
        when(~predicate.eqNullSafe(True), name) for name, predicate in rules.items()
    ]
    return frame.withColumn("failed_rules", concat_ws(",", *failures))


def checksum(frame: DataFrame) -> str:
    """Return an order-independent checksum of all rows."""
    row_hash = xxhash64(to_json(struct("*")))
    return str(frame.agg(F.sum(row_hash.cast("decimal(38, 0)"))).first()[0])
