"""Pairwise statistics for numeric columns. Each pair uses the rows with both values present."""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_pop,
    lit,
    sqrt,
    stack,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from podiumprep.functions.columns import explode_records, named
from podiumprep.functions.missing import nan_to_null
from podiumprep.functions.numeric import bin_index

GRID_BINS = 20


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``pair_count`` and Pearson's ``r`` for every ordered pair of columns in one pass.

    ``r`` is null if either column is constant over the pair's rows, where ``corr`` would fail.
    """
    values = [named(name).cast("double") for name in columns]
    indices = range(len(columns))
    pairs = list(combinations_with_replacement(indices, 2))
    points_df = nan_to_null(df).select(
        stack(
            lit(len(pairs)),
            *(
                field
                for pair_id, (x, y) in enumerate(pairs)
                for field in (lit(pair_id), values[x], values[y])
            ),
        ).alias("pair", "x", "y")
    )
    stats_df = (
        points_df.dropna()
        .groupBy("pair")
        .agg(count("*").alias("n"), _pearson().alias("r"))
    )

    matrix_df = df.sparkSession.range(1, numPartitions=1).select(
        explode_records(
            {
                "pair": pairs.index((min(x, y), max(x, y))),
                "x_column": columns[x],
                "y_column": columns[y],
            }
            for x, y in product(indices, indices)
        )
    )
    return matrix_df.join(stats_df, "pair", "left").select(
        "x_column", "y_column", zeroifnull("n").alias("pair_count"), "r"
    )


def pair_grid(
    df: DataFrame, columns: Sequence[str], bins: int = GRID_BINS
) -> DataFrame:
    """Compute a 2D histogram per pair of columns, with the ``row_count`` of each non-empty cell.

    Each column is split into ``bins`` equal-width bins between its own minimum and maximum.
    """
    df = nan_to_null(df)
    values = [named(name).cast("double") for name in columns]
    bounds = df.agg(*(array(F.min(value), F.max(value)) for value in values)).first()
    aliases = {name: f"bin_{index}" for index, name in enumerate(columns)}
    bin_counts_df = df.groupBy(
        *(
            bin_index(
                value, _double_literal(low), _double_literal(high), lit(bins)
            ).alias(alias)
            for value, (low, high), alias in zip(values, bounds, aliases.values())
        )
    ).count()
    pairs = explode_records(
        {
            "x_column": x,
            "y_column": y,
            "x_bin": col(aliases[x]),
            "y_bin": col(aliases[y]),
        }
        for x, y in combinations(columns, 2)
    )
    return (
        bin_counts_df.select(pairs, "count")
        .dropna()
        .groupBy("x_column", "y_column", "x_bin", "y_bin")
        .agg(F.sum("count").alias("row_count"))
    )


def _pearson() -> Column:
    both_vary = (F.max("x") > F.min("x")) & (F.max("y") > F.min("y"))
    r = try_divide(covar_pop("x", "y"), sqrt(var_pop("x") * var_pop("y")))
    return when(both_vary, when(r > 1, 1.0).when(r < -1, -1.0).otherwise(r))


def _double_literal(value: float | None) -> Column:
    return lit(value).cast("double")
