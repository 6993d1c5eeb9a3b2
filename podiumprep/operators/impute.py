"""Impute missing values with constants, means and medians."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, grouping, lit, try_divide, when

from podiumprep.functions.columns import explode_records
from podiumprep.functions.missing import nan_to_null, nan_as_null
from podiumprep.functions.numeric import round_mean
from podiumprep.operators.distribution import Distribution
from podiumprep.operators.joins import join_lookup
from podiumprep.operators.sizing import Sized, materialize

GROUP = "group"
PARENT = "parent"
OVERALL = "overall"


def fill_where(
    df: DataFrame, column: str, value: object, condition: Column
) -> DataFrame:
    """Fill missing values in ``column`` with ``value`` in rows that match ``condition``."""
    return nan_to_null(df).withColumn(column, coalesce(column, when(condition, value)))


def fill_with_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill missing values with each column's rounded mean. All-null columns stay null."""
    means = df.agg(*(round_mean(avg(nan_as_null(name))) for name in columns)).first()
    return _fill_missing(df, dict(zip(columns, means)))


def fill_with_group_median(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Fill missing values with the exact group median, which is robust to outliers."""
    median_cols = {name: f"_median_{name}" for name in columns}
    quartiles = Distribution.of(df, columns, group_cols).quartiles()
    group_medians = quartiles.reduce(
        lambda quartiles_df: quartiles_df.groupBy(*group_cols)
        .pivot("measure", list(columns))
        .max("median")
        .withColumnsRenamed(median_cols)
    )
    fill_values = {name: col(median_col) for name, median_col in median_cols.items()}
    return _fill_missing(join_lookup(df, group_medians, group_cols), fill_values).drop(
        *median_cols.values()
    )


def compute_group_sums(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Compute ``row_count``, ``<column>_count`` and ``<column>_sum`` for each group."""
    return df.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"),
        *(F.count(nan_as_null(name)).alias(f"{name}_count") for name in columns),
        *(F.sum(nan_as_null(name)).alias(f"{name}_sum") for name in columns),
    )


@dataclass(frozen=True)
class MeanFills:
    """Rounded means for imputation, fitted at three levels in a single pass over the data.

    ``group``
        The mean of the observed values in a (``parent``, ``child``) group.
    ``parent``
        The fallback for groups with no observations: the parent's mean *after* its other groups
        have been imputed. Each group is thus weighted by its row count, missing values included.
    ``overall``
        The mean of all observed values.

    ``table`` has one row per level and key, with ``row_count`` and, for every fitted column,
    ``<column>_count``, ``<column>_mean`` and ``<column>_fill``. It can be persisted and applied
    to other data later, including streaming DataFrames.
    """

    table: Sized
    parent: str
    child: str

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], parent: str, child: str
    ) -> "MeanFills":
        """Fit the fill values for ``columns``. Only per-group sums and counts are shuffled."""
        return cls._from_sums(
            compute_group_sums(df, columns, [parent, child]), columns, parent, child
        )

    @classmethod
    def from_partial_sums(
        cls, partial_sums_df: DataFrame, columns: Sequence[str], parent: str, child: str
    ) -> "MeanFills":
        """Fit the fill values by merging partial aggregates from :func:`compute_group_sums`."""
        agg_cols = [
            "row_count",
            *(f"{name}_{suffix}" for name in columns for suffix in ("count", "sum")),
        ]
        sums_df = partial_sums_df.groupBy(parent, child).agg(
            *(F.sum(name).alias(name) for name in agg_cols)
        )
        return cls._from_sums(sums_df, columns, parent, child)

    @classmethod
    def _from_sums(
        cls, sums_df: DataFrame, columns: Sequence[str], parent: str, child: str
    ) -> "MeanFills":
        sums_df = sums_df.withColumn("fillable", col(child).isNotNull())
        level = (
            when(grouping(parent) == 1, OVERALL)
            .when(grouping(child) == 1, PARENT)
            .otherwise(GROUP)
        )
        rollup_df = sums_df.rollup(parent, child).agg(
            level.alias("level"),
            F.sum("row_count").alias("row_count"),
            *(
                aggregate
                for name in columns
                for aggregate in _level_aggregates(name, level)
            ),
        )
        return cls(materialize(rollup_df), parent, child)

    def fill_overall(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Fill missing values with the overall mean."""
        overall_row = self.table.frame.filter(col("level") == OVERALL).first()
        fill_values = {
            name: overall_row[f"{name}_fill"] if overall_row else None
            for name in columns
        }
        return _fill_missing(df, fill_values)

    def fill_groups(
        self,
        df: DataFrame,
        columns: Sequence[str],
        where: Column | None = None,
        fall_back: bool = True,
    ) -> DataFrame:
        """Fill missing values with the group mean.

        With ``fall_back``, groups that are unseen or have no observations use the parent mean.
        Rows that have a null key or do not match ``where`` are not imputed.
        """
        keys_by_level = {GROUP: [self.parent, self.child]}
        if fall_back:
            keys_by_level[PARENT] = [self.parent]
        is_fillable = col(self.child).isNotNull() & (
            lit(True) if where is None else where
        )

        for level, keys in keys_by_level.items():
            df = join_lookup(df, self._values(level, keys, columns), keys)
        mean_cols = {
            name: [f"_{level}_{name}" for level in keys_by_level] for name in columns
        }
        fill_values = {
            name: when(is_fillable, coalesce(*means))
            for name, means in mean_cols.items()
        }
        return _fill_missing(df, fill_values).drop(
            *chain.from_iterable(mean_cols.values())
        )

    def describe_groups(self, columns: Sequence[str]) -> DataFrame:
        """Return the row count, observed count, mean and fill value per column and group."""
        keys = [self.parent, self.child]
        groups_df = self.table.frame.filter(col("level") == GROUP).dropna(subset=keys)
        placeholder_df = groups_df.withColumns(
            {name: lit(None).cast("double") for name in columns}
        )
        return self.fill_groups(placeholder_df, columns).select(
            explode_records(
                {
                    "measure": name,
                    **{key: col(key) for key in keys},
                    "row_count": col("row_count"),
                    "observed_count": col(f"{name}_count"),
                    "observed": col(f"{name}_count") > 0,
                    "mean_value": col(f"{name}_mean"),
                    "fill_value": col(name),
                }
                for name in columns
            )
        )

    def _values(self, level: str, keys: Sequence[str], columns: Sequence[str]) -> Sized:
        fill_cols = [col(f"{name}_fill").alias(f"_{level}_{name}") for name in columns]
        return self.table.reduce(
            lambda df: df.filter(col("level") == level).select(*keys, *fill_cols)
        )


def _fill_missing(
    df: DataFrame, fill_values: Mapping[str, Column | float | None]
) -> DataFrame:
    return df.withColumns(
        {
            name: coalesce(nan_as_null(name), lit(value))
            for name, value in fill_values.items()
        }
    )


def _level_aggregates(column: str, level: Column) -> list[Column]:
    """Build a column's count, mean and fill value aggregates from per-group sums and counts."""
    count = col(f"{column}_count")
    total = col(f"{column}_sum")
    mean = try_divide(F.sum(total), F.sum(count))

    imputed_count = when(
        col("fillable") & (count > 0), col("row_count") - count
    ).otherwise(0)
    total_after_imputation = total + imputed_count * round_mean(
        try_divide(total, count)
    )
    mean_after_imputation = try_divide(
        F.sum(total_after_imputation), F.sum(count + imputed_count)
    )

    fill_value = round_mean(
        when(level == PARENT, mean_after_imputation).otherwise(mean)
    )
    return [
        F.sum(count).alias(f"{column}_count"),
        mean.alias(f"{column}_mean"),
        fill_value.alias(f"{column}_fill"),
    ]
