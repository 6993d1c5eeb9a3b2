"""Exact statistics of numeric values, computed from their frequency table.

Counting distinct values is the only pass over the data, and partial aggregation collapses
duplicates before the shuffle. Measurements usually have low cardinality, so the remaining steps are
cheap. At high cardinality they stay distributed, unlike ``percentile``, which collects each group
in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, lit, sqrt, try_divide, when

from podiumprep.functions.columns import asc_nulls_last, named
from podiumprep.functions.missing import nan_to_null
from podiumprep.operators.joins import join_lookup
from podiumprep.operators.ordering import running_total
from podiumprep.operators.sizing import Sized, materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5


def unpivot_measures(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to long format: ``id_cols``, ``measure`` (column name) and ``value``."""
    values = [named(name).cast("double").alias(name) for name in columns]
    return nan_to_null(df).unpivot(list(id_cols), values, "measure", "value")


@dataclass(frozen=True)
class Distribution:
    """The ``frequency`` of each ``value`` per group. Missing values are counted under null."""

    counts: Sized
    groups: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
    ) -> "Distribution":
        """Build the distribution of each column, grouped by ``group_cols`` and ``measure``."""
        return cls.of_values(
            unpivot_measures(df, columns, group_cols), [*group_cols, "measure"]
        )

    @classmethod
    def of_values(
        cls, df: DataFrame, group_cols: Sequence[str], weight: str | None = None
    ) -> "Distribution":
        """Build the distribution of the ``value`` column, optionally weighted by ``weight``."""
        frequency = F.sum(weight) if weight else count("*")
        counts_df = df.groupBy(*group_cols, "value").agg(frequency.alias("frequency"))
        return cls(materialize(counts_df), group_cols)

    def domain(self) -> DataFrame:
        """Return each group's distinct values with a 1-based ascending ``position``, nulls last."""
        sort_order = asc_nulls_last(["value"])
        ranked_df = running_total(
            self.counts, self.groups, sort_order, lit(1), "position"
        )
        return ranked_df.select(*self.groups, "position", "value")

    def extent(self) -> Sized:
        """Return ``null_count``, non-null ``n``, ``low``, ``high`` and ``mean_value`` per group."""
        value = col("value")
        frequency = col("frequency")
        n = _frequency_where(value.isNotNull())
        return self.counts.reduce(
            lambda counts_df: counts_df.groupBy(*self.groups).agg(
                _frequency_where(value.isNull()).alias("null_count"),
                n.alias("n"),
                F.min(value).alias("low"),
                F.max(value).alias("high"),
                try_divide(F.sum(value * frequency), n).alias("mean_value"),
            )
        )

    def moments(self, summary: Sized | None = None) -> Sized:
        """Extend a summary, by default :meth:`extent`, with sample ``std_dev`` and ``skew``."""
        n, frequency = col("n"), col("frequency")
        has_spread = col("high") > col("low")
        deviation = when(has_spread, col("value") - col("mean_value")).otherwise(0.0)
        sum_squares = F.sum(frequency * deviation * deviation)
        sum_cubes = F.sum(frequency * deviation * deviation * deviation)
        return self._extend(
            summary or self.extent(),
            self.counts,
            std_dev=when(n > 1, sqrt(sum_squares / (n - 1))),
            skew=when(
                has_spread, try_divide(sum_cubes / n, F.pow(sum_squares / n, 1.5))
            ),
        )

    def quartiles(self) -> Sized:
        """Extend :meth:`extent` with linearly interpolated ``q1``, ``median`` and ``q3``."""
        cumulative_df = running_total(
            self.counts,
            self.groups,
            asc_nulls_last(["value"]),
            col("frequency"),
            "_reached",
        )
        quartiles = {
            name: _quantile(probability) for name, probability in QUARTILES.items()
        }
        return self._extend(
            self.extent(), Sized(cumulative_df, self.counts.small), **quartiles
        )

    def fences(self) -> Sized:
        """Extend :meth:`quartiles` with the outlier bounds ``fence_low`` and ``fence_high``."""
        q1, q3 = col("q1"), col("q3")
        margin = WHISKER_IQR_MULTIPLIER * (q3 - q1)
        return self.quartiles().reduce(
            lambda df: df.withColumns(
                {"fence_low": q1 - margin, "fence_high": q3 + margin}
            )
        )

    def box(self) -> Sized:
        """Extend :meth:`fences` with whiskers (min and max non-outliers) and ``outlier_count``."""
        value = col("value")
        within_fences = value.between(col("fence_low"), col("fence_high"))
        return self._extend(
            self.fences(),
            self.counts,
            whisker_low=F.min(when(within_fences, value)),
            whisker_high=F.max(when(within_fences, value)),
            outlier_count=_frequency_where(~within_fences),
        )

    def values_with(self, summary: Sized) -> DataFrame:
        """Join the non-null values and their frequencies to their group's row in ``summary``."""
        values_df = self.counts.frame.filter(col("value").isNotNull())
        return join_lookup(values_df, summary, self.groups, "inner", match_nulls=True)

    def _extend(self, summary: Sized, values: Sized, **aggregates: Column) -> Sized:
        """Add per-group aggregates over ``values``, which may reference the summary's columns."""
        return values.reduce(
            lambda df: join_lookup(df, summary, self.groups, match_nulls=True)
            .groupBy(*summary.frame.columns)
            .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        )


def _frequency_where(condition: Column) -> Column:
    return F.sum(when(condition, col("frequency")).otherwise(0))


def _quantile(probability: float) -> Column:
    index = (col("n") - 1) * probability
    lower = F.min(when(col("_reached") > floor(index), col("value")))
    upper = F.min(when(col("_reached") > ceil(index), col("value")))
    return lower + (upper - lower) * (index - floor(index))
