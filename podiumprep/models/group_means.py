"""Smoothed group means as model features, robust to rare, null and unseen groups."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from podiumprep.operators.joins import join_lookup
from podiumprep.operators.sizing import Sized, materialize


@dataclass(frozen=True)
class ShrunkMeans:
    """Per-group means shrunk toward the ``overall`` means, more strongly for smaller groups."""

    table: Sized
    keys: Sequence[str]
    overall: Mapping[str, float | None]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        values: Mapping[str, Column],
        prior_weight: float,
        weight: Column,
    ) -> "ShrunkMeans":
        """Compute weighted group means, using the overall mean as a prior with ``prior_weight``."""
        group_sums = materialize(
            df.groupBy(*keys).agg(
                *(
                    F.sum(value * weight).alias(f"{name}_sum")
                    for name, value in values.items()
                ),
                *(
                    F.sum(when(value.isNotNull(), weight)).alias(f"{name}_weight")
                    for name, value in values.items()
                ),
            )
        )
        pooled_means = [
            try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_weight")) for name in values
        ]
        overall = dict(zip(values, group_sums.frame.agg(*pooled_means).first()))
        shrunk_means = [
            (
                (col(f"{name}_sum") + prior_weight * lit(overall[name]))
                / (col(f"{name}_weight") + prior_weight)
            ).alias(name)
            for name in values
        ]
        return cls(
            group_sums.reduce(lambda sums_df: sums_df.select(*keys, *shrunk_means)),
            keys,
            overall,
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Add one column per fitted value: the group mean, falling back to the overall mean."""
        joined_df = join_lookup(df, self.table, self.keys, match_nulls=True)
        return joined_df.withColumns(
            {name: coalesce(name, lit(mean)) for name, mean in self.overall.items()}
        )
