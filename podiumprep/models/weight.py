"""Predict an athlete's weight from sex, sport, height and age."""

from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, lit, when

from podiumprep.functions.missing import nan_to_null
from podiumprep.models.group_means import ShrunkMeans
from podiumprep.models.linear import feature_vector, linear_score
from podiumprep.session import checkpoint

_PRIOR_ENTRIES = 2
_RIDGE_PENALTY = 1e-6


@dataclass(frozen=True)
class WeightModel:
    """Mean weight by sex and sport (``usual``), plus a ``correction`` for height and age.

    The correction is a linear regression on the deviations of height and age from their group
    means. A missing value or non-positive height contributes nothing to it.
    """

    usual: ShrunkMeans
    correction: Column

    @classmethod
    def fit(cls, entries_df: DataFrame) -> "WeightModel":
        """Fit on entries with a known weight, aggregating identical features into one example."""
        aggregated_df = checkpoint(
            nan_to_null(entries_df)
            .dropna(subset="weight")
            .groupBy("sex", "sport", "height", "age")
            .agg(avg("weight").alias("weight"), count("*").alias("entries"))
        )
        weight, age = col("weight"), col("age")
        height = when(col("height") > 0, col("height"))
        measures = {"_usual_weight": weight, "_usual_height": height, "_usual_age": age}
        group_means = ShrunkMeans.fit(
            aggregated_df, ["sex", "sport"], measures, _PRIOR_ENTRIES, col("entries")
        )
        if group_means.overall["_usual_weight"] is None:
            return cls(group_means, correction=lit(0.0))

        terms = [height - col("_usual_height"), age - col("_usual_age")]
        residual = (weight - col("_usual_weight")).alias("label")
        training_df = group_means.attach(aggregated_df).select(
            feature_vector(terms), residual, "entries"
        )
        estimator = LinearRegression(
            weightCol="entries", solver="normal", regParam=_RIDGE_PENALTY
        )
        return cls(
            group_means, correction=linear_score(estimator.fit(training_df), terms)
        )

    def predict(self, entries_df: DataFrame) -> DataFrame:
        """Add ``predicted_weight``, which is null only if the training data had no weights."""
        return (
            self.usual.attach(nan_to_null(entries_df))
            .withColumn("predicted_weight", col("_usual_weight") + self.correction)
            .drop(*self.usual.overall)
        )
