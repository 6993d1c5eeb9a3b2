"""Predict medal probabilities per entry and medal counts per team."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, exp, lit, log

from podiumprep.functions.columns import named
from podiumprep.functions.numeric import floor_to_multiple
from podiumprep.models.group_means import ShrunkMeans
from podiumprep.models.linear import feature_vector, linear_score
from podiumprep.operators.sizing import materialize
from podiumprep.plans.cleaning import won_medal
from podiumprep.schemas import MEASURES
from podiumprep.session import checkpoint, run_concurrently

# Above this many entries, a team's or sport's own medal rate outweighs the overall rate.
PRIOR_ENTRIES = 20
# The weight of a past Games in a team's medal rate halves after this many years.
HALF_LIFE_YEARS = 32

_BIN_WIDTH = 10
_RATE_EPSILON = 1e-6
_RIDGE_PENALTY = 1e-4
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class MedalChanceModel:
    """Logistic regression for the probability that a cleaned entry wins a medal.

    The features are the team and sport medal rates, sex, and the deviations of age, height and
    weight from their means for the sport and sex. ``baselines`` holds those rates and means.
    """

    baselines: Sequence[ShrunkMeans]
    log_odds: Column

    @classmethod
    def fit(cls, cleaned_df: DataFrame) -> "MedalChanceModel":
        """Fit on counts of similar entries, so the training set levels off as the history grows."""
        aggregated_df = checkpoint(_aggregate_similar_entries(cleaned_df))
        if aggregated_df.isEmpty():
            return cls(baselines=[], log_odds=lit(None).cast("double"))

        fit_means = partial(
            ShrunkMeans.fit,
            aggregated_df,
            prior_weight=PRIOR_ENTRIES,
            weight=col("entries"),
        )
        measures = {f"_usual_{name}": col(name) for name in MEASURES}
        baselines = run_concurrently(
            aggregated_df.sparkSession,
            lambda: fit_means(["team"], {"_team_rate": col("label")}),
            lambda: fit_means(["sport"], {"_sport_rate": col("label")}),
            lambda: fit_means(["sport", "sex_f", "sex_m"], measures),
        )
        terms = [
            _log_odds(col("_team_rate")),
            _log_odds(col("_sport_rate")),
            col("sex_f"),
            *(measure - col(mean_col) for mean_col, measure in measures.items()),
        ]
        training_df = _join_baselines(baselines, aggregated_df).select(
            feature_vector(terms), "label", "entries"
        )
        estimator = LogisticRegression(
            weightCol="entries",
            family="binomial",
            regParam=_RIDGE_PENALTY,
            tol=_TOLERANCE,
        )
        return cls(baselines, linear_score(estimator.fit(training_df), terms))

    def predict(self, cleaned_df: DataFrame) -> DataFrame:
        """Add ``probability``, which is null only if the training data was empty."""
        probability = 1 / (1 + exp(-self.log_odds))
        return _join_baselines(self.baselines, cleaned_df).select(
            *map(named, cleaned_df.columns), probability.alias("probability")
        )


def forecast_team_medals(cleaned_df: DataFrame, year: int) -> DataFrame:
    """Return ``entry_count``, actual ``medal_rows`` and their ``forecast`` per team in ``year``.

    The forecast is the entry count times the team's medal rate in earlier years. Recent years are
    weighted more heavily, and teams with little or no history are shrunk toward the overall rate.
    """
    team_years_df = materialize(
        cleaned_df.filter(col("team").isNotNull() & (col("games_year") <= year))
        .groupBy("team", "games_year")
        .agg(count("*").alias("entry_count"), count_if(won_medal()).alias("medal_rows"))
    ).frame
    recency_weight = F.pow(0.5, (float(year) - col("games_year")) / HALF_LIFE_YEARS)
    medal_rates = ShrunkMeans.fit(
        team_years_df.filter(col("games_year") < year),
        ["team"],
        {"rate": col("medal_rows") / col("entry_count")},
        PRIOR_ENTRIES,
        weight=col("entry_count") * recency_weight,
    )
    teams_df = medal_rates.attach(team_years_df.filter(col("games_year") == year))
    forecast = (col("entry_count") * col("rate")).alias("forecast")
    return teams_df.select("team", "entry_count", "medal_rows", forecast)


def _aggregate_similar_entries(cleaned_df: DataFrame) -> DataFrame:
    """Count entries and average their measures by team, sport, sex, label and measure bins."""
    label = won_medal().cast("double").alias("label")
    bins = [
        floor_to_multiple(col(name), _BIN_WIDTH).alias(f"{name}_band")
        for name in MEASURES
    ]
    return cleaned_df.groupBy("team", "sport", "sex_f", "sex_m", label, *bins).agg(
        count("*").alias("entries"), *(avg(name).alias(name) for name in MEASURES)
    )


def _join_baselines(baselines: Sequence[ShrunkMeans], df: DataFrame) -> DataFrame:
    for baseline in baselines:
        df = baseline.attach(df)
    return df


def _log_odds(rate: Column) -> Column:
    return log((rate + _RATE_EPSILON) / (1 - rate + _RATE_EPSILON))
