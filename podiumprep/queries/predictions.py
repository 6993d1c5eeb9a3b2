"""Queries for predicting a holdout year from earlier years, and for clustering body types."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from podiumprep.models.clusters import cluster_points
from podiumprep.models.medals import MedalChanceModel, forecast_team_medals
from podiumprep.models.weight import WeightModel
from podiumprep.plans.cleaning import won_medal
from podiumprep.plans.preparation import Preparation
from podiumprep.plans.questions import REPORT_YEAR
from podiumprep.schemas import MEASURES, SUMMER
from podiumprep.sources.tables import read_entries

NUM_CLUSTERS = 6


def impute_weight_learned(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Predict weight for entries where it is null and for all entries in the holdout year."""
    entries = read_entries(spark, data_dir).select(
        "athlete_id", "games_year", "event_name", "noc", "sex", "sport", *MEASURES
    )
    model = WeightModel.fit(entries.filter(col("games_year") < year))
    return model.predict(
        entries.filter(col("weight").isNull() | (col("games_year") == year))
    )


def medal_probability(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Predict each holdout-year entry's medal probability, with the actual outcome in ``won``."""
    preparation = Preparation.from_folder(spark, data_dir)
    feature_columns = ("sport", "team", "sex_f", "sex_m", *MEASURES)
    history = preparation.select_cleaned("games_year", "medal", *feature_columns)
    holdout = preparation.cleaned.filter(col("games_year") == year).select(
        "athlete_id", "event_name", *feature_columns, won_medal().alias("won")
    )
    return MedalChanceModel.fit(history.filter(col("games_year") < year)).predict(
        holdout
    )


def team_medal_forecast(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return each team's forecast and actual medals at the summer games of the holdout year."""
    preparation = Preparation.from_folder(spark, data_dir)
    cleaned = preparation.select_cleaned("season", "games_year", "team", "medal")
    return forecast_team_medals(cleaned.filter(col("season") == SUMMER), year)


def physique_clusters(
    spark: SparkSession, data_dir: str, types: int = NUM_CLUSTERS
) -> DataFrame:
    """Assign a cluster to each combination of age, height and weight in the cleaned entries."""
    measures = Preparation.from_folder(spark, data_dir).select_cleaned(*MEASURES)
    return cluster_points(measures, MEASURES, types).withColumnRenamed(
        "row_count", "entry_count"
    )
