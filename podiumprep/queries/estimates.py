"""Approximate profiles and samples for quick exploration of very large datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from podiumprep.operators import sketches
from podiumprep.operators.density import kernel_density
from podiumprep.operators.distribution import Distribution
from podiumprep.plans.preparation import Preparation
from podiumprep.schemas import MEASURES
from podiumprep.sources.tables import read_entries, with_row_id

FREQUENT_NAME_SHARE = 0.001
SAMPLE_ROWS_PER_SPORT = 200
# BMI differences below this threshold are floating-point error.
MIN_BMI_SPREAD = 1e-9


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the measures and BMI per sport."""
    measures = [*MEASURES, "bmi"]
    return sketches.approx_quartiles(
        _load_features_with_sport(spark, data_dir, *measures), measures, ["sport"]
    )


def approx_bmi_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a binned kernel density estimate of BMI per sport."""
    bmi_values = _load_features_with_sport(spark, data_dir, "bmi").withColumnRenamed(
        "bmi", "value"
    )
    distribution = Distribution.of_values(bmi_values, ["sport"])
    return kernel_density(distribution, binned=True, least_spread=MIN_BMI_SPREAD)


def approx_distinct_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct athlete and name counts per country code, per sport and overall."""
    columns_by_alias = {"athletes": "athlete_id", "athlete_names": "athlete_name"}
    estimates = sketches.approx_distinct(
        read_entries(spark, data_dir), columns_by_alias, ["noc", "sport"]
    )
    return estimates.withColumnRenamed("row_count", "entry_count")


def approx_frequent_names(
    spark: SparkSession, data_dir: str, min_share: float = FREQUENT_NAME_SHARE
) -> DataFrame:
    """Find the most frequent athlete names without counting every distinct name."""
    names = sketches.frequent_values(
        read_entries(spark, data_dir), "athlete_name", min_share
    )
    return names.withColumnRenamed("total_count", "named_rows")


def pair_plot_sample(
    spark: SparkSession, data_dir: str, rows: int = SAMPLE_ROWS_PER_SPORT
) -> DataFrame:
    """Draw a reproducible per-sport sample of entries with no null measures, for scatter plots."""
    plot_columns = ("athlete_id", "games_year", "event_name", "sex", *MEASURES)
    entries = with_row_id(read_entries(spark, data_dir), "row_id")
    eligible = entries.dropna(subset=["sport", *MEASURES]).select(
        "sport", "row_id", *plot_columns
    )
    sample = sketches.sample_per_group(eligible, ["sport"], rows, "row_id")
    return sample.select(
        "sport", "sample_no", col("group_rows").alias("sport_rows"), *plot_columns
    )


def _load_features_with_sport(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    features = Preparation.from_folder(spark, data_dir).select_features(
        "sport", *columns
    )
    return features.filter(col("sport").isNotNull())
