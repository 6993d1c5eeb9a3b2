"""Queries for imputing missing entry values and evaluating the imputation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from podiumprep.functions.columns import explode_records
from podiumprep.models import chained
from podiumprep.operators import impute, joins
from podiumprep.plans.cleaning import (
    impute_body_measures,
    fit_fill_values,
    has_known_sex,
)
from podiumprep.plans.recovery import fill_from_own_entries
from podiumprep.schemas import BODY_MEASURES, ENTRY_KEY, MEASURES, NO_MEDAL, WINTER
from podiumprep.sources.tables import read_entries, read_table

MALE_WINTER_HEIGHT = 180


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null medals with the string ``"None"``."""
    return read_entries(spark, data_dir).fillna({"medal": NO_MEDAL})


def fill_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null heights with a default value for men at winter games."""
    is_male_winter_entry = (col("sex") == "M") & (col("season") == WINTER)
    entries = read_entries(spark, data_dir)
    return impute.fill_where(
        entries, "height", MALE_WINTER_HEIGHT, is_male_winter_entry
    )


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages with the rounded mean age."""
    return impute.fill_with_mean(read_entries(spark, data_dir), ["age"])


def impute_group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute height and weight with the mean by sex and sport, where the group has observations."""
    entries = read_entries(spark, data_dir)
    return impute_body_measures(entries, fit_fill_values(entries), fall_back=False)


def impute_hierarchical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute height and weight by sex and sport, falling back to sex alone."""
    entries = read_entries(spark, data_dir)
    return impute_body_measures(entries, fit_fill_values(entries))


def impute_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute all measures with the median by sex and sport."""
    return impute.fill_with_group_median(
        read_entries(spark, data_dir), MEASURES, ["sex", "sport"]
    )


def impute_from_own_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values from the same athlete's other entries where possible."""
    return fill_from_own_entries(read_entries(spark, data_dir))


def impute_chained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries missing height or weight, imputing each measure from the other."""
    entries = read_entries(spark, data_dir)
    imputed = chained.impute_chained(entries, fit_fill_values(entries))
    return imputed.select(*ENTRY_KEY, "sex", "sport", *BODY_MEASURES)


def combine_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in the entries from athlete profiles, and include profiles with no entries."""
    profiles = read_table(spark, data_dir, "athlete_profiles")
    return joins.combine_first(read_entries(spark, data_dir), profiles, ["athlete_id"])


def group_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observation count, mean and fill value per measure, sex and sport."""
    fill_values = fit_fill_values(read_entries(spark, data_dir))
    return fill_values.describe_groups(BODY_MEASURES).filter(has_known_sex())


def group_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sports and missing values per measure and sex, split by whether a group mean exists."""
    return (
        group_fill_values(spark, data_dir)
        .groupBy("measure", "sex", "observed")
        .agg(
            count("*").alias("sport_count"),
            F.sum(col("row_count") - col("observed_count")).alias("gap_count"),
        )
    )


def imputation_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the imputation error against athlete profiles per measure, sex and sport.

    Nulls are pre-aggregated per athlete, so only the counts are joined with the profiles.
    """
    entries = read_entries(spark, data_dir)
    null_counts = (
        entries.filter(col("height").isNull() | col("weight").isNull())
        .groupBy("athlete_id", "sex", "sport")
        .agg(
            *(
                count_if(col(name).isNull()).alias(f"{name}_gaps")
                for name in BODY_MEASURES
            )
        )
        .withColumns({name: lit(None).cast("double") for name in BODY_MEASURES})
    )
    ground_truth = read_table(spark, data_dir, "athlete_profiles").select(
        "athlete_id", *(col(name).alias(f"true_{name}") for name in BODY_MEASURES)
    )
    errors = explode_records(
        {
            "measure": name,
            "gaps": col(f"{name}_gaps"),
            "error": col(name) - col(f"true_{name}"),
        }
        for name in BODY_MEASURES
    )
    null_count, error = col("gaps"), col("error")
    return (
        impute_body_measures(
            null_counts.join(ground_truth, "athlete_id"), fit_fill_values(entries)
        )
        .select("sex", "sport", errors)
        .filter((null_count > 0) & error.isNotNull())
        .groupBy("measure", "sex", "sport")
        .agg(
            F.sum(null_count).alias("compared_count"),
            (F.sum(null_count * error) / F.sum(null_count)).alias("mean_error"),
            (F.sum(null_count * F.abs(error)) / F.sum(null_count)).alias(
                "mean_abs_error"
            ),
        )
    )
