"""Queries for the batch job's ETL stages and for incremental updates to its tables."""

from pyspark.sql import DataFrame, SparkSession

from podiumprep.plans.batch_job import run_delivery_job, run_recovery_job
from podiumprep.plans.preparation import Options, Preparation
from podiumprep.plans.publishing import PublishedFeatures
from podiumprep.plans.updates import EntryStore
from podiumprep.session import new_scratch_path
from podiumprep.sources.tables import read_entries, read_table


def etl_clean_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute measures, standardize medals and teams, encode sex and deduplicate the entries."""
    return Preparation.from_folder(spark, data_dir).cleaned


def etl_clean_medal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summer tallies with missing country codes looked up by country name."""
    return Preparation.from_folder(spark, data_dir).summer_tallies


def etl_attach_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned entries joined with their regions."""
    return Preparation.from_folder(spark, data_dir).with_regions


def etl_medal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summer and winter tallies, deduplicated by country code and year."""
    return Preparation.from_folder(spark, data_dir).medal_table.frame


def etl_attach_medals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned entries that match a tally, with their region and its medal counts."""
    return Preparation.from_folder(spark, data_dir).with_medals


def etl_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table: integrated entries with the team's medal total and BMI."""
    return Preparation.from_folder(spark, data_dir).features


def etl_season_aware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table with tallies joined by season and codes filled by participation."""
    options = Options(match_seasons=True, prefer_used_codes=True)
    return Preparation.from_folder(spark, data_dir, options).features


def etl_with_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table with spelling and null repairs, flagging recovered entries."""
    options = Options(standardize_spellings=True, fill_from_own_entries=True)
    preparation = Preparation.from_folder(spark, data_dir, options)
    exported, _ = run_recovery_job(
        preparation, new_scratch_path(spark, "recovered"), compress=True
    )
    return exported


def etl_from_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from the delivered files, export it as CSV and read it back."""
    folder = new_scratch_path(spark, "deliveries")
    return run_delivery_job(
        read_table(spark, data_dir, "entry_files"),
        Preparation.from_folder(spark, data_dir),
        output=f"{folder}/features",
        quarantine=f"{folder}/quarantine",
    )


def merge_entry_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the update feed into a stored copy of the entries and return the result."""
    store = EntryStore(spark, new_scratch_path(spark, "entries"))
    store.load(read_entries(spark, data_dir))
    store.merge(read_table(spark, data_dir, "entry_updates"))
    return store.entries()


def refresh_published_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feature table, refresh it from the update feed and return the result."""
    preparation = Preparation.from_folder(spark, data_dir)
    store = EntryStore(spark, new_scratch_path(spark, "entries"))
    store.load(preparation.entries)
    published = PublishedFeatures(
        new_scratch_path(spark, "published"), store, preparation
    )
    published.publish()
    published.refresh(read_table(spark, data_dir, "entry_updates"))
    return published.read()
