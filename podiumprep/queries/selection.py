"""Queries for selecting, filtering, sorting, deduplicating and joining entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from podiumprep.functions.columns import asc_nulls_last
from podiumprep.functions.missing import is_distinct_from
from podiumprep.operators.joins import join_lookup
from podiumprep.operators.ordering import number_rows
from podiumprep.operators.ranking import first_per_key, top_k
from podiumprep.plans.cleaning import repartition_by_athlete
from podiumprep.plans.questions import REPORT_YEAR
from podiumprep.plans.tallies import TALLY_KEY
from podiumprep.schemas import (
    BODY_MEASURES,
    ENTRY_COLUMNS,
    MEDAL_COUNT_COLUMNS,
    NO_MEDAL,
)
from podiumprep.sources.tables import read_entries, read_table

PREVIEW_ROWS = 5


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns needed to impute height and weight."""
    return read_entries(spark, data_dir).select("sex", "sport", *BODY_MEASURES)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the columns that can be derived from the country code, year and season."""
    return read_entries(spark, data_dir).drop("team", "games", "city")


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename entry columns to match the tally schema."""
    column_mapping = {
        "team": "country_name",
        "noc": "country_code",
        "city": "host_city",
    }
    return read_entries(spark, data_dir).withColumnsRenamed(column_mapping)


def filter_equals(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the entries for ``year``."""
    return read_entries(spark, data_dir).filter(col("games_year") == year)


def filter_not_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries that did not win gold, including those with a null medal."""
    return read_entries(spark, data_dir).filter(is_distinct_from(col("medal"), "Gold"))


def filter_entries(spark: SparkSession, data_dir: str, year: int = 2012) -> DataFrame:
    """Return the men's entries for ``year`` that did not win gold."""
    return filter_not_equals(spark, data_dir).filter(
        (col("games_year") == year) & (col("sex") == "M")
    )


def filter_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries that have a weight but no height."""
    entries = read_entries(spark, data_dir)
    return entries.filter(col("height").isNull() & col("weight").isNotNull())


def drop_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop entries with nulls. A null medal means no medal was won, so it is filled first."""
    return read_entries(spark, data_dir).fillna({"medal": NO_MEDAL}).dropna()


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicate entries."""
    return repartition_by_athlete(read_entries(spark, data_dir)).distinct()


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each athlete's earliest entry, breaking ties on the other columns in schema order."""
    tiebreakers = [
        name for name in ENTRY_COLUMNS if name not in ("athlete_id", "games_year")
    ]
    order = asc_nulls_last(["games_year", *tiebreakers])
    return first_per_key(
        repartition_by_athlete(read_entries(spark, data_dir)), ["athlete_id"], order
    )


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to all entries, ordered by year with nulls last."""
    return number_rows(read_entries(spark, data_dir), asc_nulls_last(["games_year"]))


def head_rows(
    spark: SparkSession, data_dir: str, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``rows`` entries, ordered by all columns for a deterministic preview."""
    return top_k(
        read_entries(spark, data_dir), asc_nulls_last(ENTRY_COLUMNS), rows, "position"
    )


def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the entries to the region lookup on ``noc``, adding region name and notes."""
    regions = read_table(spark, data_dir, "noc_regions")
    return join_lookup(
        read_entries(spark, data_dir), regions, ["noc"], match_nulls=True
    )


def join_inner_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the entries to the winter tallies on country code and year."""
    tallies = read_table(spark, data_dir, "winter_medals").select(
        col("country_code").alias("noc"), "games_year", *MEDAL_COUNT_COLUMNS
    )
    return join_lookup(
        read_entries(spark, data_dir), tallies, TALLY_KEY, "inner", match_nulls=True
    )


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the entries and the update feed by column name. Only feed rows have an ``update_id``."""
    updates = read_table(spark, data_dir, "entry_updates").drop(
        "recorded_at", "received_at"
    )
    return read_entries(spark, data_dir).unionByName(updates, allowMissingColumns=True)
