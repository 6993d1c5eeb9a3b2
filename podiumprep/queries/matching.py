"""Entity resolution queries that match countries and athletes across labels, codes and IDs."""

from pyspark.sql import DataFrame, SparkSession

from podiumprep.plans.countries import group_codes, suggest_regions
from podiumprep.plans.identities import resolve_identities
from podiumprep.sources.tables import TableFolder, read_entries


def suggest_country_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest matching region for each unmatched team label or country name."""
    return suggest_regions(TableFolder(spark, data_dir))


def country_code_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the codes of the same country, linking them transitively through shared names."""
    return group_codes(TableFolder(spark, data_dir))


def resolve_athlete_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each athlete ID to a person, merging duplicate IDs but keeping namesakes separate."""
    return resolve_identities(read_entries(spark, data_dir))
