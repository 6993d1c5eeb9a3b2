"""Join regions and medal tallies to cleaned entries and derive features, in batch or streaming."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from podiumprep.functions.numeric import body_mass_index, sum_columns
from podiumprep.operators.joins import join_lookup
from podiumprep.operators.lookups import lookup_replace
from podiumprep.operators.sizing import Sized
from podiumprep.schemas import MEDAL_COUNT_COLUMNS

YEARLY_COUNT_COLUMNS = {name: f"team_{name}_per_year" for name in MEDAL_COUNT_COLUMNS}
ADDED_COLUMNS = (
    "region_name",
    *YEARLY_COUNT_COLUMNS.values(),
    "total_medals_per_year",
    "bmi",
)
HAS_TALLY_COLUMN = "_has_tally"


def attach_regions(entries: DataFrame, labels: Sized) -> DataFrame:
    """Add ``region_name``, null for unknown codes."""
    return lookup_replace(entries, "region_name", labels, "noc")


def left_join_medals(entries: DataFrame, tallies: Sized) -> DataFrame:
    """Left join medal counts by country and year, flagging matches in ``HAS_TALLY_COLUMN``."""
    medal_counts = tallies.reduce(
        lambda df: df.withColumnsRenamed(YEARLY_COUNT_COLUMNS).withColumn(
            HAS_TALLY_COLUMN, lit(True)
        )
    )
    return join_lookup(entries, medal_counts, get_tally_join_keys(tallies))


def attach_medals(entries: DataFrame, tallies: Sized) -> DataFrame:
    """Add the medal counts, dropping entries with no tally for their country and year."""
    return (
        left_join_medals(entries, tallies)
        .filter(HAS_TALLY_COLUMN)
        .drop(HAS_TALLY_COLUMN)
    )


def filter_entries_with_tally(entries: DataFrame, tallies: Sized) -> DataFrame:
    """Semi join on the tallies to return the entries that :func:`attach_medals` would keep."""
    return join_lookup(entries, tallies, get_tally_join_keys(tallies), "semi")


def add_features(entries: DataFrame) -> DataFrame:
    """Add the team's ``total_medals_per_year`` and the athlete's ``bmi``."""
    return entries.withColumns(
        {
            "total_medals_per_year": sum_columns(*YEARLY_COUNT_COLUMNS.values()),
            "bmi": body_mass_index(col("weight"), col("height")),
        }
    )


def enrich_entries(cleaned: DataFrame, labels: Sized, tallies: Sized) -> DataFrame:
    """Add regions, medal counts and derived features to cleaned entries."""
    return add_features(attach_medals(attach_regions(cleaned, labels), tallies))


def get_tally_join_keys(tallies: Sized) -> list[str]:
    """Return the join keys of the tallies, which may include the season."""
    return [name for name in tallies.frame.columns if name not in MEDAL_COUNT_COLUMNS]
