"""Country code recovery and deduplication for medal tallies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, struct

from podiumprep.functions.columns import desc_nulls_last
from podiumprep.operators.lookups import invert_lookup, lookup_fill, override_by_key
from podiumprep.operators.ranking import first_per_key
from podiumprep.operators.sizing import materialize
from podiumprep.schemas import MEDAL_COUNT_COLUMNS, SUMMER, UNRESOLVED_LABEL, WINTER

TALLY_KEY = ("noc", "games_year")
SEASON_TALLY_KEY = (*TALLY_KEY, "season")

_YEAR_COUNTRY_KEY = ["games_year", "country_name"]


def fill_missing_codes(
    tallies: DataFrame, regions: DataFrame, overrides: DataFrame
) -> DataFrame:
    """Fill missing codes by looking up the country name, falling back to the manual overrides.

    If a region has several codes, the last in sort order is used even if it is obsolete; see
    :func:`prefer_used_codes`. Unresolved codes are set to the string ``None``.
    """
    code_lookup = materialize(
        invert_lookup(_build_code_lookup(regions), "country_code", "country_name")
    )
    filled = lookup_fill(
        tallies, "country_code", code_lookup, "country_name", default=UNRESOLVED_LABEL
    )
    is_unresolved = col("country_code") == UNRESOLVED_LABEL
    return override_by_key(
        filled, "country_code", overrides, "country_name", is_unresolved
    )


def count_participation(entries: DataFrame) -> DataFrame:
    """Return the materialized ``entry_count`` per ``country_code`` and ``games_year``."""
    counts = entries.groupBy(col("noc").alias("country_code"), "games_year")
    return materialize(counts.agg(count("*").alias("entry_count"))).frame


def prefer_used_codes(
    tallies: DataFrame, regions: DataFrame, participation: DataFrame
) -> DataFrame:
    """Fill each missing code with the region's code that has the most entries in that year."""
    most_used_codes = (
        tallies.filter(col("country_code").isNull())
        .select(*_YEAR_COUNTRY_KEY)
        .distinct()
        .join(_build_code_lookup(regions), "country_name")
        .join(participation, ["country_code", "games_year"], "left")
        .groupBy(*_YEAR_COUNTRY_KEY)
        .agg(
            F.max(struct("entry_count", "country_code"))["country_code"].alias(
                "used_code"
            )
        )
    )
    return (
        tallies.join(most_used_codes, _YEAR_COUNTRY_KEY, "left")
        .withColumn("country_code", coalesce("country_code", "used_code"))
        .select(*tallies.columns)
    )


def combine_tallies(
    summer: DataFrame, winter: DataFrame, by_season: bool = False
) -> DataFrame:
    """Union the tallies and deduplicate by code and year, plus season if ``by_season`` is set.

    Tallies with the same key are never summed. Summer takes precedence, then higher medal counts.
    """
    key = SEASON_TALLY_KEY if by_season else TALLY_KEY

    def select_with_season(tallies: DataFrame, season: str) -> DataFrame:
        code = col("country_code").alias("noc")
        return tallies.select(
            code, "games_year", lit(season).alias("season"), *MEDAL_COUNT_COLUMNS
        )

    combined = select_with_season(summer, SUMMER).unionByName(
        select_with_season(winter, WINTER)
    )
    precedence = [desc(col("season") == SUMMER), *desc_nulls_last(MEDAL_COUNT_COLUMNS)]
    return first_per_key(combined, key, precedence).select(*key, *MEDAL_COUNT_COLUMNS)


def _build_code_lookup(regions: DataFrame) -> DataFrame:
    return regions.select(
        col("noc").alias("country_code"), col("region_name").alias("country_name")
    )
