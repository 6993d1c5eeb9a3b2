"""Identify the codes and labels that refer to the same country."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from podiumprep.operators.components import label_components, link_by_shared_value
from podiumprep.operators.fuzzy import find_nearest_match
from podiumprep.operators.joins import join_lookup
from podiumprep.operators.lookups import key_difference
from podiumprep.operators.sizing import materialize

MAX_EDIT_DISTANCE = 3

# Table name -> (code column, name column).
_CODE_NAME_COLUMNS = {
    "noc_regions": ("noc", "region_name"),
    "label_overrides": ("noc", "region_name"),
    "summer_medals": ("country_code", "country_name"),
    "winter_medals": ("country_code", "country_name"),
    "code_overrides": ("country_code", "country_name"),
}
# Table name -> label column whose values should match a region name.
_LABEL_COLUMNS = {
    "athlete_events": "team",
    "summer_medals": "country_name",
    "winter_medals": "country_name",
}


def suggest_regions(
    tables: Mapping[str, DataFrame], max_edits: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Suggest the closest region name for each unmatched team label or country name."""
    labels = reduce(
        DataFrame.union,
        (
            tables[table].select(col(column).alias("label"))
            for table, column in _LABEL_COLUMNS.items()
        ),
    )
    regions = tables["noc_regions"].select(col("region_name").alias("label"))
    return find_nearest_match(
        key_difference(labels, regions, "label"), regions, max_edits
    )


def group_codes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Group codes into connected components, linking those that share a name in any source.

    Returns one row per ``noc`` with its group's minimum code, code count and entry count.
    """
    source_pairs = [
        tables[table].select(*columns, lit(0)).toDF("noc", "name", "entries")
        for table, columns in _CODE_NAME_COLUMNS.items()
    ]
    pairs = reduce(
        DataFrame.unionByName,
        source_pairs,
        _most_frequent_teams(tables["athlete_events"]),
    )
    pairs = materialize(pairs.filter(col("noc").isNotNull())).frame

    codes = pairs.groupBy("noc").agg(F.sum("entries").alias("entries"))
    edges = link_by_shared_value(pairs, "noc", "name")
    components = materialize(label_components(codes, "noc", edges, "group_code"))
    totals = components.reduce(
        lambda df: df.groupBy("group_code").agg(
            count("*").alias("code_count"), F.sum("entries").alias("group_entries")
        )
    )
    return join_lookup(components.frame.drop("entries"), totals, ["group_code"])


def _most_frequent_teams(entries: DataFrame) -> DataFrame:
    """Return each code's most frequent team label. Rarer labels name multinational clubs."""
    team_counts = entries.groupBy("noc", "team").count()
    sort_key = struct(-col("count"), "team")
    return team_counts.groupBy("noc").agg(
        F.min(when(col("team").isNotNull(), sort_key))["team"].alias("name"),
        F.sum("count").alias("entries"),
    )
