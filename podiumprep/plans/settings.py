"""Defaults for running the batch job on the commonly published CSV files."""

from pyspark.sql import DataFrame, SparkSession

from podiumprep.functions.columns import explode_records
from podiumprep.schemas import TABLE_SCHEMAS

# Maps lowercased headers in the published files to this library's column names, where they differ.
HEADER_ALIASES = {
    "id": "athlete_id",
    "name": "athlete_name",
    "year": "games_year",
    "event": "event_name",
    "region": "region_name",
}

# Team and region labels for codes that are missing or have no region in the published lookup.
LABEL_OVERRIDES = [
    (
        "ROT",
        "Team of Refugee Olympic Athletes",
        "Team of Refugee Olympic Athletes/Undefined",
    ),
    ("SGP", "Singapore", "Singapore"),
    ("TUV", "Tuvalu", "Tuvalu"),
    ("UNK", "Unknown", "Unknown"),
]

# Codes for country names in the published tallies that do not match any region name.
CODE_OVERRIDES = [
    ("Chinese Taipei", "TPE"),
    ("Great Britain", "GBR"),
    ("Independent Olympic Athletes", "IOA"),
    ("Trinidad and Tobago", "TTO"),
    ("United States", "USA"),
]


def build_default_overrides(spark: SparkSession) -> dict[str, DataFrame]:
    """Build the default label and code override tables, keyed by table name."""
    rows_by_table = {
        "label_overrides": LABEL_OVERRIDES,
        "code_overrides": CODE_OVERRIDES,
    }
    return {
        name: spark.range(1, numPartitions=1).select(
            explode_records(dict(zip(TABLE_SCHEMAS[name].names, row)) for row in rows)
        )
        for name, rows in rows_by_table.items()
    }
