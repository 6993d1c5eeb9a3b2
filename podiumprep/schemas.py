"""Input table schemas and shared domain constants.

An *entry* is one athlete's participation in one event at one games. A *tally* is one country's
medal count at one games. A *noc* is a three-letter National Olympic Committee (country) code.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MEASURES = ("age", "height", "weight")
BODY_MEASURES = ("height", "weight")
SEXES = ("F", "M")
SUMMER, WINTER = "Summer", "Winter"
SEASONS = (SUMMER, WINTER)
MEDALS = ("Gold", "Silver", "Bronze")
MEDAL_COUNT_COLUMNS = ("gold", "silver", "bronze")

# Sentinel strings for "no medal" and "no match in the lookup". Neither is treated as null.
NO_MEDAL = "None"
UNRESOLVED_LABEL = "None"

# The key of an entry in the update feed, and the columns that order its versions.
ENTRY_KEY = ("athlete_id", "games", "event_name")
UPDATE_VERSION_COLUMNS = ("recorded_at", "update_id")


def _build_fields(**field_types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in field_types.items()]


ENTRY_SCHEMA = StructType(
    _build_fields(
        athlete_id=LongType(),
        athlete_name=StringType(),
        sex=StringType(),
        age=DoubleType(),
        height=DoubleType(),
        weight=DoubleType(),
        team=StringType(),
        noc=StringType(),
        games=StringType(),
        games_year=IntegerType(),
        season=StringType(),
        city=StringType(),
        sport=StringType(),
        event_name=StringType(),
        medal=StringType(),
    )
)
ENTRY_COLUMNS = tuple(ENTRY_SCHEMA.names)

PROFILE_SCHEMA = StructType(
    _build_fields(
        athlete_id=LongType(),
        athlete_name=StringType(),
        sex=StringType(),
        birth_year=IntegerType(),
        height=DoubleType(),
        weight=DoubleType(),
    )
)
UPDATE_SCHEMA = StructType(
    _build_fields(
        update_id=LongType(),
        recorded_at=TimestampType(),
        received_at=TimestampType(),
        withdrawn=BooleanType(),
    )
    + ENTRY_SCHEMA.fields
)
DELIVERY_SCHEMA = StructType(
    _build_fields(file_id=LongType(), file_name=StringType(), csv_text=StringType())
)
REGION_SCHEMA = StructType(
    _build_fields(noc=StringType(), region_name=StringType(), notes=StringType())
)
TALLY_SCHEMA = StructType(
    _build_fields(
        games_year=IntegerType(),
        host_country=StringType(),
        host_city=StringType(),
        country_name=StringType(),
        country_code=StringType(),
        gold=LongType(),
        silver=LongType(),
        bronze=LongType(),
    )
)
LABEL_OVERRIDE_SCHEMA = StructType(
    _build_fields(noc=StringType(), team=StringType(), region_name=StringType())
)
CODE_OVERRIDE_SCHEMA = StructType(
    _build_fields(country_name=StringType(), country_code=StringType())
)

TABLE_SCHEMAS = {
    "athlete_events": ENTRY_SCHEMA,
    "athlete_profiles": PROFILE_SCHEMA,
    "entry_updates": UPDATE_SCHEMA,
    "entry_files": DELIVERY_SCHEMA,
    "noc_regions": REGION_SCHEMA,
    "summer_medals": TALLY_SCHEMA,
    "winter_medals": TALLY_SCHEMA,
    "label_overrides": LABEL_OVERRIDE_SCHEMA,
    "code_overrides": CODE_OVERRIDE_SCHEMA,
}
