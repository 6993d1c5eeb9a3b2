"""Queries for correcting labels and codes with lookups, and for encoding or converting columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, posexplode

from podiumprep.functions import numeric
from podiumprep.functions.columns import named
from podiumprep.operators import encode, lookups
from podiumprep.operators.joins import join_lookup
from podiumprep.operators.sizing import Sized, materialize
from podiumprep.plans import recovery
from podiumprep.schemas import ENTRY_KEY, MEASURES, SEXES, UNRESOLVED_LABEL
from podiumprep.session import new_scratch_path
from podiumprep.sources.tables import read_entries, read_table


def replace_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the team label ``"nan"``, a missing value exported as a string, with null."""
    return read_entries(spark, data_dir).replace("nan", None, subset="team")


def standardize_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize case and whitespace in the categorical and code columns."""
    return recovery.standardize_spellings(read_entries(spark, data_dir))


def override_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the team label for codes that have a manual override."""
    overrides = read_table(spark, data_dir, "label_overrides")
    return lookups.override_by_key(
        read_entries(spark, data_dir), "team", overrides, "noc"
    )


def lookup_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each team label with the region of its code, or ``"None"`` for unmatched codes."""
    team_lookup = read_table(spark, data_dir, "noc_regions").withColumnRenamed(
        "region_name", "team"
    )
    return lookups.lookup_replace(
        read_entries(spark, data_dir), "team", team_lookup, "noc", UNRESOLVED_LABEL
    )


def override_unresolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``lookup_replace``, then apply manual label overrides to unmatched codes only."""
    overrides = read_table(spark, data_dir, "label_overrides")
    is_unresolved = col("team") == UNRESOLVED_LABEL
    relabelled = lookup_replace(spark, data_dir)
    return lookups.override_by_key(relabelled, "team", overrides, "noc", is_unresolved)


def build_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest code per raw team label, flagging pairs retained in the inverse lookup."""
    lookup = _get_latest_codes(read_entries(spark, data_dir))
    inverse_lookup = lookup.reduce(
        lambda df: lookups.invert_lookup(df, "team", "noc").toDF("noc", "inverse_team")
    )
    return join_lookup(lookup.frame, inverse_lookup, ["noc"]).select(
        "team",
        "noc",
        "code_count",
        (col("team") == col("inverse_team")).alias("wins_inverse"),
    )


def invert_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invert the latest-code lookup, keeping the lexicographically greatest team label per code."""
    return lookups.invert_lookup(
        _get_latest_codes(read_entries(spark, data_dir)).frame, "team", "noc"
    )


def lookup_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null codes with the latest code of the entry's team label."""
    entries = read_entries(spark, data_dir)
    return lookups.lookup_fill(entries, "noc", _get_latest_codes(entries), "team")


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace ``sex`` with the one-hot indicator columns ``sex_f`` and ``sex_m``."""
    return encode.one_hot_encode(read_entries(spark, data_dir), "sex", SEXES)


def one_hot_discovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode ``sport``, write the result, and count the ones and zeros per indicator."""
    entries = read_entries(spark, data_dir)
    sports = encode.discover_categories(entries, "sport")
    encoded = encode.one_hot_encode(entries, "sport", sports)
    path = new_scratch_path(spark, "one-hot")
    encoded.write.parquet(path)

    indicator_columns = encoded.columns[len(entries.columns) - 1 :]
    indicator_sums = array(*(F.sum(named(name)) for name in indicator_columns)).cast(
        "array<bigint>"
    )
    reloaded = spark.read.schema(encoded.schema).parquet(path)
    return (
        reloaded.agg(count("*").alias("rows"), indicator_sums.alias("sums"))
        .select("rows", posexplode("sums").alias("index", "ones"))
        .select(
            lit(sports).cast("array<string>")[col("index")].alias("sport"),
            (col("index") + 1).alias("position"),
            "ones",
            (col("rows") - col("ones")).alias("zeros"),
        )
    )


def bmi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a body mass index column computed from observed height and weight, without imputation."""
    bmi_expr = numeric.body_mass_index(col("weight"), col("height"))
    return read_entries(spark, data_dir).withColumn("bmi", bmi_expr)


def round_half_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the measures to whole numbers using half-even rounding."""
    rounded_columns = {name: numeric.round_half_even(col(name)) for name in MEASURES}
    return read_entries(spark, data_dir).withColumns(rounded_columns)


def cast_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entry keys with a string ID and a double year, for tools without 64-bit integers."""
    cast_columns = {
        "athlete_id": col("athlete_id").cast("string"),
        "games_year": col("games_year").cast("double"),
    }
    return (
        read_entries(spark, data_dir)
        .select(*ENTRY_KEY, "games_year")
        .withColumns(cast_columns)
    )


def _get_latest_codes(entries: DataFrame) -> Sized:
    """Return the latest ``noc`` and the number of codes (``code_count``) per raw team label."""
    valid_entries = entries.dropna(subset=["team", "noc"])
    return materialize(
        lookups.build_lookup(valid_entries, "team", "noc", ["games_year"], "code_count")
    )
