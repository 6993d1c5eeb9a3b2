"""Data quality audits of the input tables and of the cleaning and join stages."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
    zeroifnull,
)

from podiumprep.functions.missing import is_distinct_from
from podiumprep.functions.numeric import sum_columns
from podiumprep.operators import lookups
from podiumprep.operators.dedupe import find_conflicting_keys, find_duplicate_rows
from podiumprep.operators.joins import union_with_source
from podiumprep.operators.quality import null_counts
from podiumprep.operators.sizing import materialize
from podiumprep.plans import integration, lineage, tallies
from podiumprep.plans.cleaning import (
    repartition_by_athlete,
    standardize_team_labels,
    won_medal,
)
from podiumprep.plans.preparation import Options, Preparation
from podiumprep.plans.validation import QUARANTINE, quarantine_invalid_entries
from podiumprep.schemas import ENTRY_KEY, MEDAL_COUNT_COLUMNS, MEDALS, SEASONS
from podiumprep.session import run_concurrently, new_scratch_path
from podiumprep.sources.tables import TableFolder, read_entries


def validate_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid entries separately; return invalid ones with their failed rules."""
    preparation = Preparation.from_folder(spark, data_dir)
    folder = new_scratch_path(spark, "validated")
    return quarantine_invalid_entries(
        preparation.entries, preparation.labels, folder
    ).read(QUARANTINE)


def entry_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each raw entry's value sources and whether it was merged or published."""
    path = new_scratch_path(spark, "lineage")
    lineage_df = lineage.entry_lineage(Preparation.from_folder(spark, data_dir))
    lineage_df.write.parquet(path)
    return spark.read.schema(lineage_df.schema).parquet(path)


def cleaned_category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the cleaned team, code, season and medal values to verify label standardization."""
    columns = ("team", "noc", "season", "medal")
    return lineage.profile_categories(Preparation.from_folder(spark, data_dir), columns)


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate raw entries with their occurrence counts."""
    return find_duplicate_rows(repartition_by_athlete(read_entries(spark, data_dir)))


def conflicting_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entry keys with conflicting rows, which may remain duplicated after cleaning."""
    conflicts = find_conflicting_keys(
        repartition_by_athlete(read_entries(spark, data_dir)), ENTRY_KEY
    )
    return conflicts.withColumnRenamed("row_count", "entry_count")


def profile_repair_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and nulls per column and stage to show which nulls were filled or remain."""
    preparation = Preparation.from_folder(spark, data_dir)
    with_regions, medal_table = preparation.stages("with_regions", "medal_table")

    # Profile the last three stages as subsets of one wide table, so deduplication runs only once.
    wide_df = integration.add_features(
        integration.left_join_medals(with_regions, medal_table)
    )
    has_tally = col(integration.HAS_TALLY_COLUMN)
    profiles = [
        null_counts(preparation.entries, {"raw": True}),
        null_counts(preparation.imputed, {"imputed": True}),
        null_counts(wide_df, {"cleaned": True, "regions": True, "final": has_tally}),
    ]
    stage = col("scope")
    column = col("column_name")
    belongs_to_stage = (
        when(stage == "cleaned", column.isin(preparation.cleaned.columns))
        .when(stage == "regions", column.isin(with_regions.columns))
        .otherwise(column != integration.HAS_TALLY_COLUMN)
    )
    return (
        reduce(DataFrame.unionByName, profiles)
        .filter(belongs_to_stage)
        .select(stage.alias("stage"), column, "row_count", "null_count")
    )


def unresolved_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return country codes that resolve to no region, the reason and whether an override exists."""
    tables = TableFolder(spark, data_dir)
    entries = tables["athlete_events"]
    regions = tables["noc_regions"]
    unresolved_codes = lookups.find_unresolved_keys(
        entries, regions, "noc", "region_name"
    )
    overridden_codes = tables["label_overrides"].select(
        "noc", lit(True).alias("overridden")
    )
    return unresolved_codes.join(overridden_codes, "noc", "left").select(
        "noc",
        when(col("listed"), "no_region").otherwise("absent").alias("reason"),
        col("row_count").alias("entry_count"),
        col("overridden").isNotNull().alias("has_override"),
    )


def key_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return codes present in one source but missing from another, before and after integration.

    Cleaning does not change codes or years, so distinct raw (code, year) pairs are sufficient.
    """
    preparation = Preparation.from_folder(spark, data_dir)
    entry_keys, medal_table = run_concurrently(
        spark,
        lambda: materialize(
            preparation.entries.select(*tallies.TALLY_KEY).distinct()
        ).frame,
        lambda: preparation.medal_table,
    )
    lookup = preparation.tables["noc_regions"]
    comparisons = {
        "entries_not_tallies": (entry_keys, medal_table.frame),
        "tallies_not_entries": (medal_table.frame, entry_keys),
        "tallies_not_lookup": (medal_table.frame, lookup),
        "final_not_lookup": (
            integration.filter_entries_with_tally(entry_keys, medal_table),
            lookup,
        ),
    }
    differences = {
        name: lookups.key_difference(*pair, "noc") for name, pair in comparisons.items()
    }
    return union_with_source("comparison", differences)


def team_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return team labels changed by cleaning, with their new values and entry/athlete counts."""
    preparation = Preparation.from_folder(spark, data_dir)
    label_counts = (
        preparation.entries.dropna(subset=["noc", "team"])
        .groupBy("noc", col("team").alias("raw_team"))
        .agg(
            count("*").alias("entry_count"),
            count_distinct("athlete_id").alias("athlete_count"),
        )
    )
    return (
        standardize_team_labels(label_counts, preparation.labels)
        .filter(is_distinct_from(col("team"), col("raw_team")))
        .withColumnRenamed("team", "clean_team")
        .select("noc", "raw_team", "clean_team", "entry_count", "athlete_count")
    )


def join_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the entry-to-tally join status and affected row counts per code and year."""
    preparation = Preparation.from_folder(spark, data_dir)
    join_key = list(tallies.TALLY_KEY)
    cleaned, medal_table = run_concurrently(
        spark,
        lambda: preparation.select_cleaned(*join_key, "medal"),
        lambda: preparation.medal_table,
    )
    entry_counts = cleaned.groupBy(*join_key).agg(
        count("*").alias("entry_count"), count_if(won_medal()).alias("medal_rows")
    )
    tally_keys = medal_table.frame.select(*join_key, lit(True).alias("tallied"))
    status = (
        when(col("entry_count").isNull(), "no_entries")
        .when(col("tallied").isNull(), "no_tally")
        .otherwise("matched")
    )
    report = entry_counts.join(tally_keys, join_key, "full").select(
        *join_key, status.alias("status"), "entry_count", "medal_rows"
    )
    return report.fillna(0, ["entry_count", "medal_rows"])


def recover_codes_by_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the default and participation-based codes for summer tallies with a null code."""
    tables = TableFolder(spark, data_dir)
    regions = tables["noc_regions"]
    overrides = tables["code_overrides"]
    participation = tallies.count_participation(tables["athlete_events"])
    null_code_tallies = (
        tables["summer_medals"]
        .filter(col("country_code").isNull())
        .select("games_year", "country_name", "country_code")
        .distinct()
    )
    with_default_codes = tallies.fill_missing_codes(
        null_code_tallies, regions, overrides
    ).withColumns(
        {"default_code": col("country_code"), "country_code": lit(None).cast("string")}
    )
    return (
        tallies.prefer_used_codes(with_default_codes, regions, participation)
        .withColumn("country_code", coalesce("country_code", "default_code"))
        .join(participation, ["country_code", "games_year"], "left")
        .select(
            "games_year",
            "country_name",
            "default_code",
            col("country_code").alias("best_code"),
            zeroifnull("entry_count").alias("entry_count"),
        )
    )


def tally_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published tallies with the medals in the entries, counting team medals once."""
    preparation = Preparation.from_folder(spark, data_dir, Options(match_seasons=True))
    join_key = list(tallies.SEASON_TALLY_KEY)
    entry_medals = (
        preparation.entries.filter(
            col("season").isin(*SEASONS) & col("medal").isin(*MEDALS)
        )
        .dropna(subset=join_key)
        .select(*join_key, "event_name", "medal")
        .distinct()
        .groupBy(*join_key)
        .agg(count("*").alias("entry_medals"))
    )
    total = sum_columns(*MEDAL_COUNT_COLUMNS).alias("tally_medals")
    tally_medals = preparation.medal_table.frame.select(*join_key, total)
    return (
        entry_medals.join(tally_medals, join_key, "full")
        .fillna(0, "entry_medals")
        .withColumn("difference", col("entry_medals") - col("tally_medals"))
    )


def shared_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names shared by multiple athletes, whose medals a ranking by name would combine."""
    athlete_stats = (
        read_entries(spark, data_dir)
        .filter(col("athlete_name").isNotNull())
        .groupBy("athlete_name", "athlete_id")
        .agg(count("*").alias("entries"), count_if(won_medal()).alias("medals"))
    )
    name_stats = athlete_stats.groupBy("athlete_name").agg(
        count("*").alias("athlete_count"),
        F.sum("entries").alias("entry_count"),
        F.sum("medals").alias("medal_rows"),
        F.max("medals").alias("most_by_one"),
    )
    return name_stats.filter(col("athlete_count") > 1)
