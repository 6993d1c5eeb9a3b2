"""Row-level lineage: how raw entries are imputed, deduplicated and filtered during preparation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, struct, when

from podiumprep.functions.columns import explode_records, named
from podiumprep.functions.hashing import fingerprint
from podiumprep.operators.joins import join_lookup, union_with_source
from podiumprep.operators.sizing import materialize
from podiumprep.plans import cleaning, integration
from podiumprep.plans.preparation import Preparation
from podiumprep.schemas import BODY_MEASURES


def entry_lineage(preparation: Preparation) -> DataFrame:
    """Return each distinct entry with its row count (``copies``) and lineage columns.

    The ``_source`` columns record where its measures and team come from. ``merged_rows`` counts the
    entries deduplicated into the same cleaned row, and ``published`` is true if that row has a tally.
    """
    entries = cleaning.repartition_by_athlete(
        preparation.entries, preparation.raw_entries
    )
    fills, medal_table = preparation.stages("fills", "medal_table")
    distinct_entries = entries.groupBy(*map(named, entries.columns)).agg(
        count("*").alias("copies")
    )
    with_originals = distinct_entries.withColumn(
        "_given", struct(*map(named, entries.columns))
    )
    group_imputed = cleaning.impute_body_measures(
        with_originals, fills, fall_back=False
    )
    group_imputed = group_imputed.withColumn("_group", struct(*BODY_MEASURES))

    normalized = cleaning.normalize_for_dedup(
        cleaning.impute_measures(group_imputed, fills)
    )
    dedup_key = fingerprint(normalized.drop("copies", "_given", "_group").columns)
    dedup_window = Window.partitionBy("athlete_id", *dedup_key.values())
    with_counts = normalized.withColumn("_rows", F.sum("copies").over(dedup_window))
    lineage = integration.left_join_medals(with_counts, medal_table).select(
        "_given.*",
        "copies",
        _source("age", {"overall_mean": "age"}),
        *(
            _source(name, {"group_mean": f"_group.{name}", "sex_mean": name})
            for name in BODY_MEASURES
        ),
        col(integration.HAS_TALLY_COLUMN).isNotNull().alias("published"),
        "_rows",
    )
    return join_lookup(
        lineage, materialize(_get_team_sources(preparation)), ["noc"]
    ).select(
        *map(named, lineage.drop("published", "_rows").columns),
        coalesce("_team_source", lit("unknown")).alias("team_source"),
        col("_rows").alias("merged_rows"),
        "published",
    )


def build_features_with_recovery_flag(preparation: Preparation) -> DataFrame:
    """Build the feature table, flagging as ``saved`` the rows that match a tally only after repair."""
    fills, labels, medal_table = preparation.stages("fills", "labels", "medal_table")
    flagged = integration.left_join_medals(preparation.raw_entries, medal_table)
    flagged = flagged.drop(*integration.YEARLY_COUNT_COLUMNS.values())
    repaired = preparation.repaired(
        cleaning.repartition_by_athlete(flagged, preparation.raw_entries)
    )
    matched = integration.filter_entries_with_tally(
        cleaning.impute_measures(repaired, fills), medal_table
    )
    normalized = cleaning.normalize_for_dedup(matched)
    columns = normalized.drop(integration.HAS_TALLY_COLUMN).columns
    is_recovered = (count(integration.HAS_TALLY_COLUMN) == 0).alias("saved")
    cleaned = cleaning.standardize_team_labels(
        normalized.groupBy(*map(named, columns)).agg(is_recovered), labels
    )
    enriched = integration.enrich_entries(cleaned, labels, medal_table)
    return enriched.select(*map(named, columns), *integration.ADDED_COLUMNS, "saved")


def profile_categories(preparation: Preparation, columns: tuple[str, ...]) -> DataFrame:
    """Count rows per cleaned value of ``columns``, including null, before and after deduplication."""
    imputed, labels = preparation.stages("imputed", "labels")
    normalized = cleaning.normalize_for_dedup(imputed)
    selected_columns = list(dict.fromkeys(["noc", *columns]))
    remaining_fingerprint = fingerprint(normalized.drop(*selected_columns).columns)
    deduped = normalized.groupBy(
        *selected_columns, *remaining_fingerprint.values()
    ).agg(count("*").alias("copies"))
    unpivoted = explode_records(
        {"column_name": name, "category": col(name)} for name in columns
    )
    counts = materialize(
        cleaning.standardize_team_labels(deduped, labels)
        .select(unpivoted, "copies")
        .groupBy("column_name", "category")
        .agg(F.sum("copies").alias("entry_count"), count("*").alias("cleaned_count"))
    )
    distinct_count = count("category").alias("distinct_count")
    cardinalities = counts.reduce(
        lambda df: df.groupBy("column_name").agg(distinct_count)
    )
    return join_lookup(counts.frame, cardinalities, ["column_name"])


def _source(measure: str, step_columns: dict[str, str]) -> Column:
    """Return the first step at which a measure is non-null, given each step's output column."""
    step_columns = {"given": f"_given.{measure}", **step_columns}
    candidates = (
        when(col(column).isNotNull(), step) for step, column in step_columns.items()
    )
    return coalesce(*candidates, lit("missing")).alias(f"{measure}_source")


def _get_team_sources(preparation: Preparation) -> DataFrame:
    source_tables = {"override": "label_overrides", "lookup": "noc_regions"}
    codes = {
        origin: preparation.tables[table].select("noc")
        for origin, table in source_tables.items()
    }
    source = when(bool_or(col("origin") == "override"), "override").otherwise("lookup")
    return (
        union_with_source("origin", codes)
        .groupBy("noc")
        .agg(source.alias("_team_source"))
    )
