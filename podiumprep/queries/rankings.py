"""Queries for the five research questions, and rankings by distinct athletes and medals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_distinct, desc

from podiumprep.functions.numeric import sum_columns
from podiumprep.operators.joins import join_lookup
from podiumprep.operators.ranking import top_k, top_k_per_group
from podiumprep.operators.sizing import materialize
from podiumprep.plans import questions
from podiumprep.plans.cleaning import decode_sex, standardize_team_labels, won_medal
from podiumprep.plans.identities import resolve_identities
from podiumprep.plans.preparation import Options, Preparation
from podiumprep.plans.questions import DEFAULT_TOP_N, REPORT_YEAR
from podiumprep.plans.tallies import TALLY_KEY
from podiumprep.schemas import ENTRY_KEY, MEDAL_COUNT_COLUMNS
from podiumprep.session import stored
from podiumprep.sources.tables import read_entries


def exploration_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one report of all five research questions from raw tables, dropping incomplete tallies."""
    options = Options(drop_incomplete_tallies=True)
    return questions.answer_all_questions(
        Preparation.from_folder(spark, data_dir, options)
    )


def top_teams_in_largest_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top teams by medal count in the sport with the most participants."""
    cleaned = _load_cleaned_entries(
        spark, data_dir, "sport", "athlete_name", "team", "medal"
    )
    return questions.rank_teams_in_largest_sport(cleaned)


def top_sports_by_bmi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top sports by mean body mass index."""
    features = Preparation.from_folder(spark, data_dir).select_features("sport", "bmi")
    return questions.rank_sports_by_bmi(features)


def top_athletes_in_largest_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top athlete names by medal count in the sport with the most participants."""
    cleaned = _load_cleaned_entries(spark, data_dir, "sport", "athlete_name", "medal")
    return questions.rank_athletes_in_largest_sport(cleaned)


def top_teams_in_year(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the top teams by number of entries with a non-null medal total in ``year``."""
    preparation = Preparation.from_folder(spark, data_dir)
    features = preparation.select_features(
        "games_year", "team", "total_medals_per_year"
    )
    return questions.rank_teams_in_year(features, year)


def top_teams_by_male_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top teams by number of male entries."""
    return questions.rank_teams_by_male_entries(
        _load_cleaned_entries(spark, data_dir, "sex_m", "team")
    )


def top_teams_by_medals_each_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top teams by medals per year, counting each tally with matching entries once.

    Only the distinct code and year pairs are used, so the entries do not need cleaning.
    """
    preparation = Preparation.from_folder(spark, data_dir)
    labels, medal_table = preparation.stages("labels", "medal_table")
    tally_keys = preparation.entries.select(*TALLY_KEY).distinct()
    medal_totals = (
        standardize_team_labels(
            join_lookup(tally_keys, medal_table, TALLY_KEY, "inner"), labels
        )
        .groupBy("games_year", "team")
        .agg(F.sum(sum_columns(*MEDAL_COUNT_COLUMNS)).alias("medal_total"))
        .dropna()
    )
    return _top_scores_per_group(medal_totals, "games_year", "team", "medal_total")


def top_teams_by_distinct_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top teams by distinct athlete count for each sex."""
    team_counts = (
        _load_cleaned_entries(spark, data_dir, "sex_f", "sex_m", "team", "athlete_id")
        .groupBy(decode_sex(), "team")
        .agg(
            count_distinct("athlete_id").alias("athlete_count"),
            count("*").alias("entry_count"),
        )
        .dropna(subset=["sex", "team"])
    )
    return _top_scores_per_group(team_counts, "sex", "team", "athlete_count")


def top_athletes_per_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top athletes by medals per sport, grouping by ID to keep namesakes separate."""
    medal_counts = (
        _load_medal_entries(spark, data_dir, "athlete_id", "athlete_name")
        .groupBy("sport", "athlete_id")
        .agg(
            F.min("athlete_name").alias("athlete_name"), count("*").alias("medal_count")
        )
    )
    return _top_scores_per_group(medal_counts, "sport", "athlete_id", "medal_count")


def top_teams_per_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top teams by medals per sport, counting each team-event medal once."""
    event_medals = (
        _load_medal_entries(spark, data_dir, "team", "games", "event_name", "noc")
        .filter(col("team").isNotNull())
        .groupBy("sport", "team", "games", "event_name", "noc", "medal")
        .agg(count("*").alias("members"))
    )
    medal_counts = event_medals.groupBy("sport", "team").agg(
        count("*").alias("medal_count"), F.sum("members").alias("medal_rows")
    )
    return _top_scores_per_group(medal_counts, "sport", "team", "medal_count")


def top_people_by_medals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top people by medals, summed over their athlete IDs and deduplicated by entry key."""
    entries = read_entries(spark, data_dir)
    medal_counts = (
        entries.filter(won_medal())
        .select(*ENTRY_KEY)
        .distinct()
        .groupBy("athlete_id")
        .count()
    )
    medal_counts = stored(medal_counts, "medal-counts")
    identities = resolve_identities(entries)
    id_mapping = identities.select("athlete_id", "person_id")
    medalists = stored(medal_counts.join(id_mapping, "athlete_id"), "medal-winners")
    total = F.sum("count").alias("medal_count")
    order = [desc("medal_count"), asc("person_id")]
    top_people = materialize(
        top_k(medalists.groupBy("person_id").agg(total), order, DEFAULT_TOP_N)
    )
    # Names would dominate the shuffle size, so join them only for the top-ranked people.
    top_athletes = materialize(
        join_lookup(medalists, top_people, ["person_id"], "semi")
    )
    names = identities.select("athlete_id", "athlete_name")
    by_person = join_lookup(names, top_athletes, ["athlete_id"], "inner").groupBy(
        "person_id"
    )
    return top_k(
        by_person.agg(F.max("athlete_name").alias("athlete_name"), total),
        order,
        DEFAULT_TOP_N,
    )


def _load_cleaned_entries(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return Preparation.from_folder(spark, data_dir).select_cleaned(*columns)


def _load_medal_entries(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    cleaned = _load_cleaned_entries(spark, data_dir, "sport", "medal", *columns)
    return cleaned.filter(won_medal() & col("sport").isNotNull())


def _top_scores_per_group(
    df: DataFrame, group: str, label: str, score: str
) -> DataFrame:
    return top_k_per_group(df, [group], [desc(score), asc(label)], DEFAULT_TOP_N)
