"""Queries for the five research questions. Each returns a ranking: ``place``, a label and a score.

The queries count entries, not people: a team medal counts once per member, and athletes with the
same name are grouped together.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, count, count_if, try_divide, when

from podiumprep.functions.numeric import round_float_noise
from podiumprep.operators.joins import join_lookup, union_with_source
from podiumprep.operators.ranking import filter_max_rows, top_k
from podiumprep.operators.sizing import Sized, materialize
from podiumprep.plans.cleaning import won_medal
from podiumprep.plans.integration import (
    HAS_TALLY_COLUMN,
    add_features,
    left_join_medals,
)
from podiumprep.plans.preparation import Preparation
from podiumprep.plans.tallies import SEASON_TALLY_KEY
from podiumprep.schemas import BODY_MEASURES
from podiumprep.session import run_concurrently

DEFAULT_TOP_N = 20
REPORT_YEAR = 2016

_REQUIRED_COLUMNS = ("athlete_name", "sex_m", "team", "sport", "medal", *BODY_MEASURES)


def rank_teams_in_largest_sport(
    cleaned: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Rank teams by medal count in the sport with the most participants."""
    return _rank_by_medals_in_largest_sport(cleaned, "team", top_n)


def rank_sports_by_bmi(features: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Rank sports by their athletes' mean body mass index."""
    return rank_by(features, "sport", avg("bmi"), "avg_bmi", top_n)


def rank_athletes_in_largest_sport(
    cleaned: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Rank athletes, grouped by name, by medal count in the sport with the most participants."""
    return _rank_by_medals_in_largest_sport(cleaned, "athlete_name", top_n)


def rank_teams_in_year(
    features: DataFrame, year: int = REPORT_YEAR, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Rank teams by their number of entries in ``year`` with a non-null yearly medal total."""
    year_entries = features.filter(col("games_year") == year)
    return rank_by(
        year_entries, "team", count("total_medals_per_year"), "entry_count", top_n
    )


def rank_teams_by_male_entries(
    cleaned: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Rank teams by their number of male entries."""
    return rank_by(
        cleaned.filter(col("sex_m") == 1), "team", count("*"), "entry_count", top_n
    )


def answer_all_questions(
    preparation: Preparation, year: int = REPORT_YEAR, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return all five rankings with columns ``question``, ``place``, ``label`` and ``score``.

    The cleaned entries are aggregated once, by sport, team and medallist. Only aggregates are
    materialized.
    """
    counts = materialize(_aggregate_question_counts(preparation, year))
    sum_exprs = [F.sum(name).alias(name) for name in counts.frame.columns[3:]]
    team_counts = materialize(counts.frame.groupBy("sport", "team").agg(*sum_exprs))
    largest_sports = _find_largest_sports(team_counts)

    def rank_medal_winners(table: Sized, label_column: str) -> DataFrame:
        winners = join_lookup(
            table.frame.filter("medals > 0"), largest_sports, ["sport"], "semi"
        )
        return rank_by(winners, label_column, F.sum("medals"), "score", top_n)

    mean_bmi = try_divide(F.sum("bmi_sum"), F.sum("bmi_count"))
    rankings = [
        rank_medal_winners(team_counts, "team"),
        rank_by(team_counts.frame, "sport", mean_bmi, "score", top_n),
        rank_medal_winners(counts, "winner"),
        rank_by(
            team_counts.frame.filter("in_year > 0"),
            "team",
            F.sum("with_total"),
            "score",
            top_n,
        ),
        rank_by(
            team_counts.frame.filter("males > 0"),
            "team",
            F.sum("males"),
            "score",
            top_n,
        ),
    ]
    renamed_rankings = (ranking.toDF("place", "label", "score") for ranking in rankings)
    return union_with_source("question", dict(enumerate(renamed_rankings, start=1)))


def rank_by(
    df: DataFrame, label_column: str, score_expr: Column, score_column: str, top_n: int
) -> DataFrame:
    """Return the top non-null labels by aggregate score, breaking ties by ascending label."""
    scores = df.groupBy(label_column).agg(score_expr.alias(score_column)).dropna()
    return top_k(
        scores, [round_float_noise(col(score_column)).desc(), asc(label_column)], top_n
    )


def _aggregate_question_counts(preparation: Preparation, year: int) -> DataFrame:
    cleaned, medal_table = run_concurrently(
        preparation.raw_entries.sparkSession,
        lambda: preparation.select_cleaned(*_REQUIRED_COLUMNS, *SEASON_TALLY_KEY),
        lambda: preparation.medal_table,
    )
    has_tally = col(HAS_TALLY_COLUMN)
    bmi = when(has_tally, col("bmi"))
    in_year = has_tally & (col("games_year") == year)
    return (
        add_features(left_join_medals(cleaned, medal_table))
        .groupBy(
            "sport", "team", when(won_medal(), col("athlete_name")).alias("winner")
        )
        .agg(
            count("athlete_name").alias("named"),
            count_if(won_medal()).alias("medals"),
            F.sum("sex_m").alias("males"),
            F.sum(bmi).alias("bmi_sum"),
            count(bmi).alias("bmi_count"),
            count_if(in_year).alias("in_year"),
            count(when(in_year, col("total_medals_per_year"))).alias("with_total"),
        )
    )


def _find_largest_sports(counts: Sized) -> Sized:
    """Return the sport with the most entries that have a non-null athlete name, including ties."""
    size_expr = F.sum("named").alias("size")
    sport_sizes = counts.reduce(
        lambda df: df.dropna(subset="sport").groupBy("sport").agg(size_expr)
    )
    return sport_sizes.reduce(lambda df: filter_max_rows(df, "size"))


def _rank_by_medals_in_largest_sport(
    cleaned: DataFrame, label_column: str, top_n: int
) -> DataFrame:
    """Rank labels by medal count in the largest sport.

    Sport sizes and medal counts come from one aggregation, in which only medal-winning entries are
    grouped by label.
    """
    counts = materialize(
        cleaned.filter(col("sport").isNotNull())
        .groupBy("sport", when(won_medal(), col(label_column)).alias("winner"))
        .agg(count("athlete_name").alias("named"), count("*").alias("entries"))
    )
    winners = join_lookup(counts.frame, _find_largest_sports(counts), ["sport"], "semi")
    ranking = rank_by(winners, "winner", F.sum("entries"), "medal_count", top_n)
    return ranking.withColumnRenamed("winner", label_column)
