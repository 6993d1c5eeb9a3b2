"""Athlete career statistics and host country home advantage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    try_divide,
    when,
    zeroifnull,
)

from podiumprep.functions.missing import is_distinct_from
from podiumprep.operators.joins import join_lookup, union_with_source
from podiumprep.operators.ranking import mode_per_key
from podiumprep.operators.sizing import materialize
from podiumprep.plans.cleaning import (
    repartition_by_athlete,
    clean_entries,
    standardize_team_labels,
    won_medal,
)
from podiumprep.plans.preparation import Preparation
from podiumprep.schemas import ENTRY_KEY, MEDAL_COUNT_COLUMNS, MEDALS

_GAMES_KEY = ("season", "games_year")


def build_athlete_careers(preparation: Preparation) -> DataFrame:
    """Return each athlete's most frequent name, team and sport, active years, starts and medals.

    A start is a distinct (games, event) pair, so duplicate or conflicting rows count once.
    """
    mode_columns = ("athlete_name", "team", "sport")
    imputed, labels = preparation.stages("imputed", "labels")
    required_columns = [*ENTRY_KEY, *mode_columns, "games_year", "medal"]
    cleaned = clean_entries(
        repartition_by_athlete(imputed, preparation.raw_entries),
        labels,
        required_columns,
    )
    medal, year = col("medal"), col("games_year")
    starts = cleaned.groupBy(*ENTRY_KEY).agg(
        F.min(year).alias("first_year"),
        F.max(year).alias("last_year"),
        *(
            bool_or(medal == medal_type).alias(name)
            for name, medal_type in zip(MEDAL_COUNT_COLUMNS, MEDALS)
        ),
        F.min(when(medal.isin(*MEDALS), year)).alias("first_medal_year"),
    )
    totals = starts.groupBy("athlete_id").agg(
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        count_distinct("games").alias("games_count"),
        count("*").alias("start_count"),
        *(count_if(name).alias(name) for name in MEDAL_COUNT_COLUMNS),
        F.min("first_medal_year").alias("first_medal_year"),
    )
    return mode_per_key(cleaned, ["athlete_id"], mode_columns).join(
        totals, "athlete_id", "right"
    )


def compute_host_advantage(preparation: Preparation) -> DataFrame:
    """Return each host's medal share at its home games and at away games of the same season."""
    team_counts = materialize(
        preparation.select_cleaned(*_GAMES_KEY, "team", "medal")
        .groupBy(*_GAMES_KEY, "team")
        .agg(count("*").alias("entry_count"), count_if(won_medal()).alias("medal_rows"))
    )
    medal_totals = team_counts.frame.groupBy(*_GAMES_KEY).agg(
        F.sum("medal_rows").alias("awarded")
    )
    games = materialize(
        _resolve_hosts(preparation).join(medal_totals, list(_GAMES_KEY))
    )
    away_shares = materialize(
        join_lookup(team_counts.frame, games, _GAMES_KEY, "inner")
        .filter(is_distinct_from(col("team"), col("host_team")))
        .groupBy("season", col("team").alias("host_team"))
        .agg(try_divide(F.sum("medal_rows"), F.sum("awarded")).alias("away_share"))
    )
    host_lookup = team_counts.reduce(
        lambda df: df.withColumnRenamed("team", "host_team")
    )
    home_counts = join_lookup(games.frame, host_lookup, [*_GAMES_KEY, "host_team"])
    return join_lookup(home_counts, away_shares, ["season", "host_team"]).select(
        *_GAMES_KEY,
        "host_country",
        "host_team",
        zeroifnull("entry_count").alias("entry_count"),
        zeroifnull("medal_rows").alias("medal_rows"),
        try_divide(zeroifnull("medal_rows"), "awarded").alias("home_share"),
        "away_share",
    )


def _resolve_hosts(preparation: Preparation) -> DataFrame:
    """Return the most frequent host country in the tallies of each games, with its team label."""
    tallies_by_season = {
        season: preparation.tables[table_name].select(
            "games_year",
            "host_country",
            "country_name",
            col("country_code").alias("noc"),
        )
        for season, table_name in (
            ("Summer", "summer_medals"),
            ("Winter", "winter_medals"),
        )
    }
    tallies = union_with_source("season", tallies_by_season)
    codes = mode_per_key(tallies, ["country_name"], ["noc"])
    teams = standardize_team_labels(codes, preparation.labels).select(
        col("country_name").alias("host_country"), col("team").alias("host_team")
    )
    return mode_per_key(tallies, _GAMES_KEY, ["host_country"]).join(
        teams, "host_country", "left"
    )
