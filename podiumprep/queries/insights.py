"""Analytical queries on participation, physique, medal rates and missing data."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lag, try_divide

from podiumprep.functions.numeric import floor_to_multiple
from podiumprep.operators.distribution import unpivot_measures
from podiumprep.operators.joins import join_lookup
from podiumprep.operators.sizing import materialize
from podiumprep.plans import records
from podiumprep.plans.cleaning import decode_sex, won_medal
from podiumprep.plans.preparation import Preparation
from podiumprep.schemas import BODY_MEASURES, MEASURES, SEASONS
from podiumprep.sources.tables import read_entries

BIN_WIDTH = 5


def athlete_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each athlete's career: main team and sport, years active, entries and medals."""
    return records.build_athlete_careers(Preparation.from_folder(spark, data_dir))


def host_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each host country's medal share at home with its share at games held elsewhere."""
    return records.compute_host_advantage(Preparation.from_folder(spark, data_dir))


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of entries per year for each combination of missing measures."""
    null_flags = [col(name).isNull().alias(f"{name}_missing") for name in MEASURES]
    pattern_counts = (
        read_entries(spark, data_dir)
        .filter(col("games_year").isNotNull())
        .groupBy("games_year", *null_flags)
        .agg(count("*").alias("entry_count"))
    )
    year_total = F.sum("entry_count").over(Window.partitionBy("games_year"))
    return pattern_counts.withColumn("share", col("entry_count") / year_total)


def medal_rate_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of entries with a medal by age, height and weight bin, per sport and sex."""
    entries = (
        Preparation.from_folder(spark, data_dir)
        .select_cleaned("sport", "sex_f", "sex_m", "medal", *MEASURES)
        .select("sport", decode_sex(), won_medal().alias("won"), *MEASURES)
        .dropna(subset=["sport", "sex"])
    )
    bin_start = floor_to_multiple(col("value"), BIN_WIDTH).alias("band_start")
    return (
        unpivot_measures(entries, MEASURES, ["sport", "sex", "won"])
        .filter(col("value").isNotNull())
        .groupBy("sport", "sex", "measure", bin_start)
        .agg(count("*").alias("entry_count"), count_if("won").alias("medal_rows"))
        .withColumn("medal_rate", col("medal_rows") / col("entry_count"))
    )


def physique_by_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean height and weight per sex and sport, and their ratios to the means by sex."""
    sport_totals = materialize(
        Preparation.from_folder(spark, data_dir)
        .select_cleaned("sport", "sex_f", "sex_m", *BODY_MEASURES)
        .groupBy(decode_sex(), "sport")
        .agg(
            count("*").alias("entry_count"),
            *(F.sum(name).alias(f"{name}_sum") for name in BODY_MEASURES),
            *(count(name).alias(f"{name}_count") for name in BODY_MEASURES),
        )
    )
    means_by_sex = sport_totals.reduce(
        lambda df: df.groupBy("sex").agg(
            *(
                try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(
                    f"usual_{name}"
                )
                for name in BODY_MEASURES
            )
        )
    )

    def mean(name: str) -> Column:
        return try_divide(f"{name}_sum", f"{name}_count")

    return join_lookup(
        sport_totals.frame.dropna(subset=["sex", "sport"]), means_by_sex, ["sex"]
    ).select(
        "sex",
        "sport",
        "entry_count",
        *(mean(name).alias(f"mean_{name}") for name in BODY_MEASURES),
        *(
            try_divide(mean(name), f"usual_{name}").alias(f"{name}_ratio")
            for name in BODY_MEASURES
        ),
    )


def participation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries, athletes, debuts, teams and sports per games, with female share and growth."""
    preparation = Preparation.from_folder(spark, data_dir)
    games_key = ["season", "games_year"]
    has_valid_games_key = col("season").isin(*SEASONS) & col("games_year").isNotNull()

    entry_stats = (
        preparation.select_cleaned(*games_key, "team", "sport", "sex_f")
        .filter(has_valid_games_key)
        .groupBy(*games_key, "team", "sport")
        .agg(count("*").alias("entries"), F.sum("sex_f").alias("women"))
        .groupBy(*games_key)
        .agg(
            F.sum("entries").alias("entry_count"),
            count_distinct("team").alias("team_count"),
            count_distinct("sport").alias("sport_count"),
            (F.sum("women") / F.sum("entries")).alias("female_share"),
        )
    )

    # Cleaning drops no athletes, so the raw entries suffice. Window partitions have one row per year.
    debut_year = F.min("games_year").over(Window.partitionBy("season", "athlete_id"))
    athlete_counts = (
        preparation.entries.filter(has_valid_games_key)
        .select(*games_key, "athlete_id")
        .distinct()
        .withColumn("is_new", col("games_year") == debut_year)
        .groupBy(*games_key)
        .agg(
            count("*").alias("athlete_count"), count_if("is_new").alias("new_athletes")
        )
    )

    previous_count = lag("entry_count").over(
        Window.partitionBy("season").orderBy("games_year")
    )
    return entry_stats.join(athlete_counts, games_key).select(
        *games_key,
        "entry_count",
        "athlete_count",
        "new_athletes",
        "team_count",
        "sport_count",
        "female_share",
        (col("entry_count") - previous_count).alias("entry_change"),
    )
