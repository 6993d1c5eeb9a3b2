"""Queries for profiling the raw tables: counts, means and distinct values."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from podiumprep.functions import numeric
from podiumprep.functions.columns import explode_records
from podiumprep.operators import quality
from podiumprep.operators.distribution import Distribution
from podiumprep.operators.joins import union_with_source
from podiumprep.operators.ranking import filter_max_rows
from podiumprep.plans.questions import DEFAULT_TOP_N, rank_by
from podiumprep.schemas import MEASURES, MEDAL_COUNT_COLUMNS, MEDALS, NO_MEDAL, SEXES
from podiumprep.session import run_concurrently
from podiumprep.sources.tables import read_entries, read_table

INPUT_TABLES = ("athlete_events", "noc_regions", "summer_medals", "winter_medals")
CATEGORY_COLUMNS = ("sex", "season", "medal", "noc", "team")


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and null count of every column in the four input tables."""
    tables = run_concurrently(
        spark, *(partial(read_table, spark, data_dir, n) for n in INPUT_TABLES)
    )
    return union_with_source(
        "dataset", dict(zip(INPUT_TABLES, map(quality.null_counts, tables)))
    )


def count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of every entry column, excluding and including null."""
    return quality.distinct_counts(read_entries(spark, data_dir))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw team labels, including null."""
    return read_entries(spark, data_dir).select("team").distinct()


def sorted_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted distinct values of each measure, with nulls last."""
    domain = Distribution.of(read_entries(spark, data_dir), MEASURES).domain()
    return domain.withColumnRenamed("value", "measure_value")


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each value of the categorical columns to expose inconsistent spellings."""
    entries = read_entries(spark, data_dir).fillna({"medal": NO_MEDAL})
    counts = quality.category_counts(entries, CATEGORY_COLUMNS)
    return counts.withColumnRenamed("row_count", "entry_count")


def column_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each measure, overall and by sex."""
    scope_filters = {"all": lit(True), **{sex: col("sex") == sex for sex in SEXES}}

    def summarize(measure: str, scope: str) -> dict[str, str | Column]:
        value = when(scope_filters[scope], col(measure))
        return {
            "measure": measure,
            "scope": scope,
            "observed_count": count(value),
            "mean_value": avg(value),
            "rounded_mean": numeric.round_mean(avg(value)),
        }

    summaries = explode_records(
        summarize(measure, scope) for measure in MEASURES for scope in scope_filters
    )
    return read_entries(spark, data_dir).agg(summaries)


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean age, height and weight per sport."""
    by_sport = read_entries(spark, data_dir).dropna(subset="sport").groupBy("sport")
    return by_sport.agg(*(avg(name).alias(f"mean_{name}") for name in MEASURES))


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the participants (entries with a non-null athlete name) per sport."""
    return _count_participants(read_entries(spark, data_dir), "sport")


def max_group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the participant count of the largest sport."""
    return group_count(spark, data_dir).agg(F.max("entry_count").alias("entry_count"))


def largest_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sport with the most participants at each games, including ties."""
    counts = _count_participants(read_entries(spark, data_dir), "games", "sport")
    return filter_max_rows(counts, "entry_count", ["games"])


def top_k(spark: SparkSession, data_dir: str, places: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top events by entry count."""
    return rank_by(
        read_entries(spark, data_dir), "event_name", count("*"), "entry_count", places
    )


def row_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each medalist's gold, silver and bronze entries, and add their total."""
    count_exprs = [
        count_if(col("medal") == medal).alias(name)
        for medal, name in zip(MEDALS, MEDAL_COUNT_COLUMNS)
    ]
    medal_entries = read_entries(spark, data_dir).filter(col("medal").isin(*MEDALS))
    medal_counts = medal_entries.groupBy("athlete_id").agg(*count_exprs)
    return medal_counts.withColumn("total", numeric.sum_columns(*MEDAL_COUNT_COLUMNS))


def _count_participants(entries: DataFrame, *keys: str) -> DataFrame:
    grouped = entries.dropna(subset=keys).groupBy(*keys)
    return grouped.agg(count("athlete_name").alias("entry_count"))
