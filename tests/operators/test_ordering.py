from itertools import accumulate

from pyspark.sql.functions import asc, col, desc, spark_partition_id

from podiumprep.functions.columns import asc_nulls_last
from podiumprep.operators.ordering import number_rows, running_total
from podiumprep.operators.ranking import (
    first_per_key,
    filter_max_rows,
    top_k,
    top_k_per_group,
)
from podiumprep.operators.sizing import materialize
from podiumprep.session import temporary_settings
from tests.support import assert_rows, make_zeros_df, frame, physical_plan

SCORE_SCHEMA = "name string, score int"


def test_row_numbers_are_consecutive_with_nulls_last(spark, at_any_size):
    years = [2000, None, 1900, 2000, 2000, 1950] * 30
    df = frame(spark, [(year,) for year in years], "year int")
    sorted_years = [1900] * 30 + [1950] * 30 + [2000] * 90 + [None] * 30
    assert_rows(
        number_rows(df, asc_nulls_last(["year"])),
        list(enumerate(sorted_years, start=1)),
    )


def test_number_rows_spreads_skewed_sort_key_across_partitions(spark, nothing_is_small):
    skewed_df = make_zeros_df(spark, 4000, "year")
    partition_sizes_df = (
        number_rows(skewed_df, asc_nulls_last(["year"]))
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 2000


def test_running_totals_reset_per_group_and_carry_across_partitions(spark, at_any_size):
    scores = list(range(1, 41))
    df = frame(
        spark,
        [(group, score) for group in ("a", None) for score in scores],
        SCORE_SCHEMA,
    )
    totals_df = running_total(
        materialize(df), ["name"], [asc("score")], col("score"), "total"
    )
    expected = [
        (group, *pair)
        for group in ("a", None)
        for pair in zip(scores, accumulate(scores))
    ]
    assert_rows(totals_df, expected)


def test_top_k_breaks_ties_by_secondary_sort_keys(spark):
    df = frame(spark, [("b", 2), ("a", 2), ("c", 3)], SCORE_SCHEMA)
    assert_rows(top_k(df, [desc("score"), asc("name")], 2), [(1, "c", 3), (2, "a", 2)])


def test_selects_first_and_max_rows_per_group(spark):
    df = frame(
        spark, [("a", None), ("a", 1), ("a", 2), ("a", 2), (None, None)], SCORE_SCHEMA
    )
    assert_rows(
        first_per_key(df, ["name"], asc_nulls_last(["score"])), [("a", 1), (None, None)]
    )
    assert_rows(
        filter_max_rows(df, "score", ["name"]), [("a", 2), ("a", 2), (None, None)]
    )
    assert_rows(filter_max_rows(df, "score"), [("a", 2), ("a", 2)])
    assert "Window" not in physical_plan(filter_max_rows(df, "score"))


def test_window_group_limit_is_applied_before_shuffle(spark):
    df = spark.range(100).withColumn("parity", col("id") % 2)
    for top_rows_df in (
        first_per_key(df, ["parity"], [asc("id")]),
        top_k_per_group(df, ["parity"], [asc("id")], 20),
        filter_max_rows(df, "id", ["parity"]),
    ):
        pre_shuffle_plan = physical_plan(top_rows_df).partition("Exchange")[2]
        assert "WindowGroupLimit" in pre_shuffle_plan


def test_top_k_per_group_is_correct_above_window_group_limit_threshold(spark):
    df = spark.range(100).withColumn("parity", col("id") % 2)
    with temporary_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "1"}
    ):
        top_rows_df = top_k_per_group(df, ["parity"], [desc("id")], 2)
        assert_rows(top_rows_df, [(0, 1, 98), (0, 2, 96), (1, 1, 99), (1, 2, 97)])
