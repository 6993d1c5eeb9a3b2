import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from podiumprep.operators.joins import combine_first, join_lookup
from tests.support import assert_rows, make_zeros_df, frame, physical_plan

ROWS = [(1, "hot")] * 20 + [(2, "cold"), (3, "absent")] + [(4, None)] * 8
LOOKUP_ROWS = [("hot", "H"), ("cold", "C"), (None, "N"), ("unused", "U")]
MATCHED_ROWS = [(1, "hot", "H")] * 20 + [(2, "cold", "C")]


@pytest.mark.parametrize(
    ("how", "match_nulls", "expected"),
    [
        ("left", False, MATCHED_ROWS + [(3, "absent", None)] + [(4, None, None)] * 8),
        ("inner", True, MATCHED_ROWS + [(4, None, "N")] * 8),
        ("semi", False, ROWS[:21]),
        ("anti", False, ROWS[21:]),
    ],
)
def test_join_types_preserve_duplicate_rows_and_column_order(
    spark, at_any_size, how, match_nulls, expected
):
    df = frame(spark, ROWS, "n int, key string")
    lookup_df = frame(spark, LOOKUP_ROWS, "key string, v string")
    assert_rows(join_lookup(df, lookup_df, ["key"], how, match_nulls), expected)


def test_small_lookup_is_broadcast_without_shuffle(spark):
    plan = physical_plan(join_lookup(spark.range(10**9), spark.range(5), ["id"]))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_shuffle_join_spreads_duplicate_rows_across_partitions(spark, nothing_is_small):
    skewed_df = make_zeros_df(spark, 6400, "id")
    joined_df = join_lookup(
        skewed_df, spark.range(50).withColumn("v", col("id") + 1), ["id"]
    )
    assert "SortMergeJoin" in physical_plan(joined_df)
    partition_sizes = joined_df.groupBy(spark_partition_id()).agg(F.sum("v")).collect()
    assert sum(size for _, size in partition_sizes) == 6400
    assert max(size for _, size in partition_sizes) < 3200


def test_rejects_join_types_that_cannot_be_salted(spark):
    with pytest.raises(ValueError, match="full"):
        join_lookup(spark.range(1), spark.range(1), ["id"], "full")


def test_combine_first_fills_missing_values_and_keeps_unmatched_rows(
    spark, at_any_size
):
    rows = [(1, 0.0, "a"), (1, math.nan, "b"), (1, None, "b"), (2, None, "c")]
    fallback_rows = [(1, 170.0, 1990), (3, 180.0, 1980)]
    combined_df = combine_first(
        frame(spark, rows, "id int, height double, event string"),
        frame(spark, fallback_rows, "id int, height double, born int"),
        ["id"],
    )
    expected_matched = [
        (1, 0.0, "a", 1990),
        (1, 170.0, "b", 1990),
        (1, 170.0, "b", 1990),
    ]
    assert_rows(
        combined_df, [*expected_matched, (2, None, "c", None), (3, 180.0, None, 1980)]
    )
