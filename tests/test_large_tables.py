"""Test that tables too large for one task are shuffled once, with no prior aggregation or sort."""

import re

import pytest

from podiumprep.operators.grouping import ROWS_PER_TASK_SETTING, repartition_by_keys
from podiumprep.queries.catalog import discover_queries, load_sql
from podiumprep.session import temporary_settings
from tests.support import (
    assert_matches_sql,
    computed_tables,
    make_zeros_df,
    physical_plan,
)

QUERIES = discover_queries()


@pytest.fixture(autouse=True)
def small_tasks(spark):
    settings = {
        ROWS_PER_TASK_SETTING: "1000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture
def checked(spark, data_dirs):
    """Provide a function that runs a query and returns the result, checked against reference SQL."""

    def run_and_verify(query_name):
        result_df = QUERIES[query_name](spark, data_dirs["small"])
        assert_matches_sql(
            result_df.select("*"), load_sql(query_name), data_dirs["small"]
        )
        return result_df

    return run_and_verify


def assert_single_shuffle_before_aggregation(plan):
    _, pre_shuffle_plan = plan.split("Exchange hashpartitioning")
    assert not re.search("Aggregate|Sort", pre_shuffle_plan)


def test_skewed_key_skips_repartition_to_allow_partial_aggregation(spark):
    skewed_df = make_zeros_df(spark, 5000, "id")
    assert repartition_by_keys(skewed_df, ["id"]) is skewed_df


def test_partition_count_scales_with_row_count(spark):
    assert (
        repartition_by_keys(spark.range(500_000), ["id"]).rdd.getNumPartitions() > 450
    )


def test_entry_lineage_shuffles_once_without_checkpointing_full_rows(spark, checked):
    with computed_tables(spark) as recorded:
        checked("entry_lineage")
    assert_single_shuffle_before_aggregation(physical_plan(recorded.written[-1]))
    assert not any("athlete_name" in df.columns for df in recorded.checkpointed)


def test_dedup_by_key_shuffles_once(checked):
    assert_single_shuffle_before_aggregation(physical_plan(checked("dedup_by_key")))


def test_dedup_rows_shuffles_once(checked):
    assert_single_shuffle_before_aggregation(physical_plan(checked("dedup_rows")))


def test_conflicting_entries_shuffles_once(checked):
    assert_single_shuffle_before_aggregation(
        physical_plan(checked("conflicting_entries"))
    )


def test_duplicate_report_shuffles_once(checked):
    assert_single_shuffle_before_aggregation(physical_plan(checked("duplicate_report")))
