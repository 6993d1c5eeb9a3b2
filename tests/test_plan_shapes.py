"""Test physical plan properties that determine how the jobs perform at scale."""

import re

import pytest

from podiumprep.queries.catalog import discover_queries
from podiumprep.session import temporary_settings
from podiumprep.sources.tables import read_entries
from tests.support import physical_plan

QUERIES = discover_queries()

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def plan_of(spark, data_dirs):
    """Provide a query's physical plan with auto-broadcast disabled to simulate large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }
    with temporary_settings(spark, settings):
        yield lambda name: physical_plan(QUERIES[name](spark, data_dirs["small"]))


def get_shuffle_keys(plan):
    return re.findall(r"Exchange hashpartitioning\((.*)\)", plan)


@pytest.mark.parametrize(
    "name", ["impute_hierarchical", "lookup_fill", "outlier_entries"]
)
def test_imputation_and_outlier_detection_do_not_shuffle_entries(plan_of, name):
    assert get_shuffle_keys(plan_of(name)) == []


@pytest.mark.parametrize("name", ["etl_features", "etl_season_aware"])
def test_feature_table_uses_one_scan_and_one_full_row_shuffle(plan_of, name):
    plan = plan_of(name)
    (keys,) = get_shuffle_keys(plan)
    assert "athlete_id" in keys and "event_name" in keys
    assert plan.count("FileScan") == 1
    assert "LeftSemi" in plan.partition("Exchange hashpartitioning")[2]


def test_reports_do_not_shuffle_unused_string_columns(plan_of):
    keys = " ".join(get_shuffle_keys(plan_of("top_teams_by_male_entries")))
    assert "_fingerprint" in keys
    assert "athlete_name" not in keys and "event_name" not in keys


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    assert "EqualTo(games_year,2016)" in plan_of("top_teams_in_year")
    assert "EqualTo(sex,M)" in plan_of("filter_entries")
    assert "struct<noc:string,games_year:int>" in plan_of(
        "top_teams_by_medals_each_year"
    )


def test_scan_csv_uses_one_scan_and_one_regex_evaluation(plan_of):
    plan = plan_of("scan_csv")
    assert plan.count("regexp_extract_all") == plan.count("FileScan") == 1


def test_exploration_checkpoints_are_much_smaller_than_input(
    spark, data_dirs, monkeypatch
):
    entries_df = read_entries(spark, data_dirs["medium"])
    row_counts = []
    original_checkpoint = type(entries_df).checkpoint

    def spy_checkpoint(df):
        checkpointed_df = original_checkpoint(df)
        row_counts.append(checkpointed_df.count())
        return checkpointed_df

    monkeypatch.setattr(type(entries_df), "checkpoint", spy_checkpoint)
    QUERIES["exploration_full_run"](spark, data_dirs["medium"])
    assert max(row_counts) < entries_df.count() / 3


@pytest.mark.parametrize("name", ["scan_csv", "infer_column_types", "etl_features"])
def test_generated_code_is_within_jit_method_size_limit(spark, data_dirs, capsys, name):
    result_df = QUERIES[name](spark, data_dirs["small"])
    result_df.collect()
    result_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES
