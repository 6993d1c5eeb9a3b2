import pytest
from pyspark.sql.functions import col

from podiumprep.operators import lookups
from tests.support import assert_rows, frame

LOOKUP_SCHEMA = "key string, label string"


@pytest.fixture
def lookup(spark):
    return frame(spark, [("a", "x"), ("b", None)], LOOKUP_SCHEMA)


@pytest.fixture
def rows(spark):
    pairs = [("a", "old"), ("a", None), ("b", "old"), ("c", None), (None, "old")]
    return frame(spark, pairs, LOOKUP_SCHEMA)


def test_lookup_replace_uses_default_only_for_unmatched_keys(rows, lookup):
    replaced_df = lookups.lookup_replace(rows, "label", lookup, "key", default="None")
    assert_rows(
        replaced_df,
        [("a", "x"), ("a", "x"), ("b", None), ("c", "None"), (None, "None")],
    )


def test_lookup_fill_only_fills_nulls(rows, lookup):
    filled_df = lookups.lookup_fill(rows, "label", lookup, "key", default="None")
    assert_rows(
        filled_df,
        [("a", "old"), ("a", "x"), ("b", "old"), ("c", "None"), (None, "old")],
    )


def test_override_by_key_only_updates_matched_rows_that_meet_condition(rows, lookup):
    overridden_df = lookups.override_by_key(
        rows, "label", lookup, "key", col("label") == "old"
    )
    assert_rows(
        overridden_df,
        [("a", "x"), ("a", None), ("b", None), ("c", None), (None, "old")],
    )


def test_unresolved_keys_distinguish_missing_key_from_null_value(rows, lookup):
    unresolved_df = lookups.find_unresolved_keys(rows, lookup, "key", "label")
    assert_rows(unresolved_df, [("b", 1, True), ("c", 1, False)])
    assert_rows(lookups.key_difference(rows, lookup, "key"), [("c",)])


def test_build_lookup_keeps_latest_row_and_invert_lookup_keeps_max_key(spark):
    history = [
        ("A", "x", 20),
        ("A", "y", 20),
        ("A", "z", None),
        ("B", "y", 10),
        (None, "q", 1),
    ]
    history_df = frame(spark, history, f"{LOOKUP_SCHEMA}, year int")
    lookup_df = lookups.build_lookup(
        history_df, "key", "label", ["year"], count_as="labels"
    )
    assert_rows(lookup_df, [("A", "y", 3), ("B", "y", 1)])
    assert_rows(lookups.invert_lookup(lookup_df, "key", "label"), [("y", "B")])
