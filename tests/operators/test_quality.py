import math

import pytest
from pyspark.sql.functions import col

from podiumprep.operators import encode, quality
from podiumprep.operators.dedupe import dedupe_rows, find_duplicate_rows
from tests.support import assert_rows, frame


@pytest.fixture
def gappy(spark):
    rows = [
        ("x", 0.0, 1),
        ("x", -0.0, 1),
        (None, math.nan, 1),
        (None, None, 1),
        ("", 2.0, 1),
    ]
    return frame(spark, rows, "`a.b` string, value double, one int")


def test_null_counts_include_nan_but_not_empty_string(gappy):
    expected = [
        (1, "a.b", "string", 5, 2),
        (2, "value", "double", 5, 2),
        (3, "one", "int", 5, 0),
    ]
    assert_rows(quality.null_counts(gappy), expected)


def test_null_counts_support_multiple_scopes(gappy):
    counts_df = quality.null_counts(gappy, {"all": True, "zero": col("value") == 0})
    string_col_counts_df = counts_df.filter("position = 1").select(
        "scope", "row_count", "null_count"
    )
    assert_rows(string_col_counts_df, [("all", 5, 2), ("zero", 2, 0)])


def test_missing_values_count_as_one_extra_distinct_value(gappy):
    assert_rows(
        quality.distinct_counts(gappy), [("a.b", 2, 3), ("value", 2, 3), ("one", 1, 1)]
    )


def test_duplicate_detection_treats_nan_as_null_and_ignores_sign_of_zero(gappy):
    assert_rows(find_duplicate_rows(gappy), [("x", 0.0, 1, 2), (None, None, 1, 2)])


def test_dedupe_rows_compares_dropped_columns(spark):
    dropped_values = [
        ("a", None),
        (None, "a"),
        ("ab", ""),
        ("a", "b"),
        ("", None),
        (None, None),
    ]
    df = frame(
        spark,
        [(1, *pair) for pair in dropped_values * 2],
        "kept int, x string, y string",
    )
    assert_rows(dedupe_rows(df, ["kept"]), [(1,)] * len(dropped_values))


def test_types_are_inferred_from_every_value(spark):
    rows = [
        ("1", "1", "1", "1", None, "1"),
        ("-2", None, "2.5", "2 cm", None, str(2**63)),
    ]
    column_names = ["whole", "gappy", "decimal", "text", "empty", "huge"]
    inferred_df = quality.infer_types(
        frame(spark, rows, ",".join(f"{name} string" for name in column_names))
    )
    expected_types = ["bigint", "double", "double", "string", "double", "double"]
    assert_rows(
        inferred_df.select("column_name", "inferred_type"),
        list(zip(column_names, expected_types)),
    )


def test_rule_fails_when_condition_is_false_or_null(spark):
    df = frame(spark, [(2,), (-1,), (None,), (3,)], "n int")
    checked_df = quality.check_rules(
        df, {"sign": col("n") > 0, "even": col("n") % 2 == 0}
    )
    assert_rows(
        checked_df, [(2, ""), (-1, "sign,even"), (None, "sign,even"), (3, "even")]
    )


def test_one_hot_encodes_nulls_and_unknown_categories_as_zeros(spark):
    df = frame(spark, [("F", 1), ("M", 2), (None, 3), ("m", 4)], "sex string, n int")
    encoded_df = encode.one_hot_encode(df, "sex", ["F", "M"])
    assert encoded_df.columns == ["n", "sex_f", "sex_m"]
    assert_rows(encoded_df, [(1, 1, 0), (2, 0, 1), (3, 0, 0), (4, 0, 0)])


def test_discovered_categories_get_distinct_column_names(spark):
    df = frame(spark, [("a b", 0), ("A.B", 0), ("c", 0)], "sport string, sport_c int")
    encoded_df = encode.one_hot_encode(df, "sport")
    assert encoded_df.columns == ["sport_c", "sport_a_b", "sport_a_b_2", "sport_c_2"]
    assert_rows(encoded_df, [(0, 1, 0, 0), (0, 0, 1, 0), (0, 0, 0, 1)])


def test_exceeding_max_categories_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 5"):
        encode.discover_categories(spark.range(6), "id", max_categories=5)
    assert encode.discover_categories(spark.range(20_000), "id") == list(range(20_000))
