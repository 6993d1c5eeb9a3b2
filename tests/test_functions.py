import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DoubleType, IntegerType

from podiumprep.functions import numeric
from podiumprep.functions.missing import is_distinct_from, nan_to_null
from podiumprep.functions.text import normalize_name, parse_as
from podiumprep.session import temporary_settings
from tests.support import frame


@pytest.fixture
def x(spark):
    return col("x")


def evaluate(spark, expression, values, type_name="double"):
    result_df = frame(spark, [(value,) for value in values], f"x {type_name}").select(
        expression
    )
    return [row[0] for row in result_df.collect()]


def test_round_half_even_rounds_ties_to_even(spark, x):
    values = [170.5, 161.5, -0.5, 24.51, None]
    assert evaluate(spark, numeric.round_half_even(x), values) == [
        170,
        162,
        0,
        25,
        None,
    ]


def test_body_mass_index_is_null_for_zero_or_null_height(spark, x):
    bmi = numeric.body_mass_index(lit(80.0), x)
    assert evaluate(spark, bmi, [200.0, 0.0, None]) == [20, None, None]


def test_sum_columns_propagates_nulls(spark):
    assert evaluate(spark, numeric.sum_columns("x", "x", "x"), [2.0, None]) == [6, None]


def test_last_bin_includes_upper_bound_and_nulls_have_no_bin(spark, x):
    index = numeric.bin_index(x, lit(1.0), lit(4.0), lit(3))
    assert evaluate(spark, index, [1.0, 2.0, 3.0, 4.0, None]) == [0, 1, 2, 2, None]
    assert evaluate(spark, numeric.bin_index(x, x, x, lit(3)), [5.0]) == [0]


def test_floor_to_multiple_rounds_toward_negative_infinity(spark, x):
    assert evaluate(spark, numeric.floor_to_multiple(x, 5), [174.9, 175.0, -0.1]) == [
        170,
        175,
        -5,
    ]


def test_to_utc_date_ignores_session_time_zone(spark, x):
    timestamps = [
        datetime(2017, 1, 1, 23, 59, 59, 999999, UTC),
        datetime(2017, 1, 2, tzinfo=UTC),
    ]
    with temporary_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        dates = evaluate(spark, numeric.to_utc_date(x), timestamps, "timestamp")
    assert dates == [date(2017, 1, 1), date(2017, 1, 2)]


def test_is_distinct_from_is_null_safe(spark, x):
    medals = ["Gold", "gold", None]
    assert evaluate(spark, is_distinct_from(x, "Gold"), medals, "string") == [
        False,
        True,
        True,
    ]


def test_nan_to_null_preserves_types_and_dotted_column_names(spark):
    df = frame(spark, [(math.nan, math.nan, "nan")], "`a.b` double, c float, d string")
    cleaned_df = nan_to_null(df)
    assert cleaned_df.dtypes == df.dtypes
    assert tuple(cleaned_df.first()) == (None, None, "nan")


def test_parse_as_accepts_only_plain_decimal_notation(spark, x):
    invalid = [
        "+1",
        " 1",
        "1 ",
        "1e3",
        ".5",
        "1.",
        "NaN",
        "178 cm",
        "1\u2028",
        "٣",
        "1d",
        "",
    ]
    decimals = evaluate(
        spark, parse_as(x, DoubleType()), ["-1.50", "007", *invalid], "string"
    )
    assert decimals == [-1.5, 7] + [None] * len(invalid)
    integers = ["2147483647", "2147483648", "1.0"]
    parsed = evaluate(spark, parse_as(x, IntegerType()), integers, "string")
    assert parsed == [2**31 - 1, None, None]


def test_normalize_name_maps_spelling_variants_to_same_key(spark, x):
    spellings = ["Zoë d'Straß", "ZOE\u0308 D'STRASS ", "zoe\nd strass"]
    keys = evaluate(
        spark, normalize_name(x), [*spellings, "丞 М", " - ", None], "string"
    )
    assert keys == ["zoe d strass"] * 3 + ["丞 м", None, None]
