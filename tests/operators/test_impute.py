import math
from itertools import permutations
from statistics import fmean

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from podiumprep.operators.impute import MeanFills, fill_where, fill_with_mean
from tests.support import assert_rows, frame

SCHEMA = "sex string, sport string, height double"

# Each row is (sex, sport, input height, expected height after imputation).
WORKED_EXAMPLE = [
    ("M", "A", 170.0, 170.0),
    ("M", "A", 171.0, 171.0),
    ("M", "A", None, 170.0),
    ("M", "B", 200.0, 200.0),
    ("M", "B", None, 200.0),
    ("M", "B", math.nan, 200.0),
    ("M", "C", None, 185.0),
    ("M", None, None, None),
    ("F", "A", 161.0, 161.0),
    ("F", "A", 162.0, 162.0),
    ("F", "A", None, 162.0),
    ("F", "C", None, 162.0),
    ("X", "A", None, None),
    (None, "A", None, None),
]


def fit_mean_fills(spark, rows, num_partitions=8):
    df = frame(spark, [row[:3] for row in rows], SCHEMA).coalesce(num_partitions)
    return df, MeanFills.fit(df, ["height"], "sex", "sport")


def reference_impute(rows):
    for num_keys in (2, 1):
        previous_rows, rows = rows, []
        for row in previous_rows:
            group = [
                other for other in previous_rows if other[:num_keys] == row[:num_keys]
            ]
            heights = [height for _, _, height in group if height is not None]
            fillable = row[2] is None and None not in row[:2] and heights
            rows.append((*row[:2], float(round(fmean(heights)))) if fillable else row)
    return rows


def test_fallback_mean_is_computed_after_group_imputation(spark, at_any_size):
    df, fills = fit_mean_fills(spark, WORKED_EXAMPLE)
    expected = [
        (sex, sport, imputed_height) for sex, sport, _, imputed_height in WORKED_EXAMPLE
    ]
    assert_rows(fills.fill_groups(df, ["height"]), expected)


def test_unseen_groups_use_fallback_unless_disabled_or_row_is_excluded(spark):
    _, fills = fit_mean_fills(spark, WORKED_EXAMPLE)
    new_df = frame(spark, [("M", "New", None), ("F", "A", None)], SCHEMA)
    men_filled_df = fills.fill_groups(new_df, ["height"], where=col("sex") == "M")
    assert_rows(men_filled_df, [("M", "New", 185.0), ("F", "A", None)])
    no_fallback_df = fills.fill_groups(new_df, ["height"], fall_back=False)
    assert_rows(no_fallback_df, [("M", "New", None), ("F", "A", 162.0)])


@settings(max_examples=12, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["M", "F", None]),
            st.sampled_from(["A", "B", "C", None]),
            st.none() | st.integers(0, 400).map(lambda n: n / 2),
        ),
        min_size=8,
        max_size=30,
    )
)
def test_single_pass_imputation_matches_stepwise_reference(spark, rows):
    df, fills = fit_mean_fills(spark, rows)
    assert_rows(fills.fill_groups(df, ["height"]), reference_impute(rows))


def test_fill_with_mean_rounds_half_to_even_and_leaves_all_null_column_unchanged(spark):
    df = frame(
        spark, [(24.0, None), (25.0, None), (math.nan, None)], "age double, none double"
    )
    assert_rows(
        fill_with_mean(df, ["age", "none"]), [(24.0, None), (25.0, None), (24.0, None)]
    )


def test_rounding_of_halfway_mean_is_independent_of_summation_order(spark):
    orders = list(permutations([70.2, 70.4, 70.9]))
    assert len({a + b + c for a, b, c in orders}) > 1
    _, fills = fit_mean_fills(
        spark, [("F", str(order), value) for order in orders for value in order], 1
    )
    assert_rows(fills.table.frame.select("height_fill").distinct(), [(70.0,)])


def test_fill_where_only_fills_nulls_in_matching_rows(spark):
    df = frame(spark, [("M", "A", None), ("M", "A", 0.0), (None, "A", None)], SCHEMA)
    filled_df = fill_where(df, "height", 180, col("sex") == "M")
    assert_rows(filled_df, [("M", "A", 180.0), ("M", "A", 0.0), (None, "A", None)])
