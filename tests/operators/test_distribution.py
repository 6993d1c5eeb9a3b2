"""Tests for quartiles, histograms, densities and correlations, using NumPy as the reference."""

import math

import numpy as np
import pytest

from podiumprep.operators.density import kernel_density
from podiumprep.operators.distribution import Distribution
from podiumprep.operators.histograms import density_histogram, histogram
from podiumprep.operators.pairwise import correlation_matrix, pair_grid
from tests.brute_force import density_curve
from tests.support import assert_rows, frame

_RNG = np.random.default_rng(3)
# Continuous values, one repeated value that makes up a third of the sample, and two outliers.
SKEWED_VALUES = np.concatenate(
    [_RNG.gamma(9, 8, 400), np.full(200, 70.0), [-40.0, 400.0]]
)


def build_distribution(spark, values):
    return Distribution.of(
        frame(spark, [(value,) for value in values], "x double"), ["x"]
    )


def test_box_plot_stats_and_moments_are_exact(spark, at_any_size):
    distribution = build_distribution(spark, [*SKEWED_VALUES, None, math.nan])
    actual = distribution.moments(distribution.box()).frame.first().asDict()

    q1, median, q3 = np.percentile(SKEWED_VALUES, [25, 50, 75])
    inliers = SKEWED_VALUES[
        (SKEWED_VALUES >= q1 - 1.5 * (q3 - q1))
        & (SKEWED_VALUES <= q3 + 1.5 * (q3 - q1))
    ]
    expected = {
        "n": len(SKEWED_VALUES),
        "null_count": 2,
        "q1": q1,
        "median": median,
        "q3": q3,
        "whisker_low": inliers.min(),
        "whisker_high": inliers.max(),
        "outlier_count": len(SKEWED_VALUES) - len(inliers),
        "std_dev": SKEWED_VALUES.std(ddof=1),
        "skew": np.mean((SKEWED_VALUES - SKEWED_VALUES.mean()) ** 3)
        / SKEWED_VALUES.std() ** 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_quartiles_interpolate(spark):
    quartiles_df = build_distribution(spark, [1.0, 2.0, 3.0, 4.0]).quartiles().frame
    assert_rows(quartiles_df.select("q1", "median", "q3"), [(1.75, 2.5, 3.25)])


def test_domain_lists_missing_value_once_and_last(spark, at_any_size):
    domain_df = build_distribution(spark, [2.0, None, math.nan, 2.0, -1.0]).domain()
    assert_rows(domain_df, [("x", 1, -1.0), ("x", 2, 2.0), ("x", 3, None)])


@pytest.mark.parametrize(
    "values", [SKEWED_VALUES, _RNG.uniform(0, 1, 16)], ids=["long tails", "flat"]
)
def test_histogram_uses_max_of_freedman_diaconis_and_sturges_bin_counts(spark, values):
    num_bins = (
        max(len(np.histogram_bin_edges(values, rule)) for rule in ("fd", "sturges")) - 1
    )
    counts, edges = np.histogram(values, num_bins)
    densities, _ = np.histogram(values, num_bins, density=True)
    expected = zip(range(num_bins), edges[:-1], edges[1:], counts.tolist(), densities)
    assert_rows(
        histogram(build_distribution(spark, values)).drop("measure"), list(expected)
    )


def test_density_histogram_caps_bin_count_and_handles_zero_iqr(spark, at_any_size):
    assert density_histogram(build_distribution(spark, SKEWED_VALUES)).count() == 50
    assert density_histogram(build_distribution(spark, [5.0] * 16 + [9.0])).count() == 4


def test_constant_column_has_one_bin_zero_std_dev_and_no_density_curve(spark):
    distribution = build_distribution(spark, [0.1] * 3)
    assert_rows(histogram(distribution, 7), [("x", 0, 0.1, 0.1, 3, None)])
    assert_rows(distribution.moments().frame.select("std_dev", "skew"), [(0.0, None)])
    assert kernel_density(distribution).isEmpty()


def test_kernel_density_is_exact(spark, at_any_size):
    density_df = kernel_density(build_distribution(spark, SKEWED_VALUES)).drop(
        "measure"
    )
    assert_rows(density_df, list(zip(range(200), *density_curve(SKEWED_VALUES))))


@pytest.mark.parametrize(
    "values",
    [
        _RNG.normal(22, 3, 20_000),
        22 + 1e-7 * SKEWED_VALUES,
        np.append(SKEWED_VALUES, 1e6),
    ],
    ids=["dense", "narrow", "far outlier"],
)
def test_binned_density_error_is_below_a_thousandth_of_peak_density(spark, values):
    density_df = kernel_density(build_distribution(spark, values), binned=True).orderBy(
        "point"
    )
    _, expected = density_curve(values)
    actual = np.array([row.density for row in density_df.collect()])
    assert np.abs(actual - expected).max() < 0.001 * expected.max()


def test_correlation_uses_complete_pairs_and_is_null_for_constant_column(spark):
    rows = [(1, 2.0, 0.1), (2, math.nan, 0.1), (3, 7.0, 0.1), (4, 8.0, 0.1)]
    matrix_df = correlation_matrix(
        frame(spark, rows, "a int, b double, c double"), ["a", "b", "c"]
    )
    cells = {(x, y): (count, r) for x, y, count, r in matrix_df.collect()}
    assert len(cells) == 9
    assert cells["a", "b"] == cells["b", "a"]
    assert cells["a", "b"] == pytest.approx(
        (3, np.corrcoef([1, 3, 4], [2, 7, 8])[0, 1])
    )
    assert cells["a", "a"] == pytest.approx((4, 1))
    assert cells["a", "c"] == cells["c", "c"] == (4, None)


def test_pair_grid_drops_nulls_pairwise(spark):
    rows = [(0.0, 0.0, 5.0), (10.0, None, 5.0), (4.9, 8.0, 5.0)]
    grid_df = pair_grid(
        frame(spark, rows, "a double, b double, c double"), ["a", "b", "c"], bins=2
    )
    assert_rows(
        grid_df.filter("y_column = 'b'"), [("a", "b", 0, 0, 1), ("a", "b", 0, 1, 1)]
    )
    a_vs_c_df = grid_df.filter("x_column = 'a' AND y_column = 'c'")
    assert_rows(a_vs_c_df, [("a", "c", 0, 0, 2), ("a", "c", 1, 0, 1)])
