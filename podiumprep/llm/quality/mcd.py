"""Grouped minimum covariance determinant (MCD) estimation using only DataFrame operations.

A concentration step, or C-step (Rousseeuw and Van Driessen, 1999), selects the points closest to
the current estimate and uses their mean and covariance as the next estimate. Here it is a single
aggregation: points are binned by distance, moments are summed per bin, and the nearest bins are
combined. A group's points are never sorted or collected, regardless of its size.

Every covariance is regularized by adding the identity matrix (Boudt and others, 2020), so features
should be scaled such that a difference of one unit is negligible. Regularization keeps estimates
defined even for a single point, or when most points are identical.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import combinations_with_replacement, product
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from podiumprep.operators.joins import join_lookup
from podiumprep.operators.sizing import Sized, materialize

_RINGS_PER_DOUBLING = 32
_QUARTILE_STEP = 1 / 16
_NORMAL_IQR = 1.349
_REWEIGHTING_QUANTILE = 0.975


@dataclass(frozen=True)
class McdEstimator:
    """Per-group MCD estimator for a ``vector`` column of ``dimensions`` finite numbers.

    Each estimate uses the fraction ``support`` of its group, so it tolerates an outlier fraction
    of up to ``1 - support``. Iteration stops when no log determinant changes by more than
    ``tolerance``, or after ``max_steps`` steps.
    """

    groups: Sequence[str]
    dimensions: int
    support: float = 0.75
    tolerance: float = 0.01
    max_steps: int = 30

    def fit(self, points: DataFrame) -> Sized:
        """Fit each group's ``center``, ``precision`` (flat inverse covariance) and ``log_det``.

        C-steps run from two initializations: per-dimension quartiles and the sample moments. The
        result with the smaller determinant is selected and then reweighted, i.e. refit on all of
        its inliers, so that its scale does not depend on the outlier fraction.
        """
        points = points.select(*self.groups, "vector")
        sums_df = points.groupBy(*self.groups, lit("moments").alias("start")).agg(
            *self._sums
        )
        fit_trimmed = self._moments(self.support)
        estimates = materialize(
            self._from_quartiles(points).union(fit_trimmed(sums_df))
        )
        for _ in range(self.max_steps):
            estimates = materialize(
                fit_trimmed(self._sums_of_closest(points, estimates))
            )
            log_det_change = F.abs(col("previous_log_det") - col("log_det"))
            if estimates.frame.filter(log_det_change > self.tolerance).isEmpty():
                break
        best = F.min(struct("log_det", "center", "precision")).alias("best")
        # Spark's size estimate for this DataFrame multiplies with each step. Joining it as an
        # unmaterialized aggregate would inject Bloom filters, adding megabytes to every task.
        raw_estimates = materialize(
            estimates.frame.groupBy(*self.groups)
            .agg(best)
            .select(*self.groups, "best.*")
        )
        cutoff = chi_square_quantile(_REWEIGHTING_QUANTILE, self.dimensions)
        inliers_df = self.with_distance(points, raw_estimates).filter(
            col("distance") <= cutoff
        )
        fit_reweighted = self._moments(_REWEIGHTING_QUANTILE)
        return materialize(
            fit_reweighted(inliers_df.groupBy(*self.groups).agg(*self._sums))
        )

    def with_distance(self, points: DataFrame, estimates: Sized) -> DataFrame:
        """Add the group estimate and squared Mahalanobis ``distance`` (null if no estimate)."""
        joined_df = join_lookup(points, estimates, self.groups, match_nulls=True)
        return joined_df.withColumn("distance", self._distance)

    def _sums_of_closest(self, points: DataFrame, estimates: Sized) -> DataFrame:
        # log_det is constant per key, but grouping by a floating-point column would add a shuffle.
        keys = [*self.groups, "start"]
        distance_bin = floor(log2(col("distance") + 1) * _RINGS_PER_DOUBLING).alias(
            "ring"
        )
        bins_df = (
            self.with_distance(points, estimates)
            .groupBy(*keys, distance_bin)
            .agg(F.max("log_det").alias("log_det"), *self._sums)
        )
        group_size = F.sum("n").over(Window.partitionBy(*keys))
        n_closer = F.sum("n").over(Window.partitionBy(*keys).orderBy("ring")) - col("n")
        support_size = greatest(
            ceil(group_size * self.support), lit(self.dimensions + 1)
        )
        # The boundary bin gets a fractional weight, which also resolves ties without picking rows.
        weight = least((support_size - n_closer) / col("n"), lit(1.0))
        sums = [F.sum(col(name) * col("share")).alias(name) for name in self._terms]
        support_df = bins_df.withColumn("share", weight).filter(col("share") > 0)
        return support_df.groupBy(*keys).agg(
            F.max("log_det").alias("previous_log_det"), *sums
        )

    def _from_quartiles(self, points: DataFrame) -> DataFrame:
        axis_keys = [*self.groups, "axis"]
        rounded = (F.round(col("value") / _QUARTILE_STEP) * _QUARTILE_STEP).alias(
            "value"
        )
        values_df = points.select(
            *self.groups, posexplode("vector").alias("axis", "value")
        )
        axis_window = Window.partitionBy(*axis_keys)
        cdf = F.sum("count").over(axis_window.orderBy("value")) / F.sum("count").over(
            axis_window
        )
        q1, median, q3 = (
            F.min(when(col("reached") >= q, col("value"))) for q in (0.25, 0.5, 0.75)
        )
        variance = F.pow((q3 - q1) / _NORMAL_IQR, 2)
        summary = struct("axis", median.alias("median"), variance.alias("variance"))
        axis_stats_df = (
            values_df.groupBy(*axis_keys, rounded)
            .count()
            .withColumn("reached", cdf)
            .groupBy(*axis_keys)
            .agg(summary.alias("summary"))
            .groupBy(*self.groups, lit("quartiles").alias("start"))
            .agg(sort_array(collect_list("summary")).alias("axes"))
        )
        diagonal = [
            col("axes")[row].variance + 1 if row == column else lit(0.0)
            for row, column in product(range(self.dimensions), repeat=2)
        ]
        inverse = _invert_matrix(array(*diagonal), self.dimensions)
        return _with_estimate(axis_stats_df, col("axes").median, inverse).drop("axes")

    def _moments(self, fraction: float) -> Callable[[DataFrame], DataFrame]:
        """Return a function that turns sums over each group's closest ``fraction`` into estimates.

        A consistency factor scales up the covariance to correct for trimming normal data.
        """
        cutoff = chi_square_quantile(fraction, self.dimensions)
        consistency = fraction / chi_square_cdf(cutoff, self.dimensions + 2)
        mean = [col(f"sum_{axis}") / col("n") for axis in range(self.dimensions)]
        cells = {}
        for i, j in self._pairs:
            covariance = col(f"sum_{i}_{j}") / col("n") - mean[i] * mean[j]
            cells[i, j] = cells[j, i] = covariance * consistency + float(i == j)
        inverse = _invert_matrix(
            array(*(cells[cell] for cell in sorted(cells))), self.dimensions
        )
        return lambda sums_df: _with_estimate(sums_df, array(*mean), inverse).drop(
            *self._terms
        )

    @cached_property
    def _pairs(self) -> list[tuple[int, int]]:
        return list(combinations_with_replacement(range(self.dimensions), 2))

    @cached_property
    def _terms(self) -> dict[str, Column]:
        """Per-point terms whose sums are sufficient statistics for the mean and covariance."""
        x = [col("vector")[axis] for axis in range(self.dimensions)]
        linear = {f"sum_{axis}": value for axis, value in enumerate(x)}
        return {
            "n": lit(1.0),
            **linear,
            **{f"sum_{i}_{j}": x[i] * x[j] for i, j in self._pairs},
        }

    @cached_property
    def _sums(self) -> list[Column]:
        return [F.sum(term).alias(name) for name, term in self._terms.items()]

    @cached_property
    def _distance(self) -> Column:
        diff = [
            col("vector")[axis] - col("center")[axis] for axis in range(self.dimensions)
        ]
        terms = (
            diff[i]
            * diff[j]
            * col("precision")[i * self.dimensions + j]
            * (1 if i == j else 2)
            for i, j in self._pairs
        )
        return reduce(add, terms)


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF at a positive ``value`` using the incomplete gamma series."""
    shape, x = dof / 2, value / 2
    term = total = math.exp(shape * math.log(x) - x - math.lgamma(shape + 1))
    while term > total * 1e-16:
        shape += 1
        term *= x / shape
        total += term
    return total


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile (inverse CDF) for ``probability`` by bisection."""
    low, high = 0.0, 4.0 * dof + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _with_estimate(df: DataFrame, center: Column, inverse: Column) -> DataFrame:
    estimate_df = df.select("*", center.alias("center"), inverse.alias("inverse"))
    return estimate_df.select("*", "inverse.*").drop("inverse")


def _invert_matrix(matrix: Column, size: int) -> Column:
    """Return the inverse and log determinant of a flat positive definite matrix (Gauss-Jordan)."""

    def eliminate(state: Column, k: Column) -> Column:
        cells = state.precision
        pivot = cells[k * size + k]

        def update_cell(cell: Column, index: Column) -> Column:
            row, column = floor(index / size), index % size
            return (
                when((row == k) & (column == k), 1 / pivot)
                .when(row == k, cell / pivot)
                .when(column == k, -cell / pivot)
                .otherwise(
                    cell - cells[row * size + k] * cells[k * size + column] / pivot
                )
            )

        log_det = state.log_det + log(pivot)
        return struct(
            transform(cells, update_cell).alias("precision"), log_det.alias("log_det")
        )

    initial_state = struct(matrix.alias("precision"), lit(0.0).alias("log_det"))
    return aggregate(sequence(lit(0), lit(size - 1)), initial_state, eliminate)
