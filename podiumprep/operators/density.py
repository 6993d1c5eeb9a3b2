"""Gaussian kernel density estimation with Scott's rule for the bandwidth."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    zeroifnull,
)

from podiumprep.operators.distribution import Distribution

GRID_POINTS = 200

# Measured in bandwidths: how far the grid extends past the data, where a kernel underflows to
# exactly zero, and where it drops below 1e-17 of its peak.
_GRID_MARGIN = 3
_EXACT_KERNEL_CUTOFF = 39
_BINNED_KERNEL_CUTOFF = 9

_BINS_PER_BANDWIDTH = 32


def kernel_density(
    distribution: Distribution,
    num_points: int = GRID_POINTS,
    binned: bool = False,
    least_spread: float = 0.0,
) -> DataFrame:
    """Estimate each group's ``density`` at ``num_points`` evenly spaced ``x``, indexed from 0.

    Each distinct value contributes only to grid points within the kernel cutoff. With ``binned``,
    values are first merged at their weighted mean in bins 1/32 of a bandwidth wide. This makes the
    cost independent of cardinality and changes the curve by far less than 1% of its peak. Groups
    that are constant or whose range is below ``least_spread`` are omitted.
    """
    if num_points < 2:
        raise ValueError("A density curve needs at least two points.")
    group_cols = distribution.groups
    has_spread = (col("std_dev") > 0) & (col("high") - col("low") >= least_spread)
    grid_params = distribution.moments().reduce(
        lambda summary_df: summary_df.filter(has_spread).select(
            *group_cols, *_grid_columns(num_points)
        )
    )

    centres_df = distribution.values_with(grid_params)
    if binned:
        centres_df = _merged(centres_df, grid_params.frame.columns)
    if distribution.counts.small:
        # The frequency table is in a single partition, so repartition before exploding it.
        centres_df = centres_df.repartition(
            centres_df.sparkSession.sparkContext.defaultParallelism, "value"
        )
    kernel_sums_df = _sum_kernels(
        centres_df,
        group_cols,
        num_points,
        _BINNED_KERNEL_CUTOFF if binned else _EXACT_KERNEL_CUTOFF,
    )

    # Union with the full grid to keep the points that no kernel contributes to.
    grid_df = grid_params.frame.withColumn(
        "point", explode(sequence(lit(0), lit(num_points - 1)))
    )
    normaliser = col("n") * col("_bandwidth") * math.sqrt(2 * math.pi)
    density = zeroifnull(F.sum("_mass")) / F.max(normaliser)
    return (
        grid_df.unionByName(kernel_sums_df, allowMissingColumns=True)
        .groupBy(*group_cols, "point")
        .agg(F.max(_grid_position()).alias("x"), density.alias("density"))
    )


def _grid_columns(num_points: int) -> list[Column]:
    bandwidth = col("std_dev") * F.pow("n", -0.2)
    start = col("low") - _GRID_MARGIN * bandwidth
    end = col("high") + _GRID_MARGIN * bandwidth
    return [
        col("n"),
        bandwidth.alias("_bandwidth"),
        start.alias("_start"),
        ((end - start) / (num_points - 1)).alias("_step"),
    ]


def _grid_position() -> Column:
    return col("_start") + col("point") * col("_step")


def _merged(centres_df: DataFrame, grid_cols: Sequence[str]) -> DataFrame:
    offset = col("value") - col("_start")
    frequency = col("frequency")
    bin_index = floor(offset / col("_bandwidth") * _BINS_PER_BANDWIDTH)
    return centres_df.groupBy(*grid_cols, bin_index.alias("_cell")).agg(
        (col("_start") + F.sum(offset * frequency) / F.sum(frequency)).alias("value"),
        F.sum(frequency).alias("frequency"),
    )


def _sum_kernels(
    centres_df: DataFrame, group_cols: Sequence[str], num_points: int, cutoff: int
) -> DataFrame:
    """Sum the unnormalised ``_mass`` at each grid point within ``cutoff`` bandwidths of a centre."""
    offset = col("value") - col("_start")
    radius = cutoff * col("_bandwidth")
    first_point = greatest(floor((offset - radius) / col("_step")), lit(0)).cast("int")
    last_point = least(
        ceil((offset + radius) / col("_step")), lit(num_points - 1)
    ).cast("int")
    distance = (_grid_position() - col("value")) / col("_bandwidth")
    return (
        centres_df.withColumn("point", explode(sequence(first_point, last_point)))
        .groupBy(*group_cols, "point")
        .agg(F.sum(col("frequency") * exp(-0.5 * distance * distance)).alias("_mass"))
    )
