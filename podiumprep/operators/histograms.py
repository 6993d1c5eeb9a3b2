"""Equal-width histograms with automatic bin count selection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cbrt,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from podiumprep.functions.numeric import bin_index
from podiumprep.operators.distribution import Distribution

MAX_DENSITY_BINS = 50


def histogram(
    distribution: Distribution, bins: int | Column | None = None
) -> DataFrame:
    """Return ``lo``, ``hi`` and ``row_count`` per group and 0-based ``bin``, including empty bins.

    The bin count defaults to the larger of the Sturges and Freedman-Diaconis estimates. ``density``
    normalises the bars to a total area of one. A constant group has a single bin with a null
    density, and a group with only nulls has no bins.
    """
    group_cols = distribution.groups
    low = col("low")
    high = col("high")
    bin_count = col("_bins")
    requested_bins = (
        greatest(_sturges_bin_count(), _freedman_diaconis_bin_count())
        if bins is None
        else lit(bins)
    )
    effective_bins = (
        when(high > low, requested_bins).otherwise(1).cast("int").alias("_bins")
    )
    bin_params = distribution.quartiles().reduce(
        lambda summary_df: summary_df.filter(col("n") > 0).select(
            *group_cols, "n", low, high, effective_bins
        )
    )

    all_bins = explode(sequence(lit(0), bin_count - 1))
    value_bin = bin_index(col("value"), low, high, bin_count)
    empty_bins_df = bin_params.frame.withColumns({"bin": all_bins, "frequency": lit(0)})
    binned_df = distribution.values_with(bin_params).withColumn("bin", value_bin)
    lower_edge = low + col("bin") * (high - low) / bin_count
    upper_edge = low + (col("bin") + 1) * (high - low) / bin_count
    return (
        empty_bins_df.unionByName(binned_df.drop("value"))
        .groupBy(*bin_params.frame.columns, "bin")
        .agg(F.sum("frequency").alias("row_count"))
        .select(
            *group_cols,
            "bin",
            lower_edge.alias("lo"),
            upper_edge.alias("hi"),
            "row_count",
            try_divide(col("row_count"), col("n") * (upper_edge - lower_edge)).alias(
                "density"
            ),
        )
    )


def density_histogram(
    distribution: Distribution, max_bins: int = MAX_DENSITY_BINS
) -> DataFrame:
    """Return a :func:`histogram` with at most ``max_bins`` bins, to plot under a density curve.

    Uses the Freedman-Diaconis rule, falling back to the square-root rule if the IQR is zero.
    """
    bin_count = coalesce(_freedman_diaconis_bin_count(), floor(sqrt("n")))
    return histogram(distribution, least(bin_count, lit(max_bins)))


def _sturges_bin_count() -> Column:
    """Return ceil(log2(n)) + 1 using bit length, because log2 can be inexact at powers of two."""
    return length(F.bin(col("n") - 1)) + 1


def _freedman_diaconis_bin_count() -> Column:
    """Return the bin count for a bin width of 2 * IQR / cbrt(n), or null if the IQR is zero."""
    value_range = col("high") - col("low")
    iqr = col("q3") - col("q1")
    return ceil(try_divide(value_range * cbrt("n"), 2 * iqr))
