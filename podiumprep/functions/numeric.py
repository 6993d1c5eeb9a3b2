"""Numeric expressions for features, binning and dates. Division by zero always returns null."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    least,
    rint,
    try_divide,
    unix_seconds,
    when,
)

SQUARE_CENTIMETRES_PER_SQUARE_METRE = 10_000
SECONDS_PER_DAY = 86_400

_STABLE_DECIMALS = 9


def round_half_even(value: Column) -> Column:
    """Round to the nearest integer, with ties going to the even one: 170.5 becomes 170."""
    return rint(value)


def round_float_noise(mean: Column) -> Column:
    """Round off a mean's floating-point error so that summation order cannot affect results."""
    return F.round(mean, _STABLE_DECIMALS)


def round_mean(mean: Column) -> Column:
    """Apply :func:`round_half_even` to a mean, with the same result for any partitioning."""
    return round_half_even(round_float_noise(mean))


def sum_columns(*column_names: str) -> Column:
    """Return the row-wise sum of the columns, or null if any of them is null."""
    return reduce(add, map(col, column_names))


def body_mass_index(weight_kg: Column, height_cm: Column) -> Column:
    """Return weight divided by squared height, in kg/m^2."""
    return (
        try_divide(weight_kg, height_cm * height_cm)
        * SQUARE_CENTIMETRES_PER_SQUARE_METRE
    )


def bin_index(value: Column, low: Column, high: Column, n_bins: Column) -> Column:
    """Return the value's zero-based bin among ``n_bins`` equal-width bins from ``low`` to ``high``.

    The last bin includes ``high``. If the bounds are equal, all values fall in bin 0.
    """
    index = least(floor((value - low) * n_bins / (high - low)), n_bins - 1)
    return when(value.isNotNull(), when(high > low, index).otherwise(0)).cast("int")


def floor_to_multiple(value: Column, width: int) -> Column:
    """Round down to the nearest multiple of ``width``."""
    return floor(value / width) * width


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
