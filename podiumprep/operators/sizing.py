"""Estimate DataFrame sizes to decide whether they are safe to broadcast.

Spark cannot tell in advance that an aggregate of a large table has only a hundred rows, so it
plans to shuffle the large table when the two are joined. Measuring first avoids that shuffle and
allows a fallback when a normally small table turns out to be large.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, to_json, zeroifnull
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from podiumprep.functions.columns import named
from podiumprep.session import checkpoint, get_int_setting

MAX_SMALL_BYTES_SETTING = "spark.podiumprep.maxSmallTableBytes"
DEFAULT_MAX_SMALL_BYTES = 32 * 1024 * 1024

_WORD_BYTES = 8


@dataclass(frozen=True)
class Sized:
    """A DataFrame and whether it is small enough to broadcast or process in a single task."""

    frame: DataFrame
    small: bool

    def reduce(self, transform: Callable[[DataFrame], DataFrame]) -> "Sized":
        """Apply a transform that adds no rows. Small tables stay small; others are remeasured."""
        reduced_df = transform(self.frame)
        return Sized(reduced_df, small=True) if self.small else materialize(reduced_df)


def measure(df: DataFrame) -> Sized:
    """Check whether a stored table is small, scanning only enough rows to exceed the threshold."""
    max_bytes = get_int_setting(
        df.sparkSession, MAX_SMALL_BYTES_SETTING, DEFAULT_MAX_SMALL_BYTES
    )
    fixed_bytes = _WORD_BYTES * (len(df.columns) + 1)
    row_bytes = sum(
        map(_variable_width_bytes, df.schema), lit(fixed_bytes).cast("long")
    )
    row_sizes_df = (
        df.select(row_bytes.alias("bytes"))
        .coalesce(1)
        .limit(max_bytes // fixed_bytes + 1)
    )
    scanned_bytes = row_sizes_df.agg(F.sum("bytes")).first()[0] or 0
    return Sized(df, small=scanned_bytes <= max_bytes)


def materialize(df: DataFrame) -> Sized:
    """Checkpoint a derived DataFrame so it is computed only once, then measure it.

    A small result is coalesced to one partition, so downstream operations need no shuffle.
    """
    checkpointed = measure(checkpoint(df))
    return (
        Sized(checkpointed.frame.coalesce(1), small=True)
        if checkpointed.small
        else checkpointed
    )


def _variable_width_bytes(field: StructField) -> Column | int:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return zeroifnull(octet_length(named(field.name)))
    if isinstance(field.dataType, AtomicType):
        return 0
    return zeroifnull(octet_length(to_json(named(field.name))))
