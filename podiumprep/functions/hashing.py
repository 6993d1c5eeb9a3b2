"""Compact hashes for wide values that are only compared for equality."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, xxhash64

from podiumprep.functions.columns import named


def hash_columns(column_names: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the columns. Unlike Spark's built-ins, it encodes which are null."""
    columns = [named(name) for name in column_names]
    return xxhash64(lit(seed), *columns, *(column.isNull() for column in columns))


def fingerprint(column_names: Sequence[str]) -> dict[str, Column]:
    """Return a 128-bit hash of the columns as two 64-bit columns, keyed by name.

    The probability of any collision among a trillion distinct rows is about one in 10^15.
    """
    return {f"_fingerprint_{seed}": hash_columns(column_names, seed) for seed in (1, 2)}
