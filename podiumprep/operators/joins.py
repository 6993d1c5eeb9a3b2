"""Joins and unions that tolerate key skew."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    spark_partition_id,
)

from podiumprep.functions.columns import named
from podiumprep.functions.missing import nan_to_null
from podiumprep.operators.sizing import Sized, measure
from podiumprep.session import checkpoint, get_int_setting

ROWS_PER_SALT_SETTING = "spark.podiumprep.rowsPerSalt"
DEFAULT_ROWS_PER_SALT = 500_000

# Salt only the most skewed keys. Any other key has under 1/10,000 of the rows and joins unsalted.
_MAX_SALTED_KEYS = 10_000
_MAX_SALTS = 10_000
_SAMPLED_ROWS_PER_SALT = 100
_JOIN_TYPES = ("left", "inner", "semi", "anti")


def join_lookup(
    df: DataFrame,
    lookup: DataFrame | Sized,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Equi-join on ``keys``, preserving the column order of ``df`` and appending lookup values.

    A lookup measured as small is broadcast, so ``df`` is not shuffled. A larger one uses a
    shuffle join with skewed keys salted. ``match_nulls`` makes the key comparison null-safe.
    Pass a lookup that is expensive to compute through ``materialize`` first.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"how must be one of {_JOIN_TYPES}, not {how!r}")
    lookup = lookup if isinstance(lookup, Sized) else measure(lookup)
    if lookup.small:
        return _equi_join(df, broadcast(lookup.frame), keys, how, match_nulls)
    if df.isStreaming:
        # Skew cannot be measured up front on a stream; the micro-batch size bounds each task.
        return _equi_join(df, lookup.frame, keys, how, match_nulls)
    return _salted_join(df, lookup.frame, keys, how, match_nulls)


def combine_first(df: DataFrame, patch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fill missing values in ``df`` from ``patch_df``, keeping the rows and columns of both.

    Keys must be unique in ``patch_df`` but may repeat in ``df``. This is a left join unioned with
    the unmatched patch rows, because a full outer join can be neither broadcast nor salted.
    """
    df, patch_df = nan_to_null(df), nan_to_null(patch_df)
    shared_cols = [
        name for name in patch_df.columns if name in df.columns and name not in keys
    ]
    aliases = {name: f"_patch_{index}" for index, name in enumerate(shared_cols)}
    patched_df = (
        join_lookup(df, patch_df.withColumnsRenamed(aliases), keys)
        .withColumns(
            {name: coalesce(named(name), alias) for name, alias in aliases.items()}
        )
        .drop(*aliases.values())
    )
    unmatched_df = patch_df.join(df.select(*keys).distinct(), list(keys), "anti")
    return patched_df.unionByName(unmatched_df, allowMissingColumns=True)


def union_with_source(
    source_col: str, dfs_by_source: Mapping[str | int, DataFrame]
) -> DataFrame:
    """Union DataFrames by column name, prepending ``source_col`` to label each row's source."""
    labelled_dfs = (
        df.select(lit(label).alias(source_col), "*")
        for label, df in dfs_by_source.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def _equi_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    match_nulls: bool,
) -> DataFrame:
    aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    condition = [
        named(key).eqNullSafe(col(alias)) if match_nulls else named(key) == col(alias)
        for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    match_nulls: bool,
) -> DataFrame:
    """Salt skewed keys by input partition ID and replicate their lookup rows for every salt.

    Unlike a random salt, the partition ID is stable across task retries. Unlike a row hash, it
    also spreads out exact duplicates.
    """
    skewed_keys_df = broadcast(checkpoint(find_skewed_keys(df, keys)))
    if skewed_keys_df.isEmpty():
        # Skipping the salt avoids reshuffling data that is already partitioned by the join keys.
        return _equi_join(df, lookup_df, keys, how, match_nulls)
    num_salts = coalesce("_salts", lit(1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = _equi_join(input_df, skewed_keys_df, keys, "left", match_nulls=True)
        return joined_df.withColumn("_salt", salt).drop("_salts")

    return _equi_join(
        add_salt(df, spark_partition_id() % num_salts),
        add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1))),
        [*keys, "_salt"],
        how,
        match_nulls,
    ).drop("_salt")


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with too many rows for one task, and the number of salts for each.

    Row counts are estimated from a sample, which affects only task assignment, not join results.
    """
    rows_per_salt = get_int_setting(
        df.sparkSession, ROWS_PER_SALT_SETTING, DEFAULT_ROWS_PER_SALT
    )
    sampled_per_salt = min(rows_per_salt, _SAMPLED_ROWS_PER_SALT)
    num_salts = least(ceil(count("*") / sampled_per_salt), lit(_MAX_SALTS)).cast("int")
    return (
        df.sample(fraction=sampled_per_salt / rows_per_salt, seed=0)
        .groupBy(*map(named, keys))
        .agg(num_salts.alias("_salts"))
        .filter(col("_salts") > 1)
        .orderBy(desc("_salts"))
        .limit(_MAX_SALTED_KEYS)
    )
