"""A Parquet table that supports upserts without a full rewrite each time."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from podiumprep.functions.columns import desc_nulls_last, named
from podiumprep.functions.hashing import fingerprint
from podiumprep.operators.joins import join_lookup
from podiumprep.operators.ranking import first_per_key
from podiumprep.operators.sizing import Sized, materialize
from podiumprep.session import get_int_setting
from podiumprep.sources.bucketed_table import BucketedTable

ROWS_PER_BUCKET_SETTING = "spark.podiumprep.rowsPerBucket"
DEFAULT_ROWS_PER_BUCKET = 1_000_000

_MIN_BUCKETS = 8


class KeyedTable(BucketedTable):
    """A table that keeps the row with the highest ``version`` for each combination of ``keys``.

    The table is bucketed by its first key. Upserts are copy-on-write: they read and rewrite only
    the affected buckets, so no merge is needed on read. The table is rebucketed once it may need
    more than twice its current number of buckets.

    Updates must have non-null key and version columns. Rows loaded without a version may have
    duplicate or null keys, and any update to their key replaces them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        version: Sequence[str],
    ):
        super().__init__(spark, folder, keys[0])
        self.keys = keys
        self.version = version

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        row_count = df.count()
        self.write(df, self._buckets_for(row_count), most_rows=row_count)

    def upsert(self, updates_df: DataFrame) -> None:
        """Merge updates into the table. Duplicate and stale updates have no effect."""
        latest = self.log.latest()
        if latest is None:
            self.replace(self._latest_versions(updates_df))
            return
        num_buckets = len(self.bucket_versions())
        max_rows = latest.notes["most_rows"] + updates_df.count()
        if self._buckets_for(max_rows) > 2 * num_buckets:
            self.replace(self._merged(self.read(), updates_df))
        elif affected_buckets := self.buckets_of(updates_df):
            in_place = self.is_even()
            merged_df = self._merged(self.read(affected_buckets), updates_df, in_place)
            self.write(
                merged_df,
                num_buckets,
                affected_buckets,
                in_place=in_place,
                most_rows=max_rows,
            )

    def lookup(self, keys_df: DataFrame) -> DataFrame | None:
        """Return the rows whose keys are in ``keys_df``, or ``None`` before the first write."""
        if self.log.latest() is None:
            return None
        return self._filtered(self.read(self.buckets_of(keys_df)), keys_df, "semi")[0]

    def _merged(
        self, target_df: DataFrame, updates_df: DataFrame, in_place: bool = False
    ) -> DataFrame:
        """Merge updates into the target, deduplicating only the rows with updated keys.

        With ``in_place``, unchanged rows are not shuffled and updates are co-partitioned with them.
        """
        unchanged_df, matched_df = self._filtered(
            target_df, updates_df, "anti", "semi", in_place=in_place
        )
        versioned_df = matched_df.filter(col(self.version[0]).isNotNull())
        latest_df = self._latest_versions(
            versioned_df.unionByName(updates_df, allowMissingColumns=True)
        )
        if in_place:
            unchanged_df = self.in_buckets(unchanged_df)
            latest_df = self.in_buckets(latest_df)
        return unchanged_df.unionByName(latest_df, allowMissingColumns=True)

    def _filtered(
        self,
        df: DataFrame,
        keys_df: DataFrame,
        *join_types: str,
        in_place: bool = False,
    ) -> list[DataFrame]:
        """Filter ``df`` once per join type, joining on key hashes so more keys fit a broadcast."""
        hash_cols = fingerprint(self.keys)
        bucket_key = named(self.column)
        key_set = materialize(
            keys_df.withColumns(hash_cols).select(bucket_key, *hash_cols).distinct()
        )
        hashed_df = df.withColumns(hash_cols)
        # A bucketed join compares the first key directly, so a null key would never match.
        if (
            in_place
            and not key_set.small
            and key_set.frame.filter(bucket_key.isNull()).isEmpty()
        ):
            bucketed_keys_df = self.in_buckets(key_set.frame).hint("shuffle_hash")
            joined_dfs = [
                hashed_df.join(bucketed_keys_df, [self.column, *hash_cols], how)
                for how in join_types
            ]
        else:
            key_hashes = Sized(key_set.frame.select(*hash_cols), key_set.small)
            joined_dfs = [
                join_lookup(hashed_df, key_hashes, list(hash_cols), how)
                for how in join_types
            ]
        return [joined_df.select(*map(named, df.columns)) for joined_df in joined_dfs]

    def _latest_versions(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self.keys, desc_nulls_last(self.version))

    def _buckets_for(self, row_count: int) -> int:
        rows_per_bucket = get_int_setting(
            self.log.spark, ROWS_PER_BUCKET_SETTING, DEFAULT_ROWS_PER_BUCKET
        )
        return max(math.ceil(row_count / rows_per_bucket), _MIN_BUCKETS)
