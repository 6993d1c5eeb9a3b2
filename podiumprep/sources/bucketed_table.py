"""A hash-bucketed Parquet table in which a write replaces only the affected buckets."""

import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from podiumprep.functions.columns import named
from podiumprep.session import temporary_settings
from podiumprep.sources.commits import CommitLog

_BUCKET_COLUMN = "_bucket"

# A bucket is skewed if it exceeds both this size and this multiple of the mean bucket size.
_LARGE_BUCKET_BYTES = 64 * 1024**2
_SKEW_FACTOR = 4

_WRITE_SETTINGS = {
    # Avoid a shuffle when the join keys include other columns besides the bucketing column.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Each task writes only a few buckets, so concurrent writers let it skip the sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}


class BucketedTable:
    """A table bucketed by the hash of ``column``. Each commit records every bucket's version.

    This uses Spark's native bucketing, so a job can read buckets, group or join them by ``column``
    and write them back without shuffling their rows.
    """

    def __init__(self, spark: SparkSession, folder: str, column: str):
        self.log = CommitLog(spark, folder)
        self.column = column
        self._rows = self.log.folder / "rows"

    def bucket_versions(self) -> list[str | None]:
        """Return each bucket's version ID, which changes on rewrite, or ``None`` if it is empty."""
        latest = self.log.latest()
        return latest.notes["buckets"] if latest else []

    def bucket(self, num_buckets: int) -> Column:
        """Return an expression that computes a row's bucket ID."""
        return pmod(F.hash(named(self.column)), lit(num_buckets))

    def buckets_of(self, df: DataFrame) -> list[int]:
        """Return the bucket IDs of the rows, or all IDs if the table uses the legacy hash."""
        if not self._sizes():
            return list(range(len(self.bucket_versions())))
        buckets_df = df.select(self.bucket(len(self.bucket_versions()))).distinct()
        return [bucket for (bucket,) in buckets_df.collect()]

    def in_buckets(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket. Spark skips the shuffle if it is redundant."""
        return df.repartition(len(self.bucket_versions()), named(self.column))

    def is_even(self) -> bool:
        """Return whether bucket sizes are known and not skewed, as a bucketed scan requires."""
        if not (sizes := self._sizes()):
            return False
        return max(sizes) <= max(
            _LARGE_BUCKET_BYTES, _SKEW_FACTOR * sum(sizes) / len(sizes)
        )

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the given buckets, one partition each unless skewed. Defaults to a full scan."""
        spark = self.log.spark
        notes = self.log.require_latest().notes
        schema = StructType.fromJson(notes["schema"])
        paths = self._paths(notes["buckets"], buckets)
        if buckets is None or not paths or not self.is_even():
            return spark.read.schema(schema).parquet(*paths)
        root = f"{self._rows}/"
        pattern = root + "{" + ",".join(path.removeprefix(root) for path in paths) + "}"
        location = pattern.replace("\\", "\\\\").replace("'", "\\'")
        with _catalog_entry(spark) as table:
            spark.sql(
                f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet "
                f"CLUSTERED BY (`{self.column.replace('`', '``')}`) "
                f"INTO {len(notes['buckets'])} BUCKETS LOCATION '{location}'"
            )
            return spark.table(table)

    def write(
        self,
        df: DataFrame,
        num_buckets: int,
        buckets: Collection[int] | None = None,
        beside: Mapping[str, DataFrame] | None = None,
        in_place: bool = False,
        **notes: Any,
    ) -> None:
        """Overwrite the given buckets, or all buckets by default, with ``df`` in one commit.

        The commit includes the extra tables in ``beside`` and the metadata in ``notes``. Set
        ``in_place`` if ``df`` is already partitioned by :meth:`in_buckets`. Otherwise it is
        rebalanced, which lets Spark split a skewed bucket across several tasks.
        """
        write_id = uuid.uuid4().hex[:12]
        spark = df.sparkSession
        folder = self._rows / write_id
        bucketed_df = df.withColumn(_BUCKET_COLUMN, self.bucket(num_buckets))
        if not in_place:
            bucketed_df = bucketed_df.hint("rebalance", _BUCKET_COLUMN)
        with temporary_settings(spark, _WRITE_SETTINGS), _catalog_entry(spark) as table:
            writer = bucketed_df.write.partitionBy(_BUCKET_COLUMN).bucketBy(
                num_buckets, self.column
            )
            writer.saveAsTable(table, "parquet", path=str(folder), compression="zstd")

        written = set(folder.names())
        versions = [None] * num_buckets if buckets is None else self.bucket_versions()
        sizes = (
            [0] * num_buckets if buckets is None else self._sizes() or [0] * num_buckets
        )
        for bucket in range(num_buckets) if buckets is None else buckets:
            partition = f"{_BUCKET_COLUMN}={bucket}"
            versions[bucket] = write_id if partition in written else None
            sizes[bucket] = (folder / partition).size() if partition in written else 0
        layout = {"buckets": versions, "sizes": sizes, "schema": df.schema.jsonValue()}
        self.log.commit(beside or {}, **layout, **notes)

    def superseded_paths(self) -> list[str]:
        """List data folders the latest commit does not reference, for a retention job to expire."""
        write_dirs = [self._rows / name for name in self._rows.names()]
        all_paths = {
            f"{folder}/{name}"
            for folder in write_dirs
            for name in folder.names()
            if "=" in name
        }
        return sorted(all_paths - set(self._paths(self.bucket_versions(), None)))

    def _sizes(self) -> list[int]:
        latest = self.log.latest()
        return latest.notes.get("sizes", []) if latest else []

    def _paths(
        self, versions: list[str | None], buckets: Collection[int] | None
    ) -> list[str]:
        folder = str(self._rows)
        bucket_ids = range(len(versions)) if buckets is None else buckets
        return [
            f"{folder}/{versions[n]}/{_BUCKET_COLUMN}={n}"
            for n in sorted(bucket_ids)
            if versions[n]
        ]


@contextmanager
def _catalog_entry(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, since bucketing needs the catalog. Files survive the drop."""
    table = f"buckets_{uuid.uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
