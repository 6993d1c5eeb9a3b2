"""Incremental updates to stored entries from a change data capture (CDC) feed."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from podiumprep.functions.missing import nan_to_null
from podiumprep.schemas import ENTRY_KEY, UPDATE_VERSION_COLUMNS, UPDATE_SCHEMA
from podiumprep.sources.keyed_table import KeyedTable

_CDC_COLUMNS = (*UPDATE_VERSION_COLUMNS, "withdrawn")


class EntryStore:
    """A table of entries maintained from a CDC feed of inserts, updates and deletes.

    Each row stores its update version, and withdrawn entries are kept as tombstones. Updates can
    therefore arrive out of order, even across separate merges.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.table = KeyedTable(spark, folder, ENTRY_KEY, UPDATE_VERSION_COLUMNS)

    def load(self, entries: DataFrame) -> None:
        """Overwrite the table with raw entries, which any update supersedes. Keep extra columns."""
        null_versions = {
            name: lit(None).cast(UPDATE_SCHEMA[name].dataType)
            for name in UPDATE_VERSION_COLUMNS
        }
        snapshot = nan_to_null(entries).withColumns(
            {**null_versions, "withdrawn": lit(False)}
        )
        self.table.replace(snapshot)

    def merge(self, updates: DataFrame) -> None:
        """Upsert new and corrected entries and soft-delete withdrawn ones. This is idempotent."""
        self.table.upsert(nan_to_null(updates).drop("received_at"))

    def entries(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Return the current entries without tombstones, optionally limited to ``buckets``."""
        return self.table.read(buckets).filter(~col("withdrawn")).drop(*_CDC_COLUMNS)
