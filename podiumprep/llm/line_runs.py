"""Sorted runs of line hashes.

A run stores sorted line hashes, each with the keys of the last few documents that contain it. This
is enough to determine whether a line is common and which document keeps it, and it bounds the rows
per line. All runs share the same bucketing, so they can be joined and merged without a shuffle.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_set,
    dense_rank,
    desc,
    inline,
    struct,
)

from podiumprep.llm.documents import DOC_KEY, temp_column_name

LINE_OCCURRENCE_COLUMNS = ("line", *DOC_KEY)

_SCHEMA = "line binary, holders array<struct<doc_rank:bigint,text_hash:bigint>>"


@dataclass(frozen=True)
class LineRuns:
    """Reads and writes the runs in a folder as bucketed, sorted Parquet."""

    spark: SparkSession
    folder: str
    buckets: int
    holders_per_line: int

    def run_of(self, occurrences: DataFrame) -> DataFrame:
        """Build a run with one row per ``line`` and its last ``DOC_KEY`` values as ``holders``.

        Spark also applies the per-line limit before the shuffle, so frequent lines cause no skew.
        """
        rank = dense_rank().over(
            Window.partitionBy("line").orderBy(*map(desc, DOC_KEY))
        )
        return (
            occurrences.withColumn("place", rank)
            .filter(col("place") <= self.holders_per_line)
            .repartition(self.buckets, "line")
            .groupBy("line")
            .agg(collect_set(struct(*DOC_KEY)).alias("holders"))
        )

    def merged(self, run_names: Iterable[str]) -> DataFrame:
        """Merge several stored runs into a single run that can replace them."""
        occurrence_dfs = (
            self.read(run_name).select("line", inline("holders"))
            for run_name in run_names
        )
        return self.run_of(reduce(DataFrame.union, occurrence_dfs))

    def with_earlier_holders(
        self, run_name: str, earlier_run_names: Iterable[str]
    ) -> DataFrame:
        """Merge-join a stored run with earlier runs, adding their document keys as ``earlier``."""
        run = self.read(run_name).withColumn("earlier", F.slice("holders", 1, 0))
        for earlier_run in map(self.read, earlier_run_names):
            run = run.join(
                earlier_run.toDF("line", "found").hint("merge"), "line", "left"
            )
            earlier_doc_keys = coalesce(array_union("earlier", "found"), "earlier")
            run = run.select("line", "holders", earlier_doc_keys.alias("earlier"))
        return run

    def write(self, run: DataFrame) -> str:
        """Write a run and return its generated name."""
        run_name = uuid.uuid4().hex
        writer = run.write.bucketBy(self.buckets, "line").sortBy("line")
        with self._catalog_entry() as table_name:
            writer.saveAsTable(table_name, "parquet", path=f"{self.folder}/{run_name}")
        return run_name

    def read(self, run_name: str) -> DataFrame:
        with self._catalog_entry() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({_SCHEMA}) USING parquet "
                f"CLUSTERED BY (line) SORTED BY (line) INTO {self.buckets} BUCKETS "
                "LOCATION {path}",
                path=f"{self.folder}/{run_name}",
            )
            return self.spark.table(table_name)

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit, leaving its files in place.

        A table is required because Spark only tracks bucketing metadata in its catalog.
        """
        table_name = f"line_run{temp_column_name()}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
