"""Atomic writes backed by a commit log.

Data is always written to a new folder and becomes visible when a small numbered commit file is
written last. A job that fails partway exposes nothing to readers and is safe to rerun. Nothing is
overwritten or deleted. A log supports only one writer at a time.

    <folder>/<table>/<number>-<random>/part-...
    <folder>/_commits/<number>.json
"""

import json
import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from podiumprep.session import run_concurrently
from podiumprep.sources.storage import Location
from podiumprep.sources.text_files import create_text_writer

_COMMITS_DIR = "_commits"


@dataclass(frozen=True)
class Commit:
    """A log entry for tables written together, with the writer's metadata in ``notes``."""

    number: int
    name: str
    file_format: str
    schemas: dict[str, Any]
    notes: dict[str, Any]


class CommitLog:
    """An append-only log of the commits in one folder, numbered from 1."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, folder)

    def commit(
        self,
        tables: Mapping[str, DataFrame],
        file_format: str = "parquet",
        **notes: Any,
    ) -> Commit:
        """Write the tables, then commit them atomically."""
        latest = self.latest()
        number = latest.number + 1 if latest else 1
        schemas = {table: df.schema.jsonValue() for table, df in tables.items()}
        name = f"{number:010d}-{uuid.uuid4().hex[:12]}"
        commit = Commit(number, name, file_format, schemas, notes)
        writes = [
            partial(
                _create_writer(df, file_format).save,
                self.path(table, commit),
                file_format,
            )
            for table, df in tables.items()
        ]
        run_concurrently(self.spark, *writes)
        self._record(number).create_text(json.dumps(asdict(commit)))
        return commit

    def get(self, number: int) -> Commit:
        return Commit(**json.loads(self._record(number).read_bytes()))

    def latest(self) -> Commit | None:
        """Return the latest commit, or ``None`` if the log is empty."""
        name = (self.folder / _COMMITS_DIR).last_name("*.json")
        return self.get(int(name.removesuffix(".json"))) if name else None

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is committed. Each commit must record its ``batch_id``."""
        latest = self.latest()
        last_batch_id = latest.notes.get("batch_id") if latest else None
        return last_batch_id is not None and last_batch_id >= batch_id

    def path(self, table: str, commit: Commit) -> str:
        return f"{self.folder}/{table}/{commit.name}"

    def read(self, table: str, commit: Commit | None = None) -> DataFrame:
        """Read the rows that a commit wrote to a table. Defaults to the latest commit."""
        commit = commit or self.require_latest()
        schema = StructType.fromJson(commit.schemas[table])
        path = self.path(table, commit)
        return self.spark.read.load(path, commit.file_format, schema, mode="FAILFAST")

    def require_latest(self) -> Commit:
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(f"Nothing has been committed to {self.folder}")
        return latest

    def _record(self, number: int) -> Location:
        return self.folder / f"{_COMMITS_DIR}/{number:010d}.json"


def _create_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    if file_format in ("parquet", "orc"):
        return df.write.option("compression", "zstd")
    return create_text_writer(df, compress=file_format == "json")
