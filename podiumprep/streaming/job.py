"""Base classes for streaming jobs, covering output location, checkpointing and query startup."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from podiumprep.functions.missing import nan_to_null
from podiumprep.schemas import UPDATE_SCHEMA
from podiumprep.session import temporary_settings
from podiumprep.sources.commits import CommitLog
from podiumprep.sources.storage import Location

# Duplicates can arrive arbitrarily late, so state never expires and must be kept on disk rather
# than on the heap. These are defaults; the session's own settings take precedence.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Read the Parquet files under ``path``, including subdirectories, as a stream."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path, recursiveFileLookup=True)


class StreamJob(ABC):
    """A streaming job that stores its output and checkpoint in ``folder``.

    When restarted on the same folder, it resumes from the checkpoint with exactly-once semantics.
    """

    input_schema = UPDATE_SCHEMA

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output so far, or an empty DataFrame before the first batch."""

    def start(
        self,
        stream: DataFrame,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query, triggering a micro-batch every ``interval`` (e.g. ``1 minute``).

        Without an interval, the query processes all available data and stops.

        ``partitions`` overrides the session's shuffle partition count. Each partition has a state
        store that every batch must access, and the count cannot change after the first start.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(nan_to_null(stream)).trigger(**trigger)
        settings = {
            name: self.spark.conf.get(name, value)
            for name, value in _ROCKSDB_STATE_SETTINGS.items()
        }
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        with temporary_settings(self.spark, settings):
            return writer.start(checkpointLocation=f"{self.folder}/progress")

    def catch_up(self, stream: DataFrame, partitions: int | None = None) -> None:
        """Process all available data, then stop the query."""
        query = self.start(stream, partitions=partitions)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _no_input(self) -> DataFrame:
        return self.spark.createDataFrame([], self.input_schema).limit(0)


class AppendJob(StreamJob):
    """A job that appends rows to a Parquet table using Spark's exactly-once file sink."""

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Return the rows to append."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.transform(stream)
            .writeStream.format("parquet")
            .option("path", self._table)
        )

    def result(self) -> DataFrame:
        if (
            Location(self.spark, self._table).last_name("_spark_metadata/[0-9]*")
            is None
        ):
            return self.transform(self._no_input())
        return self.spark.read.parquet(self._table)

    @property
    def _table(self) -> str:
        return f"{self.folder}/rows"


class AggregationJob(StreamJob):
    """A job that publishes a snapshot of an aggregate after every batch."""

    @abstractmethod
    def summarize(self, stream: DataFrame) -> DataFrame:
        """Return the running aggregate."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.summarize(stream)
            .writeStream.outputMode("complete")
            .foreachBatch(self._publish)
        )

    def result(self) -> DataFrame:
        commit_log = CommitLog(self.spark, self.folder)
        return (
            commit_log.read("summary")
            if commit_log.latest()
            else self.summarize(self._no_input())
        )

    def _publish(self, summary_df: DataFrame, batch_id: int) -> None:
        """Commit the summary, even for a replayed batch: Spark only saves state if it is evaluated."""
        CommitLog(self.spark, self.folder).commit(
            {"summary": summary_df}, batch_id=batch_id
        )
