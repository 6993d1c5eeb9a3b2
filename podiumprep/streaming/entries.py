"""Streaming jobs that build entry tables from the update feed.

No job sets a watermark, so late messages are never dropped and late duplicates are always detected.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from podiumprep.operators.impute import MeanFills
from podiumprep.plans.cleaning import (
    encode_categories,
    impute_measures,
    standardize_team_labels,
    load_fill_values,
)
from podiumprep.plans.integration import enrich_entries
from podiumprep.plans.preparation import Preparation
from podiumprep.plans.updates import EntryStore
from podiumprep.schemas import ENTRY_COLUMNS, MEASURES
from podiumprep.session import run_concurrently
from podiumprep.sources.commits import CommitLog
from podiumprep.streaming.job import AppendJob, StreamJob


class DistinctEntries(AppendJob):
    """Deduplicates entries by content across all messages and appends the first occurrence."""

    def transform(self, stream: DataFrame) -> DataFrame:
        # State store keys are compared as bytes, so add zero to normalize -0.0 to 0.0.
        entries_df = stream.withColumns({name: col(name) + 0.0 for name in MEASURES})
        return (
            entries_df.filter(~col("withdrawn")).select(*ENTRY_COLUMNS).dropDuplicates()
        )


class EnrichedUpdates(AppendJob):
    """Appends each update that is not a withdrawal, cleaned and enriched like the batch entries.

    Imputation values are computed from ``history`` on the first run and persisted. Restarts reuse
    them, so a row's values do not depend on when it arrived.
    """

    def __init__(self, spark: SparkSession, folder: str, history: Preparation):
        super().__init__(spark, folder)
        self.history = history

    def transform(self, stream: DataFrame) -> DataFrame:
        fill_values, (labels, medal_table) = run_concurrently(
            self.spark,
            self.stored_fills,
            lambda: self.history.stages("labels", "medal_table"),
        )
        updates_df = stream.filter(~col("withdrawn")).select(
            "update_id", *ENTRY_COLUMNS
        )
        imputed_df = impute_measures(
            updates_df.dropDuplicates(["update_id"]), fill_values
        )
        return enrich_entries(
            standardize_team_labels(encode_categories(imputed_df), labels),
            labels,
            medal_table,
        )

    def stored_fills(self) -> MeanFills:
        log = CommitLog(self.spark, self.folder)
        if log.latest() is None:
            log.commit({"fills": self.history.fills.table.frame})
        return load_fill_values(log.read("fills"))


class CurrentEntries(StreamJob):
    """Upserts each micro-batch into a table of the latest entry versions, including withdrawals."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.store = EntryStore(spark, folder)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(
            lambda batch_df, _: self.store.merge(batch_df)
        )

    def result(self) -> DataFrame:
        table = self.store.table
        df = table.read() if table.log.latest() else self._no_input()
        return df.select("update_id", "withdrawn", *ENTRY_COLUMNS)
