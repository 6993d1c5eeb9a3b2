"""Streaming medal leaderboard by team that accounts for corrections and withdrawals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from podiumprep.functions.columns import explode_records
from podiumprep.operators.sizing import Sized, materialize
from podiumprep.plans.cleaning import standardize_team_labels, won_medal
from podiumprep.plans.questions import DEFAULT_TOP_N, rank_by
from podiumprep.schemas import ENTRY_KEY, UPDATE_VERSION_COLUMNS
from podiumprep.sources.commits import CommitLog
from podiumprep.sources.keyed_table import KeyedTable
from podiumprep.streaming.job import StreamJob


class MedalLeaders(StreamJob):
    """Publishes the top teams after each batch, using the latest version of every entry.

    Medal totals per country code are updated incrementally from each batch's deltas, so stored
    entries are never re-aggregated. A batch reads only the buckets that contain its athletes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        labels: Sized,
        top_n: int = DEFAULT_TOP_N,
    ):
        super().__init__(spark, folder)
        self.labels = labels
        self.places = top_n
        self.versions = KeyedTable(
            spark, f"{folder}/versions", ENTRY_KEY, UPDATE_VERSION_COLUMNS
        )
        self.standings = CommitLog(spark, f"{folder}/standings")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.apply_batch)

    def result(self) -> DataFrame:
        if self.standings.latest() is None:
            return self._ranking(self._no_input().withColumn("medals", lit(0)))
        return self.standings.read("ranking")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the medal totals and upsert the batch's entry versions.

        Totals are committed before the upsert, so each batch's deltas are applied exactly once.
        """
        medals = when(won_medal() & ~col("withdrawn"), 1).otherwise(0).alias("medals")
        updates_df = batch_df.select(*ENTRY_KEY, *UPDATE_VERSION_COLUMNS, "noc", medals)
        if not self.standings.has_batch(batch_id):
            totals_df = materialize(self._totals_after(updates_df)).frame
            tables = {"totals": totals_df, "ranking": self._ranking(totals_df)}
            self.standings.commit(tables, batch_id=batch_id)
        self.versions.upsert(updates_df)

    def _ranking(self, totals_df: DataFrame) -> DataFrame:
        teams_df = standardize_team_labels(
            totals_df.filter(col("medals") > 0), self.labels
        )
        return rank_by(teams_df, "team", F.sum("medals"), "medal_count", self.places)

    def _totals_after(self, updates_df: DataFrame) -> DataFrame:
        candidates_df = updates_df.withColumn("stored", lit(False))
        if (stored_df := self.versions.lookup(updates_df)) is not None:
            candidates_df = candidates_df.unionByName(
                stored_df.withColumn("stored", lit(True))
            )
        version = struct(*UPDATE_VERSION_COLUMNS, "noc", "medals")
        entries_df = candidates_df.groupBy(*ENTRY_KEY).agg(
            F.max(when(col("stored"), version)).alias("before"),
            F.max(version).alias("after"),
        )
        deltas_df = entries_df.select(
            explode_records(
                {
                    "noc": col(f"{version_col}.noc"),
                    "medals": sign * col(f"{version_col}.medals"),
                }
                for version_col, sign in (("before", -1), ("after", 1))
            )
        ).filter(col("medals") != 0)
        if self.standings.latest():
            deltas_df = deltas_df.unionByName(self.standings.read("totals"))
        return deltas_df.groupBy("noc").agg(F.sum("medals").alias("medals"))
