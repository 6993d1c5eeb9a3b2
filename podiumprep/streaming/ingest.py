"""Streaming ingestion of delivered CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from podiumprep.schemas import DELIVERY_SCHEMA, ENTRY_SCHEMA, ENTRY_COLUMNS
from podiumprep.sources.deliveries import parse_lines
from podiumprep.streaming.job import AppendJob

_COLUMNS_BY_TABLE = {
    "entries": ENTRY_COLUMNS,
    "quarantine": ("raw_line", "reason"),
    "receipts": ("file_name",),
}


class FileIngest(AppendJob):
    """Appends valid lines to ``entries``, invalid ones to ``quarantine`` and files to ``receipts``.

    The three tables share one file sink, so they are committed together and each line is
    parsed only once.
    """

    input_schema = DELIVERY_SCHEMA

    def transform(self, stream: DataFrame) -> DataFrame:
        is_valid = col("reason").isNull()
        lines_df = parse_lines(stream, ENTRY_SCHEMA).select(
            when(is_valid, "entries").otherwise("quarantine").alias("table"),
            "file_id",
            *ENTRY_COLUMNS,
            when(~is_valid, col("raw_line")).alias("raw_line"),
            "reason",
        )
        receipts_df = stream.select(
            lit("receipts").alias("table"), "file_id", "file_name"
        )
        return lines_df.unionByName(receipts_df, allowMissingColumns=True)

    def tables(self) -> dict[str, DataFrame]:
        """Return the three output tables, keyed by name."""
        sink_df = super().result()
        return {
            name: sink_df.filter(col("table") == name).select("file_id", *columns)
            for name, columns in _COLUMNS_BY_TABLE.items()
        }

    def result(self) -> DataFrame:
        """Return ``valid_count`` and ``rejected_count`` for each ingested file."""
        grouped_by_file = super().result().groupBy("file_id")
        return grouped_by_file.agg(
            count_if(col("table") == "entries").alias("valid_count"),
            count_if(col("table") == "quarantine").alias("rejected_count"),
        )
