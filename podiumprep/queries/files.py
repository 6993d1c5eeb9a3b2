"""Queries for ingesting delivered CSV files and exporting entries."""

from pyspark.sql import DataFrame, SparkSession

from podiumprep.operators.quality import infer_types
from podiumprep.schemas import ENTRY_SCHEMA, ENTRY_COLUMNS
from podiumprep.session import new_scratch_path
from podiumprep.sources import csv_files, json_files
from podiumprep.sources.commits import CommitLog
from podiumprep.sources.deliveries import (
    select_malformed_lines,
    parse_lines,
    split_lines,
    select_valid_records,
)
from podiumprep.sources.tables import read_entries, read_table

# Null tokens written by spreadsheets, databases and DataFrame libraries. "None" is a valid value here.
COMMON_NULL_TOKENS = ("NA", "N/A", "n/a", "#N/A", "<NA>", "NaN", "nan", "NULL", "null")


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of the delivered files into typed entries with their ``file_id``."""
    return select_valid_records(
        parse_lines(read_table(spark, data_dir, "entry_files"), ENTRY_SCHEMA)
    )


def scan_csv_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered entries, reading all ``COMMON_NULL_TOKENS`` as null."""
    files = read_table(spark, data_dir, "entry_files")
    return select_valid_records(parse_lines(files, ENTRY_SCHEMA, COMMON_NULL_TOKENS))


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write malformed lines and their rejection reasons to a quarantine table and return it."""
    lines = parse_lines(read_table(spark, data_dir, "entry_files"), ENTRY_SCHEMA)
    commit_log = CommitLog(spark, new_scratch_path(spark, "deliveries"))
    commit_log.commit({"quarantine": select_malformed_lines(lines)})
    return commit_log.read("quarantine")


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each delivered column and count its non-numeric values."""
    lines = split_lines(read_table(spark, data_dir, "entry_files"), ENTRY_COLUMNS)
    return infer_types(select_valid_records(lines).drop("file_id"))


def json_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the entries as JSON and read them back, verifying that nulls are preserved."""
    return json_files.write_json_checked(
        read_entries(spark, data_dir), new_scratch_path(spark, "json")
    )


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the entries as CSV with a header row and read them back."""
    path = new_scratch_path(spark, "csv")
    csv_files.write_csv(read_entries(spark, data_dir), path)
    return csv_files.read_exported_csv(spark, path, ENTRY_SCHEMA)
