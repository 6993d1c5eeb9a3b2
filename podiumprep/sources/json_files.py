"""Read and write JSON Lines datasets, preserving types and nulls on a round trip."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from podiumprep.functions.missing import nan_to_null
from podiumprep.operators.quality import null_counts
from podiumprep.session import run_concurrently
from podiumprep.sources.text_files import create_text_writer


def write_json(frame: DataFrame, path: str) -> None:
    """Write gzipped JSON Lines files to a new folder, omitting null and NaN fields."""
    create_text_writer(nan_to_null(frame), compress=True).json(path)


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON with an explicit schema. A malformed record raises an error."""
    return nan_to_null(spark.read.schema(schema).json(path, mode="FAILFAST"))


def write_json_checked(frame: DataFrame, path: str) -> DataFrame:
    """Write JSON, verify its row and null counts against the source, and return the stored data."""
    spark = frame.sparkSession
    write_json(frame, path)
    stored_df = read_json(spark, path, frame.schema)
    expected, actual = run_concurrently(
        spark, null_counts(frame).collect, null_counts(stored_df).collect
    )
    if mismatched_columns := sorted(
        row.column_name for row in set(expected) - set(actual)
    ):
        raise RuntimeError(
            f"The counts of {mismatched_columns} changed on the way to {path}"
        )
    return stored_df
