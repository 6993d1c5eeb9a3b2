"""Read the input tables, stored as ``<name>.parquet`` in one folder."""

from collections.abc import Iterator, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from podiumprep.functions.columns import named
from podiumprep.functions.missing import nan_to_null
from podiumprep.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, cast it to its declared schema and convert NaN to null.

    Extra columns follow the declared ones. A missing declared column raises an error.
    """
    path = table_path(data_dir, name)
    schema = TABLE_SCHEMAS[name]
    df = spark.read.parquet(path)
    if df.schema.simpleString() == schema.simpleString():
        return nan_to_null(df)
    actual_columns = {column.lower() for column in df.columns}
    if missing := [column for column in schema.names if column not in actual_columns]:
        raise ValueError(f"{path} lacks the columns {missing}")
    typed_columns = [
        col(field.name).cast(field.dataType).alias(field.name) for field in schema
    ]
    extra_columns = [
        named(column) for column in df.columns if column.lower() not in schema.names
    ]
    return nan_to_null(df.select(*typed_columns, *extra_columns))


def read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw athlete entries."""
    return read_table(spark, data_dir, "athlete_events")


def with_row_id(df: DataFrame, name: str) -> DataFrame:
    """Add a stable ID to rows read from Parquet, built from file name, file size and row index."""
    id_columns = ("_metadata.file_name", "_metadata.file_size", "_metadata.row_index")
    return df.withColumn(name, struct(*id_columns))


class TableFolder(Mapping[str, DataFrame]):
    """A lazy mapping of table names to DataFrames. A table need not exist until it is accessed."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._read = cache(partial(read_table, spark, data_dir))

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name)

    def __iter__(self) -> Iterator[str]:
        return iter(TABLE_SCHEMAS)

    def __len__(self) -> int:
        return len(TABLE_SCHEMAS)
