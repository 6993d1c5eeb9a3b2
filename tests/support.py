"""Helpers for building test tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from podiumprep.schemas import TABLE_SCHEMAS
from podiumprep.sources.storage import Location

parametrize_datasets = pytest.mark.parametrize("data", ["small", "awkward", "empty"])

DEFAULT_ENTRY = {
    "athlete_id": 1,
    "athlete_name": "Ana Vel",
    "sex": "F",
    "age": 24.0,
    "height": 170.0,
    "weight": 60.0,
    "team": "Aland",
    "noc": "AAA",
    "games": "2016 Summer",
    "games_year": 2016,
    "season": "Summer",
    "city": "Port",
    "sport": "Running",
    "event_name": "Sprint",
    "medal": None,
}


def make_entry(**overrides):
    """Return the default entry with the given fields overridden."""
    return {**DEFAULT_ENTRY, **overrides}


def update(update_id, minute=0, delay=timedelta(), withdrawn=False, **overrides):
    """Build an update feed message recorded ``minute`` minutes after 2017-01-01 00:00 UTC."""
    recorded_at = datetime(2017, 1, 1, tzinfo=UTC) + timedelta(minutes=minute)
    timestamps = {"recorded_at": recorded_at, "received_at": recorded_at + delay}
    return make_entry(
        update_id=update_id, withdrawn=withdrawn, **timestamps, **overrides
    )


def make_medal_tally(year, name, code, gold=1, silver=1, bronze=1, city="Port"):
    return (year, "Hostland", city, name, code, gold, silver, bronze)


def make_arrow_table(rows, schema):
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(spark, rows, schema):
    """Create a DataFrame from tuples or dicts; ``schema`` is a StructType or a DDL string."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_zeros_df(spark, num_rows, column_name):
    """Create a column of zeros across many partitions, computed to prevent constant folding."""
    return spark.range(num_rows, numPartitions=32).selectExpr(
        f"id DIV {num_rows} AS {column_name}"
    )


def tables(spark, **rows):
    """Return all input tables as DataFrames, empty unless rows are given."""
    return {
        name: frame(spark, rows.get(name, []), schema)
        for name, schema in TABLE_SCHEMAS.items()
    }


def write_tables(data_dir, **rows):
    """Write all input tables as Parquet, empty unless rows are given, and return the directory."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows.get(name, []), schema), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def read_table_rows(data_dir):
    """Return the rows of every input table as dicts, keyed by table name."""
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in TABLE_SCHEMAS
    }


@contextmanager
def failing_commits(under="", times=math.inf):
    """Fail up to ``times`` commits whose path contains ``under``, after their data is written."""
    create_text = Location.create_text

    def create_or_fail(location, text):
        nonlocal times
        if under in str(location) and times > 0:
            times -= 1
            raise OSError("the job was stopped")
        create_text(location, text)

    with patch.object(Location, "create_text", create_or_fail):
        yield


@contextmanager
def buckets_read(table):
    """Record which buckets are read from a bucketed table."""
    bucket_ids, original_read = set(), table.read

    def spy_read(buckets=None):
        bucket_ids.update(
            range(len(table.bucket_versions())) if buckets is None else buckets
        )
        return original_read(buckets)

    with patch.object(table, "read", spy_read):
        yield bucket_ids


@contextmanager
def computed_tables(spark):
    """Record which DataFrames are ``written`` and which are ``checkpointed``."""
    df_class = type(spark.range(0))
    recorded = SimpleNamespace(written=[], checkpointed=[])

    def spy_on(method, dfs):
        def wrapper(df):
            dfs.append(df.select("*"))
            return method(df)

        return wrapper

    with (
        patch.object(
            df_class, "checkpoint", spy_on(df_class.checkpoint, recorded.checkpointed)
        ),
        patch.object(
            df_class, "write", property(spy_on(df_class.write.fget, recorded.written))
        ),
    ):
        yield recorded


def sort_rows(rows):
    """Return rows as sorted tuples.

    Floats are compared after other values and at reduced precision, so that floating-point
    error does not affect the order.
    """

    def sort_key(row):
        exact = [repr(value) for value in row if not isinstance(value, float)]
        rounded = [f"{value + 0.0:.7g}" for value in row if isinstance(value, float)]
        return exact, rounded, [value is None for value in row]

    return sorted(map(tuple, rows), key=sort_key)


def rows_of(table):
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(actual, expected):
    """Assert that the DataFrame has exactly the expected rows, in any order, within float tolerance."""
    actual_rows = rows_of(actual)
    expected_rows = (
        sort_rows(expected) if isinstance(expected, list) else rows_of(expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:5]}"
    for got, want in zip(actual_rows, expected_rows):
        assert got == want or all(
            map(_is_close, zip(got, want, strict=True))
        ), f"{got} is not {want}"


def assert_matches_sql(result, sql, data_dir):
    """Assert that column names, types and rows match DuckDB's result on the same tables."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        expected = connection.sql(sql).to_arrow_table()
    actual = result.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_rows(actual, expected)


def physical_plan(result):
    """Return the initial physical plan as a string."""
    return result._jdf.queryExecution().executedPlan().toString()


def _get_column_types(table):
    return [(field.name, str(field.type)) for field in table.schema]


def _is_close(pair):
    got, want = pair
    if isinstance(got, float) and isinstance(want, (int, float)):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-11)
    return got == want
