import random
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error

from podiumprep.schemas import ENTRY_SCHEMA, ENTRY_COLUMNS
from podiumprep.session import temporary_settings
from podiumprep.sources.commits import CommitLog
from podiumprep.sources.keyed_table import ROWS_PER_BUCKET_SETTING, KeyedTable
from podiumprep.sources.tables import read_entries
from tests.support import assert_rows, buckets_read, make_entry, frame, physical_plan

SCHEMA = "key int, version int, value string"


def test_partially_failed_commit_is_not_visible(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        log.read("a")
    log.commit({"a": spark.range(1), "b": spark.range(2)}, batch_id=0)

    failing_df = spark.range(1).select(
        raise_error("disk full").cast("long").alias("id")
    )
    with pytest.raises(Exception, match="disk full"):
        log.commit({"a": spark.range(5), "b": failing_df}, batch_id=1)
    assert (log.read("a").count(), log.has_batch(0), log.has_batch(1)) == (
        1,
        True,
        False,
    )

    log.commit({"a": spark.range(3), "b": spark.range(0)}, batch_id=1)
    assert (log.read("a").count(), log.read("b").count()) == (3, 0)
    assert log.read("a", log.get(1)).count() == 1


def test_unversioned_rows_are_preserved_until_their_key_is_upserted(
    spark, tmp_path, at_any_size
):
    table = KeyedTable(spark, str(tmp_path), ["key"], ["version"])
    unchanged_rows = [(2, None, "copy"), (2, None, "copy"), (None, None, "no key")]
    table.replace(frame(spark, [(1, None, "old")] * 9 + unchanged_rows, SCHEMA))
    table.upsert(
        frame(spark, [(1, 2, "new"), (1, 1, "stale"), (3, 1, "added")], SCHEMA)
    )
    assert_rows(table.read(), [(1, 2, "new"), (3, 1, "added"), *unchanged_rows])


def test_out_of_order_upserts_keep_latest_versions_as_bucket_count_grows(
    spark, tmp_path
):
    rng = random.Random(2)
    table = KeyedTable(spark, str(tmp_path), ["key"], ["version"])
    latest_by_key = {}
    with temporary_settings(spark, {ROWS_PER_BUCKET_SETTING: "2"}):
        for version in rng.sample(range(1, 9), 8):
            changes = [
                (key, version, rng.randbytes(4).hex())
                for key in rng.sample(range(50), 6)
            ]
            table.upsert(frame(spark, changes * 2, SCHEMA))
            latest_by_key |= {
                row[0]: max(row, latest_by_key.get(row[0], row)) for row in changes
            }
            assert_rows(table.read(), list(latest_by_key.values()))
    assert len(table.bucket_versions()) > 8
    num_active_buckets = len(list(filter(None, table.bucket_versions())))
    assert (
        len(table.superseded_paths())
        == len(list(Path(tmp_path).glob("rows/*/*=*"))) - num_active_buckets
    )


def test_upsert_rewrites_only_affected_bucket_and_read_has_no_shuffle(
    spark, tmp_path, nothing_is_small
):
    table = KeyedTable(spark, str(tmp_path), ["key"], ["version"])
    table.replace(frame(spark, [(key, 0, str(key)) for key in range(5000)], SCHEMA))
    versions_before = table.bucket_versions()
    with buckets_read(table) as scanned_buckets:
        table.upsert(frame(spark, [(7, 1, "changed")], SCHEMA))
    assert (
        len(scanned_buckets)
        == sum(old != new for old, new in zip(versions_before, table.bucket_versions()))
        == 1
    )
    assert_rows(table.read().groupBy("version").count(), [(0, 4999), (1, 1)])
    assert "Exchange" not in physical_plan(table.read())


def test_input_tables_require_schema_columns_and_keep_extra_columns(spark, tmp_path):
    entries_df = frame(spark, [make_entry()], ENTRY_SCHEMA)
    entries_df.drop("weight").write.parquet(f"{tmp_path}/narrow/athlete_events.parquet")
    with pytest.raises(ValueError, match="weight"):
        read_entries(spark, f"{tmp_path}/narrow")
    wide_df = entries_df.select(lit("007").alias("bib.no"), "*").withColumn(
        "age", lit(24)
    )
    wide_df.write.parquet(f"{tmp_path}/wide/athlete_events.parquet")
    result_df = read_entries(spark, f"{tmp_path}/wide")
    assert (
        result_df.columns == [*ENTRY_COLUMNS, "bib.no"]
        and result_df.dtypes[:-1] == entries_df.dtypes
    )
