import pytest
from pyspark.sql.functions import pmod, xxhash64

from podiumprep.operators.sizing import MAX_SMALL_BYTES_SETTING
from podiumprep.plans.preparation import Preparation
from podiumprep.plans.publishing import PublishedFeatures
from podiumprep.plans.updates import EntryStore
from podiumprep.schemas import ENTRY_SCHEMA, UPDATE_SCHEMA
from podiumprep.session import temporary_settings
from tests.support import (
    assert_rows,
    buckets_read,
    make_entry,
    failing_commits,
    frame,
    physical_plan,
    tables,
    make_medal_tally,
    update,
)

INITIAL_ENTRIES = [
    make_entry(athlete_id=1, height=160.0),
    make_entry(athlete_id=2, height=None),
    make_entry(athlete_id=3, height=150.0, sport="Diving"),
    make_entry(athlete_id=4, height=None, sport="Diving"),
    make_entry(athlete_id=5, height=None, sport="Diving"),
]
# Updating athlete 1's height changes the imputed height of athlete 2; athlete 5 is withdrawn.
FEED = [update(1, athlete_id=1, height=180.0), update(2, athlete_id=5, withdrawn=True)]
REFRESHED_HEIGHTS = [(1, 180.0), (2, 180.0), (3, 150.0), (4, 150.0)]


def build_preparation_with_gold(spark, gold_count):
    return Preparation(
        tables(
            spark, summer_medals=[make_medal_tally(2016, "Aland", "AAA", gold_count)]
        )
    )


def read_heights(published):
    return published.read().select("athlete_id", "height")


@pytest.fixture
def store(spark, tmp_path):
    store = EntryStore(spark, str(tmp_path / "entries"))
    store.load(frame(spark, INITIAL_ENTRIES, ENTRY_SCHEMA))
    return store


@pytest.fixture
def published(spark, tmp_path, store):
    published = PublishedFeatures(
        str(tmp_path / "published"), store, build_preparation_with_gold(spark, 1)
    )
    published.publish()
    return published


def test_stale_update_does_not_overwrite_or_restore_entry(spark, store):
    store.merge(frame(spark, FEED, UPDATE_SCHEMA))
    stale_updates = [
        update(8, minute=-1, athlete_id=1, height=1.0),
        update(9, minute=-1, athlete_id=5),
    ]
    store.merge(frame(spark, stale_updates, UPDATE_SCHEMA))
    expected = [(1, 180.0), (2, None), (3, 150.0), (4, None)]
    assert_rows(store.entries().select("athlete_id", "height"), expected)


def buckets_of(store, *athlete_ids):
    return set(
        store.table.buckets_of(
            frame(store.spark, zip(athlete_ids), "athlete_id bigint")
        )
    )


def test_refresh_reads_only_buckets_with_updates_or_changed_imputed_values(
    spark, store, published
):
    for athlete_ids in ((1, 2, 5), (1, 5)):
        with buckets_read(store.table) as scanned_buckets:
            published.refresh(frame(spark, FEED, UPDATE_SCHEMA))
        assert scanned_buckets == buckets_of(store, *athlete_ids)
        assert_rows(read_heights(published), REFRESHED_HEIGHTS)


def test_update_reads_one_bucket_when_imputed_values_are_unchanged(
    spark, store, published
):
    with buckets_read(store.table) as scanned_buckets:
        published.refresh(
            frame(spark, [update(1, height=160.0, medal="Gold")], UPDATE_SCHEMA)
        )
    assert scanned_buckets == buckets_of(store, 1)
    assert_rows(published.read().groupBy("medal").count(), [("Gold", 1), ("None", 4)])


def test_next_refresh_publishes_updates_from_failed_refresh(spark, published):
    with failing_commits(under="published"), pytest.raises(OSError):
        published.refresh(frame(spark, FEED[:1], UPDATE_SCHEMA))
    assert_rows(
        read_heights(published),
        [(1, 160.0), (2, 160.0), (3, 150.0), (4, 150.0), (5, 150.0)],
    )
    published.refresh(frame(spark, FEED[1:], UPDATE_SCHEMA))
    assert_rows(read_heights(published), REFRESHED_HEIGHTS)


def test_lookup_changes_propagate_to_athletes_without_updates(spark, published):
    published.preparation = build_preparation_with_gold(spark, 7)
    published.refresh(frame(spark, FEED, UPDATE_SCHEMA))
    assert_rows(published.read().select("team_gold_per_year"), [(7,)] * 4)


def test_feed_too_large_to_broadcast_produces_same_rows(spark, published):
    with temporary_settings(spark, {MAX_SMALL_BYTES_SETTING: "16"}):
        published.refresh(frame(spark, FEED, UPDATE_SCHEMA))
    assert_rows(read_heights(published), REFRESHED_HEIGHTS)


@pytest.fixture
def bucket_writes(spark, monkeypatch):
    """Capture the physical plan of each bucket write."""
    dataframe_cls, plans = type(spark.range(0)), []
    original_write = dataframe_cls.write.fget

    def spy_write(df):
        if "_bucket" in df.columns:
            plans.append(
                physical_plan(df.select(*reversed(df.columns)).coalesce(10**6))
            )
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(spy_write))
    return plans


def test_publishing_does_not_shuffle_entries(spark, published, bucket_writes):
    published.refresh(frame(spark, FEED, UPDATE_SCHEMA))
    assert "Exchange hashpartitioning" not in bucket_writes[-1]
    assert_rows(read_heights(published), REFRESHED_HEIGHTS)
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_skewed_buckets_are_rebalanced(spark, published, bucket_writes, monkeypatch):
    for threshold_name in ("_LARGE_BUCKET_BYTES", "_SKEW_FACTOR"):
        monkeypatch.setattr(f"podiumprep.sources.bucketed_table.{threshold_name}", 0)
    published.refresh(frame(spark, FEED, UPDATE_SCHEMA))
    assert ["REBALANCE" in plan for plan in bucket_writes] == [True, True]
    assert_rows(read_heights(published), REFRESHED_HEIGHTS)


def test_merge_rewrites_store_bucketed_with_legacy_hash(spark, store, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(store.table, "bucket", lambda n: pmod(xxhash64("athlete_id"), n))
        store.load(frame(spark, INITIAL_ENTRIES, ENTRY_SCHEMA))
    metadata = store.table.log.latest().notes
    del metadata["sizes"]
    store.table.log.commit({}, **metadata)
    for change in FEED:
        store.merge(frame(spark, [change], UPDATE_SCHEMA))
    expected = [(1, 180.0), (2, None), (3, 150.0), (4, None)]
    assert_rows(store.entries().select("athlete_id", "height"), expected)


@pytest.mark.parametrize("small_bytes", ["0", "1000000"])
def test_merge_does_not_shuffle_unchanged_entries(
    spark, store, bucket_writes, small_bytes
):
    with temporary_settings(spark, {MAX_SMALL_BYTES_SETTING: small_bytes}):
        store.merge(frame(spark, FEED, UPDATE_SCHEMA))
    assert "Exchange" not in bucket_writes[-1].partition("FileScan")[0]
    expected = [(1, 180.0), (2, None), (3, 150.0), (4, None)]
    assert_rows(store.entries().select("athlete_id", "height"), expected)
