"""Tests for streaming jobs: late and duplicate messages, restarts, and batch replay after a crash."""

import math
import os
from datetime import date, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from podiumprep.plans.preparation import Preparation
from podiumprep.schemas import ENTRY_COLUMNS
from podiumprep.sources.deliveries import read_delivery_folder
from podiumprep.streaming.entries import (
    CurrentEntries,
    DistinctEntries,
    EnrichedUpdates,
)
from podiumprep.streaming.ingest import FileIngest
from podiumprep.streaming.job import read_parquet_stream
from podiumprep.streaming.leaders import MedalLeaders
from podiumprep.streaming.monitors import DailyQuality, GroupMeans
from tests.support import (
    make_arrow_table,
    assert_rows,
    buckets_read,
    make_entry,
    failing_commits,
    tables,
    make_medal_tally,
    update,
)

REGIONS = [("AAA", "Aland", None), ("AAZ", "Aland", None), ("BBB", "Borduria", None)]


class StreamHarness:
    """Manages the input and working directories of a streaming job under test."""

    def __init__(self, root):
        self.inbox = root / "inbox"
        self.folder = root / "job"
        self.inbox.mkdir()

    def run(self, job, *batches):
        """Write one input file per batch, run the job and return its result.

        File modification times are set one second apart so that the batches are read in order.
        """
        for rows in batches:
            path = self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet"
            pq.write_table(make_arrow_table(rows, job.input_schema), path)
            os.utime(path, (int(path.stem),) * 2)
        stream_df = read_parquet_stream(
            job.spark, str(self.inbox), job.input_schema, files_per_batch=1
        )
        job.catch_up(stream_df, partitions=3)
        return job.result()

    def run_with_crash(self, job_factory, before_crash, after_crash):
        """Simulate a crash between the last batch's write and its checkpoint commit, then restart."""
        self.run(job_factory(str(self.folder)), *before_crash)
        for commit_file in (self.folder / "progress" / "commits").glob(
            f"*{len(before_crash) - 1}*"
        ):
            commit_file.unlink()
        return self.run(job_factory(str(self.folder)), *after_crash)


@pytest.fixture
def feed(tmp_path):
    return StreamHarness(tmp_path)


@pytest.fixture
def labels(spark):
    return Preparation(tables(spark, noc_regions=REGIONS)).labels


def test_drops_duplicates_regardless_of_lateness_or_update_id(spark, feed):
    first_batch = [
        update(1, age=0.0, height=None),
        update(2, athlete_id=2, withdrawn=True),
    ]
    years_later = [update(3, minute=10**6, athlete_id=3)]
    with_duplicates = [
        update(4, age=-0.0, height=math.nan),
        *years_later,
        update(5, athlete_id=5),
    ]
    result_df = feed.run_with_crash(
        partial(DistinctEntries, spark), [first_batch, years_later], [with_duplicates]
    )
    assert_rows(
        result_df.select("athlete_id", "height"), [(1, None), (3, 170.0), (5, 170.0)]
    )
    rocksdb_logs = (feed.folder / "progress" / "state").rglob("*.changelog")
    assert {log.parent.name for log in rocksdb_logs} == {"0", "1", "2"}


def test_enrichment_keeps_initial_imputation_values_after_restart(spark, feed):
    def build_history(height):
        entries = [
            make_entry(height=height),
            make_entry(height=height + 20, sport="Diving"),
        ]
        tallies = [make_medal_tally(2016, "Aland", "AAA")]
        return Preparation(tables(spark, athlete_events=entries, summer_medals=tallies))

    histories = iter([build_history(160.0), build_history(100.0)])
    before_crash = [
        update(1, height=math.nan),
        update(2, withdrawn=True),
        update(3, noc="BBB"),
    ]
    after_crash = [
        before_crash[0],
        update(4, height=None),
        update(5, height=None, sport="New"),
    ]
    result_df = feed.run_with_crash(
        lambda job_dir: EnrichedUpdates(spark, job_dir, next(histories)),
        [before_crash],
        [after_crash],
    )
    expected = [(1, 160.0, 3), (4, 160.0, 3), (5, 170.0, 3)]
    assert_rows(
        result_df.select("update_id", "height", "total_medals_per_year"), expected
    )


def test_upsert_ignores_stale_versions(spark, feed):
    withdrawal = update(7, athlete_id=2, withdrawn=True)
    before_crash = [[update(5, minute=9), update(6, athlete_id=2)], [withdrawal]]
    after_crash = [
        [update(8, minute=1), update(6, athlete_id=2), update(9, athlete_id=3)]
    ]
    result_df = feed.run_with_crash(
        partial(CurrentEntries, spark), before_crash, after_crash
    )
    assert_rows(
        result_df.select("update_id", "withdrawn"), [(5, False), (7, True), (9, False)]
    )


def test_group_means_count_each_message_exactly_once(spark, feed):
    before_crash = [
        update(1, height=160.0),
        update(2, height=math.nan),
        update(3, withdrawn=True),
    ]
    after_crash = [
        before_crash[0],
        update(4, height=171.0),
        update(5, sex="m"),
        update(6, sport=None),
    ]
    result_df = feed.run_with_crash(
        partial(GroupMeans, spark), [before_crash], [after_crash]
    )
    assert_rows(result_df, [("F", "Running", 3, 2, 3, 165.5, 60.0)])


def test_daily_quality_counts_late_messages_by_event_date(spark, feed):
    regions_df = tables(spark, noc_regions=REGIONS)["noc_regions"]
    on_time_update = update(1, delay=timedelta(hours=1), age=math.nan)
    before_crash = [on_time_update, update(2, withdrawn=True, noc=None)]
    after_crash = [
        before_crash[0],
        update(3, minute=-1, delay=timedelta(days=9), noc="aaa"),
    ]
    result_df = feed.run_with_crash(
        partial(DailyQuality, spark, regions=regions_df), [before_crash], [after_crash]
    )
    expected = [
        (date(2017, 1, 1), 2, 1, 0, 0, 1, 0),
        (date(2016, 12, 31), 1, 0, 0, 0, 1, 1),
    ]
    assert_rows(result_df, expected)


GOLD_MEDAL_UPDATES = [update(i, athlete_id=i, medal="Gold") for i in (1, 2, 3, 4)]
CORRECTIONS = [
    update(5, athlete_id=1, medal="Gold", withdrawn=True),
    update(6, athlete_id=2, medal="Gold", noc="BBB"),
    update(7, athlete_id=3, minute=-1, medal=None),
    update(8, athlete_id=4, medal="Gold", noc="AAZ"),
]
EXPECTED_LEADERBOARD = [(1, "Aland", 2), (2, "Borduria", 1)]


def test_leaderboard_applies_corrections_and_withdrawals(spark, feed, labels):
    job_factory = partial(MedalLeaders, spark, labels=labels)
    result_df = feed.run_with_crash(
        job_factory, [GOLD_MEDAL_UPDATES, CORRECTIONS], [GOLD_MEDAL_UPDATES]
    )
    assert_rows(result_df, EXPECTED_LEADERBOARD)


def test_crash_between_totals_and_versions_commits_does_not_double_count(
    spark, feed, labels
):
    job = MedalLeaders(spark, str(feed.folder), labels)
    assert_rows(feed.run(job, GOLD_MEDAL_UPDATES), [(1, "Aland", 4)])
    with failing_commits(under="/versions/"), pytest.raises(StreamingQueryException):
        feed.run(job, CORRECTIONS)
    assert_rows(feed.run(job, CORRECTIONS), EXPECTED_LEADERBOARD)


def test_small_batch_reads_one_bucket_of_versions_table(spark, feed, labels):
    job = MedalLeaders(spark, str(feed.folder), labels)
    gold_updates = [update(i, athlete_id=i, medal="Gold") for i in range(120)]
    feed.run(job, *(gold_updates[start::4] for start in range(4)))
    with buckets_read(job.versions) as scanned_buckets:
        assert_rows(feed.run(job, [update(500, withdrawn=True)]), [(1, "Aland", 119)])
    assert len(scanned_buckets) == 1


def test_ingests_all_deliveries_in_size_limited_batches(spark, feed):
    for i in range(3):
        (feed.inbox / f"{i}.csv").write_text(f"header\n{i},a made-up broken line")
    job = FileIngest(spark, str(feed.folder))
    job.catch_up(
        read_delivery_folder(spark, str(feed.inbox), as_stream=True, batch_bytes=40)
    )
    assert len(list((feed.folder / "progress" / "commits").glob("[0-9]"))) == 3
    row_counts = {name: df.count() for name, df in job.tables().items()}
    assert row_counts == {"entries": 0, "quarantine": 3, "receipts": 3}


def test_ingests_each_delivered_line_exactly_once(spark, feed):
    header = ",".join(ENTRY_COLUMNS)
    line = "1,Ana,F,20,NA,60,T,AAA,G,2016,Summer,C,S,E,NA"
    text = f'{header}\r{line}\r{line}\r2,"a made-up line, cut off'
    before_crash = [[(2, "b.csv", header)], [(1, "a.csv", text)]]
    after_crash = [[(3, "a.csv", text)]]
    result_df = feed.run_with_crash(
        partial(FileIngest, spark), before_crash, after_crash
    )
    assert_rows(result_df, [(1, 2, 1), (2, 0, 0), (3, 2, 1)])


@pytest.mark.parametrize(
    "job_type", [DistinctEntries, CurrentEntries, GroupMeans, FileIngest]
)
def test_empty_input_returns_empty_result_and_leaves_session_config_unchanged(
    spark, feed, job_type
):
    settings_before = spark.conf.getAll
    assert feed.run(job_type(spark, str(feed.folder))).isEmpty()
    assert spark.conf.getAll == settings_before
