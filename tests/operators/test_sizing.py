from pyspark.sql.functions import array_repeat, lit

from podiumprep.operators.sizing import MAX_SMALL_BYTES_SETTING, materialize, measure
from podiumprep.session import temporary_settings


def test_size_estimate_accounts_for_row_count_and_row_width(spark):
    with temporary_settings(spark, {MAX_SMALL_BYTES_SETTING: "1600"}):
        assert measure(spark.range(100)).small
        assert not measure(spark.range(101)).small
        assert not measure(spark.range(1).select(lit("x" * 2000).alias("text"))).small
        assert not measure(
            spark.range(1).select(array_repeat("id", 2000).alias("ids"))
        ).small


def test_measure_stops_early_once_size_threshold_is_exceeded(spark):
    assert not measure(spark.range(10**15, numPartitions=4)).small


def test_reduce_recomputes_size_of_large_table(spark):
    with temporary_settings(spark, {MAX_SMALL_BYTES_SETTING: "1600"}):
        large_table = materialize(spark.range(1000))
        assert not large_table.small
        assert large_table.reduce(lambda df: df.filter("id < 10")).small
        assert not large_table.reduce(lambda df: df.filter("id < 500")).small
