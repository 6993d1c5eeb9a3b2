import pytest

from podiumprep.session import temporary_settings


@pytest.fixture(scope="package", autouse=True)
def as_on_a_cluster(spark):
    """Mimic a cluster: a few shuffle partitions, no AQE coalescing and no automatic broadcast joins."""
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        yield
