from unittest.mock import Mock

import pytest

from podiumprep.session import (
    run_concurrently,
    new_scratch_path,
    get_shared_dir,
    temporary_settings,
)


def build_session(master, checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_configured_dir_is_used_for_checkpoints_and_scratch_paths():
    session = build_session("yarn", "hdfs://cluster/shared/")
    assert new_scratch_path(session, "csv").startswith("hdfs://cluster/shared/csv-")
    session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs://cluster/shared/"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_without_shared_dir_raises_error(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(build_session(master, None))


def test_local_session_falls_back_to_temp_dir(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert get_shared_dir(build_session("local[2]", None)).startswith(str(tmp_path))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_overlapping_temporary_settings_restore_original_config(spark):
    config_key = "spark.podiumprep.example"
    first, second = (temporary_settings(spark, {config_key: value}) for value in "12")
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(config_key) == "2"
    assert spark.conf.get(config_key, None) is None
