import os
import re
from pathlib import Path

import pytest

from podiumprep.operators.joins import ROWS_PER_SALT_SETTING
from podiumprep.operators.sizing import MAX_SMALL_BYTES_SETTING
from podiumprep.session import build_session, temporary_settings
from tests import awkward_tables
from tests.support import physical_plan, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


class DataFolders(dict):
    """Resolves sample data paths lazily, so only tests that use them need ``TEST_DATA_DIR``."""

    def __missing__(self, name):
        scale_factor = {"small": "sf0.001", "medium": "sf0.01"}[name]
        return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Return input directories by name: two sample sizes, plus generated edge-case and empty data."""
    return DataFolders(
        awkward=write_tables(
            tmp_path_factory.mktemp("awkward"), **awkward_tables.generate_tables()
        ),
        empty=write_tables(tmp_path_factory.mktemp("empty")),
    )


@pytest.fixture
def nothing_is_small(spark):
    """Force the large-data code paths: no broadcast joins, salted keys and many partitions."""
    settings = {
        MAX_SMALL_BYTES_SETTING: "0",
        ROWS_PER_SALT_SETTING: "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture
def checked_plans(spark, monkeypatch):
    """Fail if a saved or collected DataFrame uses a Cartesian or nested loop join or a Python UDF."""
    df_class = type(spark.range(0))

    def with_plan_check(action):
        def wrapper(df, *args):
            assert not re.search("Cartesian|NestedLoop|Python", physical_plan(df))
            return action(df, *args)

        return wrapper

    for name in ("checkpoint", "collect", "toArrow"):
        monkeypatch.setattr(df_class, name, with_plan_check(getattr(df_class, name)))
    monkeypatch.setattr(
        df_class, "write", property(with_plan_check(df_class.write.fget))
    )


@pytest.fixture(params=["small tables", "large tables"])
def at_any_size(request):
    """Run a test twice: with the default settings and on the large-data code paths."""
    if request.param == "large tables":
        request.getfixturevalue("nothing_is_small")
