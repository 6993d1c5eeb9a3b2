"""Helpers for Spark session setup, shared scratch storage and concurrent job submission."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Let Spark delete this session's unreferenced checkpoints; long-running streams need this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing each expression's call site costs about a dozen JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single job generates roughly enough classes to fill the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Maps (session, setting) to the original value followed by the active overrides, oldest first.
_active_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_settings_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; other config comes from ``spark-submit``. Jobs accept any session."""
    builder = SparkSession.builder.appName("podiumprep")
    builder = builder.config(map={**_SESSION_SETTINGS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def get_int_setting(spark: SparkSession, name: str, default: int) -> int:
    return int(spark.conf.get(name, str(default)))


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override Spark settings within a ``with`` block. Blocks may overlap across threads."""
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(_temporary_setting(spark, name, value))
        yield


@contextmanager
def _temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    token = object()
    with _settings_lock:
        overrides = _active_overrides.setdefault(
            (spark, name), {None: spark.conf.get(name, None)}
        )
        overrides[token] = value
    try:
        spark.conf.set(name, value)
        yield
    finally:
        with _settings_lock:
            del overrides[token]
            if len(overrides) == 1:
                del _active_overrides[spark, name]
            if (value_to_restore := next(reversed(overrides.values()))) is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value_to_restore)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session that names none gets a temporary folder. On a cluster that would lose data
    with every lost machine, so there the setting is required.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="podiumprep-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``frame`` as Parquet in the shared directory and read it back.

    Unlike a checkpoint, the Parquet table is compact and supports column pruning.
    Upstream shuffle files are cleaned up immediately, since they will not be read again.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, purpose)
    with temporary_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        frame.write.parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order.

    This lets small jobs overlap with large ones. Worker threads inherit job groups and tags.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
