"""Spark session setup, tuning settings and shared scratch storage."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Approximate number of rows a single task can handle. Only larger tables are split or salted.
SINGLE_TASK_ROWS = "spark.undersold.singleTaskRows"
# Maximum in-memory size, in bytes, for a table to be broadcast.
MAX_BROADCAST_BYTES = "spark.undersold.maxBroadcastBytes"

# Materializes a DataFrame and returns one backed by the stored result.
Stage = Callable[[DataFrame], DataFrame]

_SETTING_DEFAULTS = {SINGLE_TASK_ROWS: 250_000, MAX_BROADCAST_BYTES: 64 * 1024 * 1024}

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Recording the Python call site of every expression makes building plans much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. All jobs also work with an externally created session."""
    options = {**_SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName("undersold").config(map=options).getOrCreate()


def get_setting(spark: SparkSession, name: str) -> int:
    """Return a library tuning setting from the session config, or its default."""
    return int(spark.conf.get(name, str(_SETTING_DEFAULTS[name])))


def configure_text_batch_size(spark: SparkSession) -> None:
    """Use small Arrow batches for sending long strings to Python, unless a size is already set."""
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, str(4 << 20))


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Only a local session, which has a single machine, falls back on a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="undersold-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as Parquet, for data that is counted or benefits from column pruning."""
    return _materialize_to_parquet(rows, scratch_path(rows.sparkSession, label))


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique path under the shared directory and recursively delete it on exit."""
    scratch_dir = scratch_path(spark, label)
    try:
        yield scratch_dir
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def passing_stages(spark: SparkSession, label: str) -> Iterator[Stage]:
    """Yield a function like ``stage`` whose staged tables are deleted on exit."""
    with scratch_folder(spark, label) as scratch_dir:
        yield lambda rows: _materialize_to_parquet(
            rows, f"{scratch_dir}/{uuid.uuid4().hex}"
        )


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently so small jobs can overlap, and return their results.

    If a step fails, the others still finish before its exception is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
