"""Fixtures for the SparkSession, shared input tables and config that forces large-scale code paths."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from undersold.session import SINGLE_TASK_ROWS, get_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "3g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _table_folder(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def tables() -> str:
    """Return the directory of the medium-sized input tables."""
    return _table_folder("sf0.01")


@pytest.fixture(scope="session")
def small_tables() -> str:
    """Return the directory of the smallest input tables."""
    return _table_folder("sf0.001")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tiny_slices(configure: Callable[[str, object], None]) -> None:
    """Lower the per-task row limit so that small inputs trigger group splitting and salting."""
    configure(SINGLE_TASK_ROWS, 16)
