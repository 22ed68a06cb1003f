"""Run a module's Spark test cases concurrently, since scheduling latency dominates small jobs."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="module")
def ahead(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits ``func(session, *args)`` to a thread pool with a new session."""
    pool = ThreadPoolExecutor(4)
    yield lambda func, *args: pool.submit(func, spark.newSession(), *args)
    pool.shutdown(cancel_futures=True)
