"""Test scratch directory resolution and concurrent step execution."""

import os
from threading import Barrier
from unittest.mock import Mock

import pytest

from undersold.session import scratch_path, shared_folder, run_concurrently


def mock_session(master, **conf):
    sc = Mock(master=master, getCheckpointDir=Mock(return_value=None))
    return Mock(conf=conf, sparkContext=sc)


def test_scratch_path_uses_configured_checkpoint_dir():
    session = mock_session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"})
    first, second = (scratch_path(session, "job") for _ in range(2))
    assert first.startswith("hdfs:///shared/job-") and first != second
    session.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_session(master))


def test_local_session_falls_back_to_temp_dir():
    assert os.path.isdir(shared_folder(mock_session("local[2]")))


def test_steps_run_concurrently_and_propagate_exceptions(spark):
    barrier = Barrier(2, timeout=60)
    assert sorted(run_concurrently(spark, barrier.wait, barrier.wait)) == [0, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
