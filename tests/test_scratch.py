"""Tests that intermediate results use the shared checkpoint directory, never node-local storage on a cluster."""

from types import SimpleNamespace

import pytest

from skyherald.sources.scratch import scratch_folder


def session(master, conf):
    """Return a minimal SparkSession stub, since one process cannot run sessions with different masters."""
    checkpoint_dirs = [None]
    spark_context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_uses_configured_checkpoint_dir():
    cluster_session = session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    first_path, second_path = (
        scratch_folder(cluster_session, "ranks") for _ in range(2)
    )
    assert (
        first_path.startswith("hdfs:///shared/skyherald/ranks-")
        and first_path != second_path
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(session(master, {}), "ranks")


def test_local_session_gets_default_checkpoint_dir():
    local_session = session("local[2]", {})
    assert scratch_folder(local_session, "ranks").startswith(
        local_session.sparkContext.getCheckpointDir()
    )
