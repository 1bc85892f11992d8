from types import SimpleNamespace

import pytest

from tidemark.distributed.checkpoints import new_checkpoint_path, get_checkpoint_dir


def stub_session(master, conf):
    """Build a minimal SparkSession stub for resolving the checkpoint directory."""
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_new_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_checkpoint_path(spark, "work")
    second = new_checkpoint_path(spark, "work")
    assert first != second
    assert first.startswith(get_checkpoint_dir(spark))


def test_uses_configured_checkpoint_dir():
    session = stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert get_checkpoint_dir(session) == "hdfs:///shared"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(stub_session(master, {}))


def test_local_mode_reuses_default_checkpoint_dir():
    session = stub_session("local[2]", {})
    assert get_checkpoint_dir(session) == get_checkpoint_dir(session)
