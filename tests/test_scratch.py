"""Tests for scratch tables, which are stored in the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from barovane import scratch


def test_cleanup_removes_only_directories_created_in_its_scope(spark):
    existing_dir = scratch.create_scratch_dir(spark, "earlier")
    with scratch.cleanup(spark):
        df = scratch.materialize(spark.range(3))
        table_dir = Path(df.inputFiles()[0].removeprefix("file://")).parent
        assert (
            table_dir.is_relative_to(scratch.get_scratch_root(spark))
            and df.count() == 3
        )
    assert Path(existing_dir).exists() and not table_dir.parent.exists()


def test_scratch_root_comes_from_session_config():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: "hdfs:///shared/application"
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.get_scratch_root(session) == "hdfs:///shared"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
