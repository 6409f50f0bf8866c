from unittest.mock import MagicMock

import pytest

from footfall import scratch
from footfall.sources.folders import Folder


def make_session_without_checkpoint_dir(master):
    session = MagicMock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_workspace_is_created_under_checkpoint_root(spark):
    root = scratch.checkpoint_root(spark)
    assert root == spark.conf.get(scratch.CHECKPOINT_SETTING, root)
    assert scratch.create_workspace(spark, "test").startswith(root)


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.checkpoint_root(make_session_without_checkpoint_dir("yarn"))


def test_scratch_scope_cleans_up_only_its_own_workspaces_on_failure(spark):
    outer_path = scratch.create_workspace(spark, "outside")
    with pytest.raises(KeyError), scratch.scratch_scope():
        inner_path = scratch.create_workspace(spark, "inside")
        raise KeyError
    assert Folder(spark, outer_path).exists() and not Folder(spark, inner_path).exists()


def test_iteration_state_retains_only_latest_checkpoint(spark):
    state = scratch.IterationState("test")
    first_df = state.save(spark.range(3))
    first_file = first_df.inputFiles()[0]
    second_df = state.save(first_df.selectExpr("id + 1 AS id"))
    assert sorted(row["id"] for row in second_df.collect()) == [1, 2, 3]
    assert not Folder(spark, first_file).exists()
