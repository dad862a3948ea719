"""Tests for checkpoint directory selection."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from wickwork.session import get_checkpoint_dir


def make_session(master, checkpoint_dir=None):
    spark, checkpoint_dirs = Mock(), [None]
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.setCheckpointDir.side_effect = checkpoint_dirs.append
    spark.sparkContext.getCheckpointDir.side_effect = lambda: checkpoint_dirs[-1]
    return spark


def test_cluster_uses_configured_checkpoint_dir():
    assert (
        get_checkpoint_dir(make_session("yarn", "hdfs:///shared/")) == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_session(master))


def test_local_session_reuses_temporary_checkpoint_dir():
    spark = make_session("local[2]")
    assert get_checkpoint_dir(spark) == get_checkpoint_dir(spark)
    assert Path(get_checkpoint_dir(spark)).is_dir()
