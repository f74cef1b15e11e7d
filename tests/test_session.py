"""The shared checkpoint folder: taken from the session, never machine-local on a cluster."""

from __future__ import annotations

import pytest

from runway.session import checkpoint_root, scratch_folder


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    """A stand-in for a cluster's SparkContext with no checkpoint folder set."""

    master = "yarn"

    def getCheckpointDir(self):
        return None

    def getConf(self):
        return _Conf()

    def setCheckpointDir(self, path):
        raise AssertionError("must not set a folder on a cluster")


class _Session:
    sparkContext = _Context()


def test_cluster_without_checkpoint_folder_fails():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(_Session())


def test_scratch_folders_are_new_and_below_the_root(spark):
    root = checkpoint_root(spark)
    a, b = scratch_folder(spark, "job"), scratch_folder(spark, "job")
    assert a != b and a.startswith(root + "/job/") and b.startswith(root + "/job/")
