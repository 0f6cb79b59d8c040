"""The shared scratch folder: taken from the session, made up only in local mode."""

from __future__ import annotations

import pytest

from tillage.runtime import scratch_dir, scratch_root


class FakeConf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class FakeContext:
    def __init__(self, master):
        self.master = master
        self.checkpoint_dir = None

    def getCheckpointDir(self):
        return self.checkpoint_dir

    def setCheckpointDir(self, path):
        self.checkpoint_dir = path


class FakeSession:
    def __init__(self, master, conf=None):
        self.conf = FakeConf(conf or {})
        self.sparkContext = FakeContext(master)


def test_configured_folder_is_used():
    s = FakeSession("yarn", {"spark.checkpoint.dir": "hdfs:///shared/ckpt/"})
    assert scratch_root(s) == "hdfs:///shared/ckpt"
    assert s.sparkContext.checkpoint_dir == "hdfs:///shared/ckpt/"
    a, b = scratch_dir(s, "x"), scratch_dir(s, "x")
    assert a.startswith("hdfs:///shared/ckpt/x-") and a != b


def test_local_session_gets_a_temporary_folder():
    s = FakeSession("local[4]")
    root = scratch_root(s)
    assert s.conf.get("spark.checkpoint.dir") == root
    assert s.sparkContext.checkpoint_dir == root


def test_cluster_session_without_folder_is_refused():
    with pytest.raises(RuntimeError):
        scratch_root(FakeSession("spark://master:7077"))
