"""The checkpoint folder: read from the session, made only for local runs."""

from __future__ import annotations

import pytest

from meteolake.session import checkpoint_dir


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, current=None):
        self.master = master
        self.current = current
        self.set_to = None

    def getCheckpointDir(self):
        return self.current

    def getConf(self):
        return _Conf({})

    def setCheckpointDir(self, path):
        self.set_to = path
        self.current = path


class _Session:
    """A stand-in for a session, so a cluster master can be named without a cluster."""

    def __init__(self, master, current=None, conf=None):
        self.sparkContext = _Context(master, current)
        self.conf = _Conf(conf or {})


def test_the_session_setting_is_used_and_kept():
    s = _Session("spark://cluster:7077", conf={"spark.checkpoint.dir": "hdfs://shared/ckpt"})
    assert checkpoint_dir(s) == "hdfs://shared/ckpt"
    s = _Session("spark://cluster:7077", current="hdfs://shared/already")
    assert checkpoint_dir(s) == "hdfs://shared/already" and s.sparkContext.set_to is None


def test_a_cluster_without_the_setting_is_refused():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_dir(_Session("yarn"))


def test_a_local_run_without_the_setting_gets_its_own_folder():
    s = _Session("local[2]")
    path = checkpoint_dir(s)
    assert path and s.sparkContext.set_to == path
