"""Where jobs put their tables: the shared folder comes from the session's settings."""

from __future__ import annotations

import pytest

from credlift.session import shared_dir


class _Conf(dict):
    def get(self, key, default=None):
        return super().get(key, default)

    def set(self, key, value):
        self[key] = value


class _Context:
    def __init__(self, master, settings):
        self.master = master
        self._conf = _Conf(settings)
        self._checkpoint = None

    def getConf(self):
        return self._conf

    def getCheckpointDir(self):
        return self._checkpoint

    def setCheckpointDir(self, path):
        self._checkpoint = path


class _Session:
    """A stand-in with only what shared_dir reads, made up for the test."""

    def __init__(self, master, settings=None):
        self.sparkContext = _Context(master, settings or {})
        self.conf = _Conf()


def test_cluster_session_without_shared_folder_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(_Session("yarn"))


def test_cluster_session_uses_the_configured_folder():
    session = _Session("spark://head:7077", {"spark.checkpoint.dir": "hdfs://nn/shared/checkpoints/"})
    assert shared_dir(session) == "hdfs://nn/shared/checkpoints"
    assert session.sparkContext.getCheckpointDir() == "hdfs://nn/shared/checkpoints/"


def test_local_session_gets_one_folder_of_its_own():
    session = _Session("local[2]")
    first = shared_dir(session)
    assert first and shared_dir(session) == first
