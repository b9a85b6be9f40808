"""Where written data goes: the session's checkpoint folder, else the warehouse.

The storage paths below are made up for the test; nothing is written.
"""

from __future__ import annotations

from starmetrics.sources.workspace import shared_dir, shared_root


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, folder=None):
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


class _Session:
    """A stand-in session exposing only what the workspace helpers read."""

    def __init__(self, conf, folder=None):
        self.conf = _Conf(conf)
        self.sparkContext = _Context(folder)


def test_configured_checkpoint_folder_wins():
    s = _Session({"spark.checkpoint.dir": "hdfs://nn/checkpoints/", "spark.sql.warehouse.dir": "hdfs://nn/wh"})
    assert shared_root(s) == "hdfs://nn/checkpoints"
    assert s.sparkContext.folder is None


def test_falls_back_to_the_warehouse_when_unset():
    s = _Session({"spark.sql.warehouse.dir": "hdfs://namenode/warehouse/"})
    assert shared_root(s) == "hdfs://namenode/warehouse/_starmetrics_checkpoints"
    assert s.sparkContext.folder == "hdfs://namenode/warehouse/_starmetrics_checkpoints"


def test_each_run_gets_a_new_folder():
    s = _Session({"spark.checkpoint.dir": "/shared/ck"})
    a, b = shared_dir(s, "x"), shared_dir(s, "x")
    assert a != b and a.startswith("/shared/ck/starmetrics/x/")
