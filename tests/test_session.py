"""The shared working folder is never a machine-local one on a cluster."""

from types import SimpleNamespace

import pytest

from churnscope.session import checkpoint_root


def session(master, **conf):
    """A stand-in for a session with the given master and settings."""
    settings = {key.replace("_", "."): value for key, value in conf.items()}
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default=None: settings.get(key, default)))


def test_local_warehouse_only_in_one_process():
    warehouse = {"spark_sql_warehouse_dir": "file:/somewhere/warehouse"}
    assert checkpoint_root(session("local[4]", **warehouse)) == "file:/somewhere/warehouse"
    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            checkpoint_root(session(master, **warehouse))


def test_shared_folders_keep_their_scheme():
    assert checkpoint_root(session("yarn", spark_sql_warehouse_dir="hdfs://store/warehouse")) == "hdfs://store/warehouse"
    assert checkpoint_root(session("yarn", spark_checkpoint_dir="file:///shared/work")) == "file:///shared/work"
