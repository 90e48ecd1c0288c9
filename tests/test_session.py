"""The shared working folder comes from the session's settings."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from leadflow.session import shared_dir


def _session(master, configured=None):
    # A stand-in with only what shared_dir reads, so a cluster master can be tried without one.
    state = {"dir": None}
    context = SimpleNamespace(
        master=master,
        getConf=lambda: SimpleNamespace(get=lambda key, default=None: configured or default),
        getCheckpointDir=lambda: state["dir"],
        setCheckpointDir=lambda path: state.update(dir=path))
    return SimpleNamespace(sparkContext=context,
                           conf=SimpleNamespace(get=lambda key, default=None: configured or default))


def test_cluster_without_setting_is_refused():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(_session("spark://cluster:7077"))


def test_cluster_uses_the_configured_folder():
    assert shared_dir(_session("yarn", "hdfs://shared/work/")) == "hdfs://shared/work"


def test_local_session_gets_a_folder_of_its_own(spark):
    assert shared_dir(spark)
