"""Intermediate data needs a shared folder, except in a local session."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from eventfold.session import scratch_root


class _Session:
    """Only what ``scratch_root`` asks of a session."""

    def __init__(self, master: str, folder: str | None = None):
        self.settings = {"spark.checkpoint.dir": folder}
        self.conf = SimpleNamespace(get=lambda k, d=None: self.settings.get(k) or d, set=self.settings.__setitem__)
        self.sparkContext = SimpleNamespace(master=master, setCheckpointDir=lambda path: None)


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]", "k8s://https://host"])
def test_a_cluster_must_name_a_shared_folder(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_root(_Session(master))
    assert scratch_root(_Session(master, "/shared/run/")) == "/shared/run"


@pytest.mark.parametrize("master", ["local", "local[4]"])
def test_a_local_session_gets_a_folder(master):
    session = _Session(master)
    assert scratch_root(session) == session.settings["spark.checkpoint.dir"]
