"""Where results that a job reads again may lie."""

from types import SimpleNamespace

import pytest

from pulsegrid.sources.shared import shared_folder


def session(master, configured=None):
    """A stand-in for a session with no checkpoint folder set yet."""
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda name, default: configured))


def test_a_cluster_needs_a_shared_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(session("spark://host:7077"))
    assert shared_folder(session("spark://host:7077", "hdfs:///shared")) == "hdfs:///shared"
    assert shared_folder(session("local[2]"))
