"""Where staged tables go, and that they go again."""

import os
from types import SimpleNamespace

import pytest

from tidemark import session


def fake_session(master: str, setting=None, context_dir=None):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: context_dir)
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: setting), sparkContext=context)


def test_a_cluster_must_name_a_shared_folder():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.checkpoint_dir(fake_session("spark://host:7077"))
    assert session.checkpoint_dir(fake_session("yarn", context_dir="hdfs://a/b")) == "hdfs://a/b"
    assert session.checkpoint_dir(fake_session("yarn", setting="hdfs://c")) == "hdfs://c"


def test_staged_tables_can_be_removed(spark):
    folder = session.job_dir(spark, "staging-test").removeprefix("file:")
    tables = [session.staged(spark.range(5), "staging-test") for _ in range(3)]
    assert [t.count() for t in tables] == [5, 5, 5] and len(os.listdir(folder)) == 3
    session.unstage(*tables)
    assert os.listdir(folder) == []
