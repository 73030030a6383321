"""Tests for storing and caching intermediate results."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from tonemill import workspace


def test_intermediate_paths_are_unique_and_under_checkpoint_dir(spark):
    paths = {workspace.make_unique_path(spark, "test") for _ in range(3)}
    assert len(paths) == 3
    assert all(
        path.startswith(spark.conf.get("spark.checkpoint.dir")) for path in paths
    )


def test_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_cached_dataframe_is_unpersisted_on_error(spark):
    df = spark.range(17)
    with pytest.raises(ConnectionError), workspace.cached(df):
        assert df.storageLevel.useMemory
        raise ConnectionError
    assert not df.storageLevel.useMemory
