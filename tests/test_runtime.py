"""Test that shared storage comes from the session config and only local mode falls back to a temp directory."""

import subprocess
import sys
from pathlib import Path
from unittest.mock import MagicMock

import pytest

from embergrid.grid import Grid
from embergrid.runtime import (
    broadcast_object,
    owned_scratch,
    create_scratch_dir,
    get_shared_dir,
)
from embergrid.sources.filesystem import Storage


def session(master, checkpoint_dir=None):
    spark = MagicMock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_checkpoint_dir():
    spark = session("yarn", "hdfs:///shared")
    assert get_shared_dir(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session(master))


def test_local_mode_falls_back_to_temp_dir(spark, monkeypatch, tmp_path):
    monkeypatch.setattr("embergrid.runtime.Storage", lambda _: Storage(spark))
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert Path(get_shared_dir(session("local[4]"))).parent == tmp_path


def test_only_new_dirs_are_marked_for_cleanup(spark, tmp_path):
    assert create_scratch_dir(spark, "test") != create_scratch_dir(spark, "test")
    with pytest.raises(OSError, match="new folder"):
        Storage(spark).make_temporary(str(tmp_path))


def test_scratch_owner_removes_only_dirs_from_its_own_scope(spark):
    earlier_dir = create_scratch_dir(spark, "test")
    with owned_scratch(spark) as owner:
        with owned_scratch(spark):
            nested_dir = create_scratch_dir(spark, "test")
        owned_dir = create_scratch_dir(spark, "test")
    later_dir = create_scratch_dir(spark, "test")
    owner.remove_temporary()
    assert [
        Path(path).exists() for path in (earlier_dir, nested_dir, owned_dir, later_dir)
    ] == [True, True, False, True]


def test_broadcast_object_unpickles_without_package_installed(spark):
    script = "import pickle, sys; sys.modules['embergrid'] = None; print(pickle.load(sys.stdin.buffer).n_lon)"
    pickled = Path(broadcast_object(spark, Grid())._path).read_bytes()
    assert (
        subprocess.run(
            [sys.executable, "-c", script], input=pickled, capture_output=True
        ).stdout
        == b"55\n"
    )
