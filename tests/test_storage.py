"""Tests for intermediate result storage and shuffle file cleanup."""

import time
from pathlib import Path
from unittest.mock import Mock

import pytest

from courtlens.storage import releasing_shuffles, get_shared_folder, snapshot


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_shared_folder_uses_configured_checkpoint_dir():
    assert (
        get_shared_folder(make_mock_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_session(master, None))


def test_local_session_sets_default_checkpoint_dir():
    session = make_mock_session("local[2]", None)
    folder = get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(folder)


def test_snapshot_is_written_to_shared_folder(spark):
    snapshot_df = snapshot(spark.range(5))
    assert snapshot_df.count() == 5
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in snapshot_df.inputFiles()
    )


def test_releasing_shuffles_deletes_shuffle_files_after_snapshot(spark):
    local_folder, *_ = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    )

    def run_shuffle_and_list_new_files() -> set[Path]:
        existing_files = set(Path(local_folder.getPath()).glob("*/shuffle_*"))
        assert (
            len(snapshot(spark.range(100, numPartitions=2).repartition(3)).collect())
            == 100
        )
        time.sleep(1)
        return set(Path(local_folder.getPath()).glob("*/shuffle_*")) - existing_files

    with releasing_shuffles(spark):
        assert not run_shuffle_and_list_new_files()
    assert run_shuffle_and_list_new_files()
