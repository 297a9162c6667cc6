from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest

from meterflow.runtime import (
    default_setting,
    iterate,
    materialize,
    run_concurrently,
    get_shared_folder,
)
from meterflow.sources.filesystem import Folder


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    df = materialize(spark.range(5))
    assert df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file for file in df.inputFiles()
    )


def test_iterate_retains_only_last_two_checkpoints(spark):
    result_df = iterate(
        spark.range(1),
        lambda df: df.selectExpr("id + 1 id"),
        lambda df: df.first().id == 4,
    )
    checkpoint_dir = Path(result_df.inputFiles()[0].removeprefix("file:")).parents[2]
    assert result_df.first().id == 4 and len(list(checkpoint_dir.iterdir())) == 2


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_default_setting_is_scoped_and_does_not_override_session_config(spark):
    unset_key = "spark.sql.files.openCostInBytes"
    configured_key = "spark.sql.shuffle.partitions"
    with default_setting(spark, unset_key, 1), default_setting(
        spark, configured_key, 1
    ):
        with default_setting(spark, unset_key, 1):
            assert spark.conf.get(configured_key) == "8"
        assert spark.conf.get(unset_key) == "1"
    assert spark.conf.get(unset_key, None) is None


def test_steps_run_concurrently(spark):
    barrier = Barrier(2, timeout=30)
    assert sorted(run_concurrently(spark, barrier.wait, barrier.wait)) == [0, 1]


def test_run_concurrently_completes_all_steps_and_raises_all_errors(spark):
    completed = []
    with pytest.raises(ExceptionGroup) as exc_info:
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(True), lambda: {}["key"]
        )
    assert [type(error) for error in exc_info.value.exceptions] == [
        ZeroDivisionError,
        KeyError,
    ]
    assert completed


def test_move_and_work_folder_cleanup_preserve_existing_files(spark, tmp_path):
    (tmp_path / "kept").write_text("old")
    folder = Folder(spark, str(tmp_path))
    with pytest.raises(FileExistsError), folder.work_folder() as work_dir:
        Path(work_dir.path, "new").write_text("new")
        work_dir.move("new", folder, "kept")
    assert {file.name: file.read_text() for file in tmp_path.iterdir()} == {
        "kept": "old"
    }
