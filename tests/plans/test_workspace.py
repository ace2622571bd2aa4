from pathlib import Path
from unittest import mock

import pytest

from tests.support import rows
from tidemill.plans.workspace import (
    SHUFFLE_CLEANUP_SETTINGS,
    SHARED_FOLDER_SETTING,
    materialize,
    get_shared_folder,
    materialize_to_files,
    new_work_folder,
)


def session_without_folder(master):
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_work_folders_are_unique_and_under_configured_shared_folder(spark):
    shared_folder = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    assert Path(new_work_folder(spark, "load")).parent == shared_folder
    assert new_work_folder(spark, "load") != new_work_folder(spark, "load")


def test_materialized_result_is_unaffected_by_source_changes(spark, tmp_path):
    source = tmp_path / "source.txt"
    source.write_text("before")
    materialized_df = materialize(spark.read.text(str(source)))
    source.write_text("after!")
    assert rows(materialized_df) == [("before",)]


def test_cluster_requires_shared_folder_setting():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(session_without_folder("yarn"))


def test_local_mode_falls_back_to_temp_folder(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert (
        Path(get_shared_folder(session_without_folder("local[2]"))).parent == tmp_path
    )


def test_materialize_to_files_writes_to_shared_folder_and_keeps_source_usable(spark):
    shuffled_df = spark.range(5).repartition(2)
    result_df = materialize_to_files(shuffled_df, "numbers")
    assert all(
        f"{get_shared_folder(spark)}/numbers-" in file
        for file in result_df.inputFiles()
    )
    assert rows(result_df) == rows(shuffled_df) == rows(spark.range(5))
    assert all(spark.conf.get(key) == "false" for key in SHUFFLE_CLEANUP_SETTINGS)
