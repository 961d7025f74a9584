"""Tests for scratch directories and atomic publishing."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from scorewright.storage import (
    CHECKPOINT_DIR,
    materialize,
    scratch_scope,
    shared_root,
    staged_folder,
)
from tests.support import settings


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_files(
    spark, tmp_path
):
    (tmp_path / "someone-elses").mkdir()
    allow_core_settings = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings(spark, allow_core_settings), settings(
        spark, {CHECKPOINT_DIR: str(tmp_path)}
    ), scratch_scope():
        materialized_df = materialize(spark.range(5))
        assert materialized_df.count() == 5
        assert all(str(tmp_path) in file for file in materialized_df.inputFiles())
    assert [entry.name for entry in tmp_path.iterdir()] == ["someone-elses"]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_staged_folder_is_discarded_on_error(spark, tmp_path):
    with pytest.raises(ZeroDivisionError), staged_folder(
        spark, str(tmp_path), "table"
    ) as staging_dir:
        Path(staging_dir, "part").touch()
        raise ZeroDivisionError
    assert list(tmp_path.iterdir()) == []


def test_published_folder_is_not_overwritten(spark, tmp_path):
    with staged_folder(spark, str(tmp_path), "table") as staging_dir:
        Path(staging_dir, "first").touch()
    with pytest.raises(OSError, match="exists"), staged_folder(
        spark, str(tmp_path), "table"
    ) as staging_dir:
        Path(staging_dir, "second").touch()
    assert sorted(entry.name for entry in tmp_path.rglob("[!.]*")) == [
        "_PUBLISHED",
        "first",
        "table",
    ]
