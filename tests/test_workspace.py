"""Tests for the staging and cleanup of intermediate results."""

from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest

from tillbook.sources import files
from tillbook.workspace import (
    output_folder,
    shared_folder,
    run_concurrently,
    stage,
    tidying_up,
)


def test_intermediate_tables_are_staged_in_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in stage(spark.range(3), "numbers").inputFiles()
    )


def session_without_shared_folder(master):
    """Return a stub session and a list that records the checkpoint directories set on it.

    A stub is needed because a process can have only one active SparkContext.
    """
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={}), checkpoint_dirs


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session_without_shared_folder("yarn")[0])


def test_local_mode_sets_default_checkpoint_dir():
    session, checkpoint_dirs = session_without_shared_folder("local[2]")
    assert [shared_folder(session)] == checkpoint_dirs


def test_cleanup_removes_only_files_staged_in_its_context(spark):
    def stage_file(label):
        return stage(spark.range(3), label).inputFiles()[0]

    retained_paths = [stage_file("before")]
    with tidying_up(spark), ThreadPoolExecutor() as unrelated_pool:
        removed_paths = [
            stage_file("inside"),
            *run_concurrently(spark, stage_file, ["beside"]),
        ]
        retained_paths.append(unrelated_pool.submit(stage_file, "elsewhere").result())
        retained_paths.append(output_folder(spark, None, "result"))
        spark.range(3).write.parquet(retained_paths[-1])
    assert all(files.exists(spark, path) for path in retained_paths)
    assert not any(files.exists(spark, path) for path in removed_paths)
