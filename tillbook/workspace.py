"""Utilities for keeping intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import atexit
import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillbook.sources import files

Item = TypeVar("Item")
Outcome = TypeVar("Outcome")

MAX_CONCURRENT_ACTIONS = 16

_log = logging.getLogger(__name__)
_staged: ContextVar[list[str]] = ContextVar("staged")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine falls back to a temporary folder, which lasts as long as the
    process. On a cluster that would scatter files over the executors' own disks, so the missing
    setting is an error there.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="tillbook-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        folder = temp_dir.name
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder, namespaced by application ID."""
    app_id = spark.conf.get("spark.app.id")
    return f"{shared_folder(spark)}/tillbook/{app_id}/{prefix}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, output_dir: str | None, prefix: str) -> str:
    """Return ``output_dir`` if set; otherwise generate, log and return a new path."""
    if output_dir:
        return output_dir
    folder = new_folder(spark, prefix)
    _log.info("No output folder was given; writing to %s", folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, preserving partitioning and order."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(
    rows: DataFrame, prefix: str, *, partition_by: Sequence[str] | None = None
) -> DataFrame:
    """Write ``rows`` to a Parquet staging table and return a DataFrame that reads it back.

    Unlike a checkpoint, the table supports column pruning and has accurate size statistics, so
    downstream joins broadcast it exactly when it is small enough.
    """
    folder = new_folder(rows.sparkSession, prefix)
    rows.write.parquet(folder, mode="errorifexists", partitionBy=partition_by)
    _staged.get([]).append(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def tidying_up(spark: SparkSession) -> Iterator[None]:
    """Delete the tables created by :func:`stage` inside a ``with`` block when the block exits.

    DataFrames built in the block must not be used afterwards. Other data is unaffected, including
    tables staged by concurrent jobs in other threads.
    """
    staged_folders: list[str] = []
    token = _staged.set(staged_folders)
    try:
        yield
    finally:
        _staged.reset(token)
        for folder in staged_folders:
            fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
            fs.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Outcome], items: Sequence[Item]
) -> list[Outcome]:
    """Run independent Spark actions concurrently so none waits on another's straggler tasks."""
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
