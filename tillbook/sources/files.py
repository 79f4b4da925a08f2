"""Filesystem helpers for any storage that Spark can read. None of them delete data."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_within_folder(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether ``path`` equals or is under ``folder``, comparing fully qualified paths."""

    def qualify_path(raw_path: str) -> str:
        fs, hadoop_path = resolve_hadoop_path(spark, raw_path)
        return fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"

    return qualify_path(path).startswith(qualify_path(folder))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the names in ``folder`` that match a glob, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, f"{folder}/{pattern}")
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()]


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size of ``folder`` in bytes, or 0 if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def read_first_bytes(spark: SparkSession, path: str, count: int) -> bytes:
    """Read up to ``count`` bytes from a file, or from a directory's first non-empty data file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    for status in fs.globStatus(hadoop_path) or ():
        for entry in fs.listStatus(status.getPath()):
            if (
                entry.isFile()
                and entry.getLen()
                and entry.getPath().getName()[0] not in "._"
            ):
                with closing(fs.open(entry.getPath())) as stream:
                    return bytes(stream.readNBytes(count))
    return b""


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path``, which PySpark exposes only through the JVM."""
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path
