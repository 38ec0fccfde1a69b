"""Shared working storage and file system utilities for jobs.

All operations use the path's Hadoop FileSystem, so they work on HDFS and object stores as well as
on local disk.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A read task holds one row group in memory, and a row group cannot be split across tasks.
STASH_ROW_GROUP_BYTES = 16 * 1024 * 1024

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which all executors share and which survives executor loss.

    Only a local session may leave it unset, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="quarterbook-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output: str | None, label: str) -> str:
    """Return the given output directory, defaulting to a unique path in shared storage."""
    return (
        output.rstrip("/")
        if output
        else f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stash(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet so that downstream plans get accurate size statistics.

    Spark estimates exploded data to be as small as its source and might otherwise broadcast it.
    """
    return _write_and_reload(df, resolve_output_folder(df.sparkSession, None, "stash"))


class ScratchSpace:
    """A unique directory in shared storage for a job's temporary tables."""

    def __init__(self, spark: SparkSession):
        self.folder = resolve_output_folder(spark, None, "scratch")

    def stash(self, df: DataFrame) -> DataFrame:
        return _write_and_reload(df, f"{self.folder}/{uuid.uuid4().hex}")


@contextmanager
def scratch(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Provide scratch space and keep a multi-step job's disk usage near that of its largest step.

    Within the context, a query's shuffle files are cleaned up as soon as it finishes. The scratch
    directory is deleted on exit, so its tables must not be read afterwards.
    """
    scratch_space = ScratchSpace(spark)
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield scratch_space
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_cleanup)
        fs, hadoop_path = _resolve_hadoop_path(spark, scratch_space.folder)
        fs.delete(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted entry names matching a glob pattern, or an empty list if the directory is missing."""
    return sorted(
        entry.getPath().getName() for entry in _list_entries(spark, folder, pattern)
    )


def count_names(spark: SparkSession, folder: str, pattern: str) -> int:
    return len(_list_entries(spark, folder, pattern))


def stored_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it exists."""
    create_file(spark, path, b"")


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file, failing if it exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory, failing if the target exists."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"could not rename {source} to {target}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark reports it for files under it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark treats every input path as a glob pattern."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    # Check sizes from the first row, since a single value may be a multi-megabyte packed block.
    options = {
        "parquet.block.size": STASH_ROW_GROUP_BYTES,
        "parquet.page.size.row.check.min": 1,
    }
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def _list_entries(spark: SparkSession, folder: str, pattern: str):
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    return fs.listStatus(hadoop_path, glob_filter) if fs.exists(hadoop_path) else []


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
