"""List and read every file in a directory tree on the executors.

Spark's built-in file sources skip empty files and names starting with a dot or an underscore, and
fail on local names containing a colon. A download directory may contain any of these, so tasks list
and read it through Arrow file systems: local or mounted disks, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import gzip
import io
import re
import sys
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from quarterbook import storage
from quarterbook.operators.rows import union_all

# Serialize this module's functions with each task, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Metadata entries created by Spark writers. Listings skip these, along with checksum files.
SPARK_MARKERS = ("_SUCCESS", "_temporary", "_spark_metadata")

# After listing this many entries, a task defers its remaining directories to other tasks.
ENTRIES_PER_TASK = 50_000
# Flush a batch of file contents to Spark once this many bytes have been read.
BATCH_BYTES = 8 * 1024 * 1024

_LISTING = pa.schema(
    {
        "uri": pa.string(),
        "length": pa.int64(),
        "landed_at": pa.timestamp("us", "UTC"),
        "is_folder": pa.bool_(),
    }
)
_URI = re.compile(r"([^:]+):(?://([^/]*))?(.*)", re.DOTALL)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the files under ``path``, which may also be a single file.

    Returns each file's ``uri``, relative ``file_path``, ``length`` and modification time (``landed_at``).
    """
    root = storage.qualify_path(spark, path).rstrip("/")
    dirs_df = spark.sql("SELECT :root AS uri", {"root": root})
    listing_dfs = []
    while not listing_dfs or not dirs_df.isEmpty():
        entries_df = storage.stash(
            dirs_df.mapInArrow(_walk, from_arrow_schema(_LISTING))
        )
        listing_dfs.append(entries_df.filter("NOT is_folder"))
        dirs_df = (
            entries_df.filter("is_folder")
            .select("uri")
            .repartition(spark.sparkContext.defaultParallelism, "uri")
        )
    relative_path = f"substring(uri, {len(root) + 2})"
    file_path = f"if({relative_path} = '', substring_index(uri, '/', -1), {relative_path}) AS file_path"
    return union_all(listing_dfs).selectExpr(
        "uri", file_path, "length", "cast(landed_at AS timestamp_ntz) AS landed_at"
    )


def read_ranges(ranges_df: DataFrame) -> DataFrame:
    """Add ``file_bytes`` with the complete lines of ``uri`` that begin in the byte range ``[start, stop)``.

    A missing file or a permission error yields null for the file's first range and raises for later ones.
    """
    return ranges_df.mapInArrow(
        _read_ranges, ranges_df.selectExpr("*", "binary(NULL) AS file_bytes").schema
    )


def split_into_chunks(files_df: DataFrame, chunk_size: int) -> DataFrame:
    """Split each file into line-aligned chunks in ``file_bytes``, one per row, indexed by ``slab``.

    Content is read from ``file_bytes`` if that column exists, otherwise from the gzip file at ``uri``.
    """
    passthrough_cols = files_df.drop("file_bytes").columns

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = _FileSystemCache()
        for file in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            has_bytes = "file_bytes" in file.column_names
            with (
                io.BytesIO(file["file_bytes"][0].as_py())
                if has_bytes
                else fs_cache.open(file["uri"][0].as_py())
            ) as stream:
                for chunk_no, chunk in enumerate(
                    iter_chunks(stream if has_bytes else gzip.open(stream), chunk_size)
                ):
                    yield file.select(passthrough_cols).append_column(
                        "slab", [chunk_no]
                    ).append_column("file_bytes", [chunk])

    chunk_cols = ["bigint(NULL) AS slab", "binary(NULL) AS file_bytes"]
    return files_df.mapInArrow(
        split_files, files_df.selectExpr(*passthrough_cols, *chunk_cols).schema
    )


def iter_chunks(stream: BinaryIO, size: int) -> Iterator[bytes]:
    """Iterate over a stream in line-aligned chunks of roughly ``size`` bytes."""
    return iter(lambda: stream.read(size) + stream.readline(), b"")


class _FileSystemCache:
    """Per-task cache of file system connections."""

    def __init__(self) -> None:
        self._known: dict[str, tuple[fs.FileSystem, str]] = {}

    def locate(self, uri: str) -> tuple[fs.FileSystem, str]:
        scheme, authority, path = _URI.fullmatch(uri).groups("")
        root_uri = f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
        if root_uri not in self._known:
            self._known[root_uri] = fs.FileSystem.from_uri(root_uri)
        filesystem, prefix = self._known[root_uri]
        return filesystem, prefix.rstrip("/") + path

    def open(self, uri: str) -> pa.NativeFile:
        filesystem, path = self.locate(uri)
        return filesystem.open_input_file(path)


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fs_cache, pending_uris, n_listed = (
        _FileSystemCache(),
        [uri for batch in batches for uri in batch["uri"].to_pylist()],
        0,
    )
    while pending_uris and n_listed < ENTRIES_PER_TASK:
        entries = _list_entries(fs_cache, pending_uris.pop())
        n_listed += len(entries)
        pending_uris += [
            uri for uri, entry in entries.items() if entry.type == fs.FileType.Directory
        ]
        files = [
            {
                "uri": uri,
                "length": entry.size,
                "landed_at": entry.mtime,
                "is_folder": False,
            }
            for uri, entry in entries.items()
            if entry.is_file
        ]
        yield pa.RecordBatch.from_pylist(files, _LISTING)
    yield pa.RecordBatch.from_pylist(
        [{"uri": uri, "is_folder": True} for uri in pending_uris], _LISTING
    )


def _list_entries(fs_cache: _FileSystemCache, uri: str) -> dict[str, fs.FileInfo]:
    filesystem, path = fs_cache.locate(uri)
    if (file_info := filesystem.get_file_info(path)).is_file:
        return {uri: file_info}
    entries = {
        entry.base_name: entry
        for entry in filesystem.get_file_info(fs.FileSelector(path))
    }
    excluded_names = {*SPARK_MARKERS, *(f".{name}.crc" for name in entries)}
    return {
        f"{uri}/{name}": entry
        for name, entry in entries.items()
        if name not in excluded_names
    }


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fs_cache = _FileSystemCache()
    for batch in batches:
        buffer, buffered_bytes = [], 0
        for row_no, byte_range in enumerate(
            batch.select(["uri", "start", "stop"]).to_pylist(), 1
        ):
            buffer.append(_read_lines(fs_cache, **byte_range))
            buffered_bytes += len(buffer[-1] or b"")
            if buffered_bytes >= BATCH_BYTES or row_no == len(batch):
                batch_slice = batch.slice(row_no - len(buffer), len(buffer))
                yield batch_slice.append_column(
                    "file_bytes", pa.array(buffer, pa.binary())
                )
                buffer, buffered_bytes = [], 0


def _read_lines(
    fs_cache: _FileSystemCache, uri: str, start: int, stop: int
) -> bytes | None:
    try:
        stream = fs_cache.open(uri)
    except (FileNotFoundError, PermissionError):
        if start:
            raise
        return None
    with stream:
        stream.seek(max(start - 1, 0))
        content = stream.read(stop - stream.tell())
        parts = [content.partition(b"\n")[2] if start else content]
        while parts[-1] and not parts[-1].endswith(b"\n"):
            parts.append(b"".join(stream.read(64 * 1024).partition(b"\n")[:2]))
    return b"".join(parts)
