"""Extract text files from ZIP archives.

ZIP files are not splittable, so each is decompressed by a single task. Only that step runs in Python.
Members are returned as binary rows, then split into blocks and parsed like any other landed file.
"""

from __future__ import annotations

import io
import lzma
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from quarterbook.operators.joins import lookup_join
from quarterbook.operators.rows import union_all
from quarterbook.sources.delimited import TEXT_FILE_SUFFIXES, read_lines
from quarterbook.sources.file_tree import iter_chunks
from quarterbook.sources.large_files import (
    LARGE_FILE_BYTES,
    SLAB_BYTES,
    align_chunks_to_records,
)
from quarterbook.storage import materialize

# Serialize this module's functions with each task, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Flush a batch of members to Spark once this many bytes have been decompressed.
BATCH_BYTES = 32 * 1024 * 1024

_MEMBER_SCHEMA = pa.schema(
    {
        "member": pa.string(),
        "slab": pa.int64(),
        "file_bytes": pa.binary(),
        "error": pa.string(),
    }
)

# Exceptions raised when reading a corrupt, encrypted or unsupported archive.
_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def unpack_archives(archives: DataFrame) -> DataFrame:
    """Expand ``archive_bytes`` into one row per text member, with its ``member`` name and ``file_bytes``.

    An archive with no text members produces one row with a null ``member``. A corrupt archive does
    the same, with the reason in ``error``. Nested archives are not extracted. Large members are
    decompressed incrementally into one row per chunk, indexed by ``slab``.
    """
    passthrough_fields = [
        field for field in archives.schema if field.name != "archive_bytes"
    ]
    return archives.mapInArrow(
        _unpack_batches,
        StructType([*passthrough_fields, *from_arrow_schema(_MEMBER_SCHEMA)]),
    )


def corrupt_archives(unpacked_df: DataFrame) -> DataFrame:
    return unpacked_df.filter("error IS NOT NULL").drop("member", "slab", "file_bytes")


def screen_archives(unpacked_df: DataFrame) -> DataFrame:
    """Return one row per archive with its ``status`` and the count and total size of its text members.

    The status is corrupt, superseded (by a newer valid download of the same URL), no_members, or ok.
    """
    stats_df = materialize(
        unpacked_df.groupBy("archive_id", "url", "landed_at", "error").agg(
            expr("count(member) FILTER (WHERE coalesce(slab, 0) = 0) AS n_members"),
            expr("coalesce(sum(length(file_bytes)), 0) AS n_bytes"),
        )
    )
    newest_id = expr("max_by(archive_id, struct(landed_at, archive_id)) AS newest_id")
    status_expr = """
        CASE WHEN error IS NOT NULL THEN 'corrupt'
             WHEN archive_id != newest_id THEN 'superseded'
             WHEN n_members = 0 THEN 'no_members'
             ELSE 'ok' END AS status"""
    joined_df = lookup_join(
        stats_df,
        stats_df.filter("error IS NULL").groupBy("url").agg(newest_id),
        ["url"],
        "left",
    )
    return joined_df.selectExpr(
        "archive_id", "url", status_expr, "n_members", "n_bytes", "error"
    )


def get_member_files(unpacked_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the stored members as file rows for the delimited readers; ``key`` identifies a member."""
    members_df = _filter_members_with_content(unpacked_df)
    if "slab" not in members_df.columns:
        return members_df.select(*key, "file_bytes")
    aligned_df = align_chunks_to_records(members_df.filter("slab IS NOT NULL"), key)
    return union_all(
        [members_df.filter("slab IS NULL").select(*key, "file_bytes"), aligned_df]
    )


def read_member_lines(unpacked_df: DataFrame) -> DataFrame:
    """Return the physical lines of the stored members, including blank lines, numbered from 1 per member."""
    return read_lines(
        _filter_members_with_content(unpacked_df), ["archive_id", "member"]
    )


def _filter_members_with_content(unpacked_df: DataFrame) -> DataFrame:
    """Return the rows with content. If no member is chunked, drop ``slab`` to skip chunk processing."""
    members_df = unpacked_df.filter("member IS NOT NULL")
    return (
        members_df
        if members_df.filter("slab IS NOT NULL").count()
        else members_df.drop("slab")
    )


def _extract_members(archive_bytes: bytes) -> Iterator[dict]:
    """Yield the rows for one archive, verifying all checksums before emitting any member."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(archive_bytes))
        entries = {
            entry.filename: entry
            for entry in archive.infolist()
            if entry.filename.lower().endswith(TEXT_FILE_SUFFIXES)
        }
        for entry in entries.values():
            with archive.open(entry) as member:
                while member.read(BATCH_BYTES):
                    pass
    except _ARCHIVE_ERRORS as error:
        yield {"error": f"{type(error).__name__}: {error}"}
        return
    if not entries:
        yield {}
    for name, entry in entries.items():
        with archive.open(entry) as member:
            if entry.file_size <= LARGE_FILE_BYTES:
                yield {"member": name, "file_bytes": member.read()}
                continue
            for chunk_no, chunk in enumerate(iter_chunks(member, SLAB_BYTES)):
                yield {"member": name, "slab": chunk_no, "file_bytes": chunk}


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        passthrough_batch = batch.drop_columns("archive_bytes")
        buffer = []
        buffered_bytes = 0
        for index, archive_bytes in enumerate(batch["archive_bytes"]):
            for row in _extract_members(archive_bytes.as_py() or b""):
                buffer.append((index, row))
                buffered_bytes += len(row.get("file_bytes", b""))
                if buffered_bytes >= BATCH_BYTES:
                    yield _build_member_batch(passthrough_batch, buffer)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield _build_member_batch(passthrough_batch, buffer)


def _build_member_batch(
    passthrough_batch: pa.RecordBatch, indexed_rows: list[tuple[int, dict]]
) -> pa.RecordBatch:
    indices, rows = zip(*indexed_rows)
    archives = passthrough_batch.take(pa.array(indices))
    members = pa.RecordBatch.from_pylist(list(rows), _MEMBER_SCHEMA)
    return pa.record_batch(
        archives.columns + members.columns, archives.column_names + members.column_names
    )
