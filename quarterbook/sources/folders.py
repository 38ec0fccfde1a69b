"""Read inputs by path, from either a Parquet table or a directory tree of raw files.

Raw files are conformed to the schema of the landing tables, so every job supports both. An input
that is missing or has no files of the expected type raises an error instead of returning an empty table.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    length,
    lit,
    lower,
    substring_index,
    when,
)

from quarterbook import storage
from quarterbook.functions.periods import PERIOD_COLUMNS
from quarterbook.functions.text import base_name
from quarterbook.operators.entities import ENTITY_ATTRIBUTES, get_current_entities
from quarterbook.operators.ordering import number_rows
from quarterbook.operators.rows import union_all
from quarterbook.operators.sizing import is_narrow
from quarterbook.sources import delimited, file_tree, handoff, large_files, registry
from quarterbook.sources.tables import SCHEMAS, table_path

# File path patterns that select each reader's input files.
ANY_FILES = ""
TEXT_FILES = r"(?i)\.(?:csv|txt)\z"
HANDOFF_FILES = r"(?i)\.(?:csv|txt)(?:\.gz)?\z"
ZIP_FILES = r"(?i)\.zip\z"

BYTES_PER_TASK = 64 * 1024 * 1024


def is_table(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a Parquet table: it ends in .parquet or contains only Parquet files."""
    if path.rstrip("/").endswith(".parquet"):
        return True
    n_entries = storage.count_names(spark, path, "[^_.]*")
    if n_entries and n_entries == storage.count_names(spark, path, "[^_.]*=*"):
        return is_table(
            spark, f"{path}/{storage.list_names(spark, path, '[^_.]*=*')[0]}"
        )
    return 0 < n_entries == storage.count_names(spark, path, "[^_.]*.parquet")


def resolve_landed_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return a landing table's Parquet path, or its raw file subdirectory if only that exists."""
    path = table_path(data_dir, table)
    raw_path = path.removesuffix(".parquet")
    return (
        raw_path
        if not storage.exists(spark, path) and storage.exists(spark, raw_path)
        else path
    )


def read_landed(
    spark: SparkSession, data_dir: str, table: str, sep: str | None = None
) -> DataFrame:
    return read_files(spark, resolve_landed_path(spark, data_dir, table), sep=sep)


def read_files(
    spark: SparkSession,
    path: str,
    names: str = ANY_FILES,
    layout: str | None = None,
    sep: str | None = None,
) -> DataFrame:
    """Read landed delimited files from a table, or from a directory tree with IDs assigned in path order.

    ``layout`` sets the layout of all files. For a directory, it defaults to the name of each file's
    top-level subdirectory, ``names`` filters the file paths, and hand-off files may be compressed.
    ``sep`` is the separator, if known, used to split large files into record-aligned pieces. A table
    too small to use all cores is not split here; the delimited readers repartition it.
    """
    if is_table(spark, path):
        files = _read_parquet(spark, path, "handoff_files")
        if not is_narrow(files):
            small_files, *chunk_dfs = _split_large_files(files)
            pieces = (
                large_files.align_chunks_to_records(chunks, ["file_id"], sep)
                for chunks in chunk_dfs
            )
            files = union_all([small_files.selectExpr("*", "1L AS piece_no"), *pieces])
        return files.withColumn("layout", lit(layout)) if layout else files
    tree = _FileTree(spark, path, names)
    files = [tree.load(tree.small_files()).selectExpr("*", "1L AS piece_no")]
    if tree.has_large:
        files.append(
            large_files.align_chunks_to_records(
                tree.slabs(), ["file_id"], sep, tree.load
            )
        )
    if tree.has_packed:
        files.append(
            large_files.align_chunks_to_records(tree.inflated(), ["file_id"], sep)
        )
    layout_col = lit(layout) if layout else substring_index("file_path", "/", 1)
    return (
        union_all(files)
        .drop("uri", "length", "kind", "start", "stop")
        .withColumn("layout", layout_col)
    )


def read_raw(spark: SparkSession, path: str, names: str = ANY_FILES) -> DataFrame:
    """Read landed files as raw bytes. A large file may span several rows, with the chunk index in ``slab``."""
    if is_table(spark, path):
        files = _read_parquet(spark, path, "statement_files").filter(
            col("file_path").rlike(names)
        )
        return files if is_narrow(files) else union_all(_split_large_files(files))
    tree = _FileTree(spark, path, names)
    return tree.load(
        union_all([tree.small_files(), tree.slabs()])
        if tree.has_large
        else tree.small_files()
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read downloaded archives. For a directory tree, the relative path is used as the URL."""
    if is_table(spark, path):
        return _read_parquet(spark, path, "statement_archives")
    tree = _FileTree(spark, path, ZIP_FILES, among=ZIP_FILES)
    return tree.load(tree.whole_files()).selectExpr(
        "file_id AS archive_id",
        "file_path AS url",
        "file_bytes AS archive_bytes",
        "landed_at",
    )


def scan_files_recursive(spark: SparkSession, path: str) -> DataFrame:
    """Return the numbered physical lines of every .csv and .txt file, with the file's path and base name."""
    lines = delimited.read_lines(read_raw(spark, path, TEXT_FILES), ["file_path"])
    return lines.select(
        "file_path", base_name("file_path").alias("file_name"), "line_no", "line"
    )


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read a consolidated ledger from a typed table, or parse it once from hand-off files and materialize it."""
    is_parquet = is_table(spark, path)
    if (
        is_parquet
        and "file_bytes"
        not in (table := _read_with_inferred_schema(spark, path)).columns
    ):
        return handoff.add_missing_ledger_columns(
            _require_columns(table, ["entity_id", *PERIOD_COLUMNS, "amount"], path)
        )
    files = read_files(spark, path, HANDOFF_FILES, sep=handoff.SEPARATOR)
    if not is_parquet and handoff.filter_usable_files(files).isEmpty():
        raise ValueError(f"no file in {path} is a readable ledger")
    return storage.stash(handoff.read_by_header(files))


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read a registry table, or raw downloads from a directory or a table with ``file_bytes``."""
    if (
        is_table(spark, path)
        and "file_bytes"
        not in (table := _read_with_inferred_schema(spark, path, True)).columns
    ):
        return _require_columns(
            table, ["row_no", "entity_id", *ENTITY_ATTRIBUTES], path
        )
    return read_files(spark, path)


def read_registry_if_usable(spark: SparkSession, path: str | None) -> DataFrame:
    """Like ``read_registry``, but warn and return an empty DataFrame if the registry is missing or invalid."""
    try:
        if not path:
            raise FileNotFoundError("none was given")
        return read_registry(spark, path)
    except (FileNotFoundError, ValueError) as error:
        logging.getLogger(__name__).warning(
            "no usable registry (%s); going on without operators", error
        )
        return spark.createDataFrame([], SCHEMAS["registry_files"])


def read_entities(
    spark: SparkSession,
    path: str,
    rules: registry.HeaderRules = registry.RANKED_HEADERS,
) -> DataFrame:
    """Read one row per operator from a registry table or raw downloads."""
    return extract_entities(read_registry(spark, path), rules)


def extract_entities(source: DataFrame, rules: registry.HeaderRules) -> DataFrame:
    """Return one row per operator from the output of ``read_registry``."""
    if "file_bytes" not in source.columns:
        return get_current_entities(source)
    records = registry.read_by_header(source, {**rules, **registry.CATEGORY_HEADERS})
    # Raw files have no row number, so use (file_id, record_no) as the sort key.
    return get_current_entities(
        records.selectExpr("*", "struct(file_id, record_no) AS row_no")
    )


class _FileTree:
    """The files in a directory tree that match ``names``. Only the listing is shuffled, never the contents.

    IDs are assigned in path order over all files matching ``among``, so they are consistent across readers.
    """

    def __init__(
        self, spark: SparkSession, path: str, names: str, among: str = ANY_FILES
    ) -> None:
        _require_path(spark, path)
        is_compressed = lit(names == HANDOFF_FILES) & lower("file_path").endswith(".gz")
        kind = when(is_compressed, "packed").when(
            col("length") > large_files.LARGE_FILE_BYTES, "large"
        )
        listing = (
            file_tree.list_files(spark, path)
            .filter(col("file_path").rlike(among))
            .withColumn("kind", kind)
        )
        is_selected = col("file_path").rlike(names)
        n_bytes, kinds = (
            listing.filter(is_selected)
            .selectExpr("sum(length)", "collect_set(kind)")
            .first()
        )
        if n_bytes is None:
            raise FileNotFoundError(f"no input files in {path}")
        self.has_large = "large" in kinds
        self.has_packed = "packed" in kinds
        self._files = number_rows(listing, "file_id", ["file_path"]).filter(is_selected)
        self._n_tasks = max(
            math.ceil(n_bytes / BYTES_PER_TASK), spark.sparkContext.defaultParallelism
        )

    def whole_files(self) -> DataFrame:
        return self._files.selectExpr("*", "0L AS start", "length AS stop")

    def small_files(self) -> DataFrame:
        return self.whole_files().filter("kind IS NULL")

    def slabs(self) -> DataFrame:
        large_df = self._files.filter("kind = 'large'")
        chunk_size = large_files.SLAB_BYTES
        chunks = large_df.selectExpr(
            "*", f"explode(sequence(0, (length - 1) div {chunk_size})) AS slab"
        )
        return chunks.selectExpr(
            "*",
            f"slab * {chunk_size} AS start",
            f"least((slab + 1) * {chunk_size}, length) AS stop",
        )

    def inflated(self) -> DataFrame:
        compressed_files = self._files.filter("kind = 'packed'").repartition(
            self._n_tasks, "file_id"
        )
        return storage.stash(
            file_tree.split_into_chunks(compressed_files, large_files.SLAB_BYTES)
        )

    def load(self, ranges: DataFrame) -> DataFrame:
        """Distribute byte ranges round-robin across partitions, then read them on the executors."""
        partition_id = expr(
            f"int((file_id + start div {large_files.SLAB_BYTES}) % {self._n_tasks})"
        )
        return file_tree.read_ranges(
            ranges.repartitionById(self._n_tasks, partition_id)
        )


def _split_large_files(files: DataFrame) -> list[DataFrame]:
    """Return a table's small files and, if it has large files, their chunks, materialized for parallel reads."""
    is_large = length("file_bytes") > large_files.LARGE_FILE_BYTES
    chunks = storage.stash(
        file_tree.split_into_chunks(files.filter(is_large), large_files.SLAB_BYTES)
    )
    return (
        [files]
        if chunks.isEmpty()
        else [files.filter(~is_large | isnull("file_bytes")), chunks]
    )


def _read_parquet(spark: SparkSession, path: str, like: str) -> DataFrame:
    _require_path(spark, path)
    return spark.read.schema(SCHEMAS[like]).parquet(storage.escape_glob(path))


def _read_with_inferred_schema(
    spark: SparkSession, path: str, check_all_files: bool = False
) -> DataFrame:
    _require_path(spark, path)
    try:
        return spark.read.parquet(
            storage.escape_glob(path), mergeSchema=check_all_files
        )
    except (PySparkException, Py4JJavaError) as error:
        if not any(
            condition in str(error)
            for condition in ("CANNOT_READ_FILE_FOOTER", "UNABLE_TO_INFER_SCHEMA")
        ):
            raise
        raise ValueError(f"not a readable Parquet table: {path}") from error


def _require_columns(
    table: DataFrame, required_columns: Iterable[str], path: str
) -> DataFrame:
    if missing := [name for name in required_columns if name not in table.columns]:
        raise ValueError(f"the table {path} lacks {', '.join(missing)}")
    return table


def _require_path(spark: SparkSession, path: str) -> None:
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"input not found: {path}")
