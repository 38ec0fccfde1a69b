"""Writers for the datasets in a job's output directory."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from datetime import datetime, timezone
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, md5, when

from quarterbook import storage
from quarterbook.functions.periods import QUARTERS

T = TypeVar("T")

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Keeps each part file of a text export small enough to open in a spreadsheet.
RECORDS_PER_FILE = 250_000

# Values are quoted only when needed and never trimmed; nulls and empty strings both become empty fields.
DELIMITED_FORMAT = {
    "sep": ";",
    "escape": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

PERIOD_PARTITIONS = ("ref_year", "quarter_key")

# Each open file buffers a row group. At this many partitions, a task falls back to sorting its remaining rows.
MAX_OPEN_FILES = 4

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


class Outputs:
    """A job's output directory, with one subdirectory of part files per named dataset.

    Datasets are written to ``_staging`` and published only when complete, so an interrupted job
    never leaves a partial dataset. The replaced version is kept under ``_previous``.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str | None, label: str = "job"
    ) -> None:
        self.spark = spark
        self.folder = storage.resolve_output_folder(spark, output_dir, label)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def has(self, name: str) -> bool:
        return storage.exists(self.spark, self.path(name))

    def read_table(self, name: str, schema_df: DataFrame | None = None) -> DataFrame:
        """Read a stored table. Passing ``schema_df`` skips the schema inference job and supports empty tables."""
        if not self.has(name):
            raise FileNotFoundError(f"no complete output at {self.path(name)}")
        path = storage.escape_glob(self.path(name))
        if schema_df is None:
            return self.spark.read.parquet(path)
        return self.spark.read.schema(schema_df.schema).parquet(path)

    def write_table(self, name: str, df: DataFrame, *partition_cols: str) -> DataFrame:
        """Write a DataFrame as Parquet and return the stored table."""
        with self._publishing(name) as path, (
            _enable_concurrent_writers(self.spark) if partition_cols else nullcontext()
        ):
            df.write.parquet(path, partitionBy=list(partition_cols) or None)
        return self.read_table(name, df)

    def write_periods(
        self, name: str, facts_df: DataFrame, keep_others: bool = False
    ) -> DataFrame:
        """Write facts partitioned by period and return the full stored table.

        With ``keep_others``, only the partitions present in ``facts_df`` are overwritten. Each task
        writes its own rows, since repartitioning by period would send a large period to one task.
        Rows are sorted by ``entity_id`` so that queries for one operator can skip most of each file.
        """
        quarter = col("ref_quarter")
        # Nonstandard labels are unsafe directory names: they may be empty, very long, or differ only in case.
        quarter_key = when(quarter.isin(*QUARTERS), quarter).otherwise(
            concat(lit("other-"), md5(quarter))
        )
        keyed_df = facts_df.withColumn("quarter_key", quarter_key)
        writer = keyed_df.sortWithinPartitions(
            *PERIOD_PARTITIONS, "entity_id"
        ).write.partitionBy(*PERIOD_PARTITIONS)
        with self._publishing(
            name, depth=len(PERIOD_PARTITIONS) if keep_others and self.has(name) else 0
        ) as path:
            writer.parquet(path)
        return self.read_table(name, keyed_df).select(*facts_df.columns)

    def write_delimited(
        self,
        name: str,
        df: DataFrame,
        headers: Mapping[str, str],
        compression: str = "none",
    ) -> None:
        """Write the columns in ``headers`` as semicolon-delimited UTF-8, preserving row order.

        Every part file starts with a byte-order mark and the header, so it can be opened on its own.
        """
        first, *rest = headers.values()
        writer = (
            df.selectExpr(*headers)
            .toDF(BYTE_ORDER_MARK + first, *rest)
            .write.options(**DELIMITED_FORMAT)
        )
        with self._publishing(name) as path:
            writer.option("maxRecordsPerFile", RECORDS_PER_FILE).csv(
                path, header=True, compression=compression
            )

    def export(self, name: str, df: DataFrame, headers: Mapping[str, str]) -> None:
        """Write ``<name>_csv`` and its compressed copy ``<name>_csv_gz``."""
        run_concurrently(
            lambda: self.write_delimited(f"{name}_csv", df, headers),
            lambda: self.write_delimited(
                f"{name}_csv_gz", df, headers, compression="gzip"
            ),
        )

    def write_lines(self, name: str, df: DataFrame, column: str) -> None:
        """Write one text column as UTF-8, each value followed by a line feed."""
        with self._publishing(name) as path:
            df.select(column).write.text(path)

    def write_json(self, name: str, df: DataFrame) -> DataFrame:
        """Write one JSON object per row and return the stored rows."""
        with self._publishing(name) as path:
            df.write.json(path, ignoreNullFields=False)
        return self.spark.read.schema(df.schema).json(
            storage.escape_glob(self.path(name))
        )

    @contextmanager
    def _publishing(self, name: str, depth: int = 0) -> Iterator[str]:
        """Yield a staging path, then publish the whole dataset or each of its partitions at ``depth``."""
        if unexpected := [
            entry
            for entry in storage.list_names(self.spark, self.path(name))
            if not _is_spark_output(entry)
        ]:
            raise FileExistsError(
                f"{self.path(name)} holds {unexpected[0]}, which no job wrote; not replacing it"
            )
        version = (
            f"{name}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        )
        staging_path = self.path(f"_staging/{version}")
        yield staging_path
        for partition in self._partitions(staging_path, depth):
            if self.has(name + partition):
                storage.move(
                    self.spark,
                    self.path(name + partition),
                    self.path(f"_previous/{version}{partition}"),
                )
            storage.move(
                self.spark, staging_path + partition, self.path(name + partition)
            )

    def _partitions(self, path: str, depth: int) -> list[str]:
        if depth == 0:
            return [""]
        names = storage.list_names(self.spark, path, "*=*")
        return [
            f"/{name}{subpath}"
            for name in names
            for subpath in self._partitions(f"{path}/{name}", depth - 1)
        ]


def run_concurrently(*write_fns: Callable[[], T]) -> list[T]:
    """Run independent writes concurrently so that straggler tasks do not leave the cluster idle.

    Waits for all writes to finish before raising the first failure, if any.
    """
    inherit_session = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(len(write_fns)) as pool:
        futures = [pool.submit(inherit_session(write_fn)) for write_fn in write_fns]
    return [future.result() for future in futures]


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Let tasks stream rows to several partitions at once instead of buffering and sorting them all first."""
    previous_limit = spark.conf.get(_OPEN_FILES_SETTING)
    spark.conf.set(_OPEN_FILES_SETTING, max(int(previous_limit), MAX_OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, previous_limit)


def _is_spark_output(entry: str) -> bool:
    return entry.startswith(("part-", "_", ".")) or "=" in entry
