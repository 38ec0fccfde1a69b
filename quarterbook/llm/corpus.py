"""Corpus table access, plus key assignment and sampling helpers that are independent of partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    crc32,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from quarterbook.operators.ordering import number_rows
from quarterbook.sources.tables import table_path
from quarterbook.storage import escape_glob


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(escape_glob(table_path(data_dir, table)))


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null IDs match no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic uniform value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2**53


def bounded_sample(
    df: DataFrame, max_rows: int, key: str, n_rows: int | None = None
) -> DataFrame:
    """Sample up to ``max_rows`` rows by hashing ``key``, prefiltering so that no task sorts the full input."""
    fraction = (2 * max_rows + 50) / max(df.count() if n_rows is None else n_rows, 1)
    return df.filter(uniform(key) < fraction).orderBy(uniform(key), key).limit(max_rows)


def is_unique_key(df: DataFrame, column: str) -> bool:
    """Return whether the column has no null or duplicate values."""
    counts = df.groupBy(col(column).alias("value")).count()
    return counts.filter("value IS NULL OR count > 1").count() == 0


def with_unique_key(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``doc`` struct to avoid column name collisions, and add a unique ``key``.

    The key is ``doc_id`` unless any ID is null or duplicated. In that case it is a row number,
    ordered by ID with nulls last, so that every row is still treated as a separate document.
    """
    nested_docs = docs.select(struct("*").alias("doc"))
    if is_unique_key(docs, "doc_id"):
        return nested_docs.withColumn("key", col("doc.doc_id").cast("bigint"))
    hashed_docs = nested_docs.selectExpr(
        "doc", "xxhash64(string(doc)) AS content", "spark_partition_id() AS origin"
    )
    return number_rows(
        hashed_docs, "key", [asc_nulls_last("doc.doc_id"), "content", "origin"]
    ).select("doc", "key")
