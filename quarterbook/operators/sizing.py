"""Estimate DataFrame sizes for broadcast and partitioning decisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Spark creates at most one scan task per this many bytes.
MIN_SPLIT_BYTES = 4 * 1024 * 1024


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative when broadcasts are off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which Spark uses to choose broadcast joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the broadcast threshold."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def measure_size_bytes(df: DataFrame) -> int:
    """Measure in-memory size as 8 bytes per value and per row, plus the string size of variable-length values."""
    variable_length_cols = (
        name
        for name, dtype in df.dtypes
        if dtype.startswith(("string", "binary", "array", "map", "struct"))
    )
    size_exprs = [
        str(8 * (len(df.columns) + 1)),
        *(
            f"coalesce(octet_length(string(`{name}`)), 0)"
            for name in variable_length_cols
        ),
    ]
    return df.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0


def is_narrow(df: DataFrame) -> bool:
    """Return whether a scan would leave most cores idle. Always true for streams, as any micro-batch may be small."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.isStreaming or 2 * estimate_size_bytes(df) < parallelism * MIN_SPLIT_BYTES


def repartition_if_underpartitioned(
    df: DataFrame, partition_keys: Sequence[str]
) -> DataFrame:
    """Repartition a scan with low parallelism. Use before work that costs more than a shuffle."""
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism, *partition_keys)
        if is_narrow(df)
        else df
    )
