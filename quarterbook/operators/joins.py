"""Equi-joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from quarterbook.operators.sizing import (
    get_broadcast_threshold,
    fits_broadcast,
    measure_size_bytes,
    get_shuffle_partitions,
)
from quarterbook.storage import materialize

# Upper bound on the number of hot keys, regardless of data size.
MAX_HOT_KEYS = 5_000

# A key with fewer rows than this cannot cause a straggler task, however large its share of the data.
MIN_HOT_ROWS = 200


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    costly_rows: bool = False,
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a lookup table that has few rows per key.

    The lookup is broadcast only when its estimated or, failing that, measured size is within
    ``spark.sql.autoBroadcastJoinThreshold``. Otherwise, hot keys are salted. AQE skew join handling
    is not sufficient because it skips joins whose lookup side ends in an aggregation.

    ``how`` is inner, left, left_semi or left_anti. With ``null_safe``, null keys match each other.
    Salting scans ``df`` twice; set ``costly_rows`` to materialize it first when salting is needed.
    """
    threshold = get_broadcast_threshold(df.sparkSession)
    can_broadcast = fits_broadcast(lookup)
    if threshold > 0 and not can_broadcast:
        lookup = materialize(lookup)
        can_broadcast = measure_size_bytes(lookup) <= threshold
    if can_broadcast:
        return equi_join(df, broadcast(lookup), on, how, null_safe)
    return salted_join(
        materialize(df) if costly_rows else df, lookup, on, how, null_safe
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Run a shuffle join, salting hot keys to distribute their rows evenly across all partitions.

    Only lookup rows for hot keys are replicated; with no hot keys this is a plain join. The salt is
    derived from a row's IDs and its input partition. This also spreads identical rows and does not
    depend on row order, so a retried task sends its rows to the same partitions.
    """
    if not (hot_keys := find_hot_keys(df, on)):
        return equi_join(df, lookup, on, how, null_safe)
    n_partitions = get_shuffle_partitions(df.sparkSession)
    is_hot = key_hash(df, on).isin(hot_keys)
    base_partition = pmod(key_hash(df, on), n_partitions).cast("int")
    id_hash = (
        F.hash(
            base_partition, *(name for name, dtype in df.dtypes if dtype == "bigint")
        )
        % n_partitions
    )
    salt = when(is_hot, pmod(id_hash + spark_partition_id(), n_partitions)).otherwise(
        base_partition
    )
    lookup_salts = when(is_hot, sequence(lit(0), lit(n_partitions - 1))).otherwise(
        array(base_partition)
    )
    salted = df.withColumn("_salt", salt).repartitionById(n_partitions, "_salt")
    replicated = lookup.withColumn("_copy", explode(lookup_salts)).repartitionById(
        n_partitions, "_copy"
    )
    return _join(
        salted, replicated.hint("merge"), on, how, null_safe, expr("_salt = _copy")
    ).drop("_salt", "_copy")


def find_hot_keys(
    df: DataFrame, key_cols: Sequence[str], fill: float = 0.5
) -> list[int]:
    """Return the ``key_hash`` of each key, including null, with at least ``fill`` times the mean rows per partition.

    Counts are exact. A hot key must hold a minimum share of the rows, which bounds the result size.
    """
    max_keys = min(get_shuffle_partitions(df.sparkSession) / fill, MAX_HOT_KEYS)
    counts = df.groupBy(key_hash(df, key_cols).alias("key")).count()
    total_rows = counts.agg(F.sum("count")).scalar()
    hot_keys = counts.filter(
        (col("count") >= MIN_HOT_ROWS) & (col("count") * max_keys >= total_rows)
    )
    return [row.key for row in hot_keys.collect()]


def key_hash(df: DataFrame, key_cols: Sequence[str]) -> Column:
    """Hash the key columns after casting them to their types in ``df``.

    Equal values of different types hash differently, so both sides of a join must use the same types.
    """
    return xxhash64(
        *(col(name).try_cast(df.schema[name].dataType) for name in key_cols)
    )


def equi_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join on columns with the same name on both sides, preserving the left side's column order."""
    return _join(left, right, on, how, null_safe)


def _join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    null_safe: bool,
    extra_condition: Column | None = None,
) -> DataFrame:
    aliases = {name: f"_right_{name}" for name in on}
    equality_op = "<=>" if null_safe else "="
    keys_match = expr(
        " AND ".join(
            f"`{name}` {equality_op} `{alias}`" for name, alias in aliases.items()
        )
    )
    joined = left.join(
        right.withColumnsRenamed(aliases),
        keys_match if extra_condition is None else keys_match & extra_condition,
        how,
    )
    return joined.drop(*aliases.values())
