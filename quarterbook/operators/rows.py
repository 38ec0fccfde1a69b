"""Generic row and column transformations used by the domain code."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    explode,
    max_by,
    min_by,
    row_number,
    struct,
)


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns without re-evaluating them at each downstream reference.

    Predicate pushdown inlines a projected expression at every reference in a filter. Spark cannot
    push such a filter below a generator, and a single-row generator still supports whole-stage codegen.
    """
    for name, expr in columns.items():
        df = df.withColumn(name, explode(array(expr)))
    return df


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row. Map-side aggregation prevents skew from hot keys."""
    return _keep_one(df, keys, order_by, min_by)


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the last row. See ``keep_first``."""
    return _keep_one(df, keys, order_by, max_by)


def _keep_one(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], agg_func
) -> DataFrame:
    value_struct = struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(agg_func(value_struct, struct(*order_by)).alias("_row"))
        .select(*keys, "_row.*")
    )


def top_k(
    df: DataFrame, order_by: Sequence[Column | str], k: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top k rows, globally or per group, numbered by ``rank_no``.

    In both cases Spark applies a limit before the shuffle, so at most k rows per task and group
    reach the final ranking.
    """
    rank = row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    if within:
        return df.withColumn("rank_no", rank).filter(col("rank_no") <= k)
    return df.orderBy(*order_by).limit(k).withColumn("rank_no", rank)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def project_with_defaults(
    df: DataFrame,
    column_names: Sequence[str],
    defaults: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Select the given columns. Missing columns use their default, or are omitted if they have none."""
    available_cols = {
        **(defaults or {}),
        **{name: df[name] for name in df.columns if name in column_names},
    }
    return df.select(
        *(
            available_cols[name].alias(name)
            for name in column_names
            if name in available_cols
        )
    )
