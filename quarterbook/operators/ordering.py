"""Skew-tolerant window calculations for groups of any size.

A window sends each group to a single task, which fails when the group is the whole table or its
largest operator. This module splits rows into evenly sized range partitions instead. Each partition
is processed independently, and one summary row per partition and group propagates results across them.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, count, expr, last, row_number

from quarterbook.operators.joins import equi_join, find_hot_keys, key_hash
from quarterbook.storage import materialize


def number_rows(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
    count_name: str | None = None,
    only: DataFrame | None = None,
) -> DataFrame:
    """Add consecutive row numbers starting at 1, globally or within each group.

    ``order_by`` should have no ties. If set, ``count_name`` adds a column with the group size.
    ``only`` is a DataFrame of group keys to keep; filtering on it adds no extra shuffle of ``df``.
    Hot keys are range-partitioned, and all other groups are numbered with a window function.
    """
    if not within:
        return _number_in_range_partitions(df, output_col, order_by, within, count_name)
    hot_keys = find_hot_keys(df, within, fill=1)
    is_hot = key_hash(df, within).isin(hot_keys)
    non_skewed = df.filter(~is_hot)
    skewed = df.filter(is_hot)
    if only is not None:
        non_skewed = equi_join(non_skewed, only, within, "left_semi")
        hot_keys = [
            row[0]
            for row in only.filter(is_hot)
            .select(_group_id(within))
            .distinct()
            .collect()
        ]
        skewed = skewed.filter(_group_id(within).isin(hot_keys))
    numbered = _number_in_window(non_skewed, output_col, order_by, within, count_name)
    return (
        numbered.unionByName(
            _number_in_range_partitions(
                skewed, output_col, order_by, within, count_name
            )
        )
        if hot_keys
        else numbered
    )


def with_previous(
    df: DataFrame,
    value_col: str,
    output_col: str,
    order_by: Sequence[Column | str],
    within: Sequence[str],
) -> DataFrame:
    """Add ``output_col`` with the last non-null ``value_col`` from the preceding rows in the group."""
    partitioned = _range_partition_and_sort(df, [*within, *order_by])
    last_non_null = expr(
        f"max_by(`{value_col}`, if(`{value_col}` IS NULL, NULL, _place)) AS _closing"
    )
    last_values = partitioned.groupBy("_slice", *within).agg(last_non_null)
    carried_forward = last_values.select(
        "_slice",
        *within,
        _previous_non_null("_closing", within, "_slice").alias("_carried"),
    )
    with_local_previous = partitioned.withColumn(
        output_col, _previous_non_null(value_col, ["_slice", *within], "_place")
    )
    return (
        equi_join(
            with_local_previous,
            carried_forward.filter("_carried IS NOT NULL"),
            ["_slice", *within],
            "left",
            True,
        )
        .withColumn(output_col, coalesce(output_col, "_carried"))
        .drop("_slice", "_place", "_carried")
    )


def _number_in_window(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    within: Sequence[str],
    count_name: str | None,
) -> DataFrame:
    window = Window.partitionBy(*within).orderBy(*order_by)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count_exprs = (
        [count("*").over(unbounded_window).alias(count_name)] if count_name else []
    )
    return df.select(
        "*", *count_exprs, row_number().over(window).cast("bigint").alias(output_col)
    )


def _number_in_range_partitions(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    within: Sequence[str],
    count_name: str | None,
) -> DataFrame:
    """Number range-partitioned rows using an offset for each (partition, group) pair.

    There are fewer pairs than partitions plus hot keys, so the offsets can be inlined in the plan
    as literals. This avoids another shuffle and preserves row order.
    """
    partitioned = _range_partition_and_sort(df, [*within, *order_by]).withColumn(
        "_group", _group_id(within)
    )
    partition_stats = sorted(
        partitioned.groupBy("_slice", "_group")
        .agg(count("*"), F.min("_place"))
        .collect()
    )
    group_sizes = Counter()
    offsets = defaultdict(dict)
    for partition_id, group_id, n_rows, first_position in partition_stats:
        offsets[partition_id][group_id] = group_sizes[group_id] - first_position
        group_sizes[group_id] += n_rows
    offsets_sql = ", ".join(
        _build_map_sql(offsets[partition_id])
        for partition_id in range(max(offsets, default=0) + 1)
    )
    count_exprs = (
        [f"{_build_map_sql(group_sizes)}[_group] AS `{count_name}`"]
        if count_name
        else []
    )
    numbered = partitioned.selectExpr(
        "*",
        *count_exprs,
        f"_place + array({offsets_sql})[_slice][_group] + 1 AS `{output_col}`",
    )
    return numbered.drop("_slice", "_place", "_group")


def _group_id(within: Sequence[str]) -> Column:
    """Encode the group key as a single string that needs no SQL escaping."""
    return concat_ws(
        ".", *(expr(f"coalesce(hex(string(`{name}`)), 'null')") for name in within)
    )


def _build_map_sql(values_by_group: Mapping[str, int]) -> str:
    return "map({})".format(
        ", ".join(
            f"'{group_id}', {value}L"
            for group_id, value in (values_by_group or {"": 0}).items()
        )
    )


def _previous_non_null(value_col: str, within: Sequence[str], order_by: str) -> Column:
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return last(value_col, ignorenulls=True).over(preceding_window)


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort rows, adding ``_slice`` (partition ID) and ``_place`` (consecutive per partition).

    Range boundaries are sampled and can change on recomputation, so the result is materialized.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        ordered.selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _place",
        )
    )
