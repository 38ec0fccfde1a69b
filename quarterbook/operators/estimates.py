"""Single-pass estimates using fixed-size sketches, and deterministic audit sampling."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    hll_union_agg,
    lit,
    row_number,
    spark_partition_id,
)

from quarterbook.functions.money import AMOUNT_TYPE
from quarterbook.functions.periods import PERIOD_COLUMNS
from quarterbook.functions.text import contains_keyword, state_or_unknown
from quarterbook.operators.facts import filter_keyed_rows
from quarterbook.operators.joins import lookup_join

# 2^14 registers give a relative standard error of 0.8 percent.
DISTINCT_SKETCH_BITS = 14
# At this size the rank error of a quantile is below 0.0004 with 99 percent confidence.
QUANTILE_SKETCH_SIZE = 8192
# Tracking this many labels bounds the count error at 3.5 / 16384 of the total row count.
MAX_TRACKED_LABELS = 10_000
# Per-task sketches are first merged into this many buckets to avoid merging them all in a single task.
MERGE_BUCKETS = 256
# Each stratum is split into 2^12 hash ranges.
SAMPLE_RANGE_BITS = 12


def approx_entities_per_state(ledger: DataFrame) -> DataFrame:
    """Estimate distinct operators per state and year, and across all years by merging the HLL sketches."""
    yearly = (
        filter_keyed_rows(ledger)
        .groupBy(state_or_unknown().alias("state_code"), "ref_year")
        .agg(hll_sketch_agg("entity_id", DISTINCT_SKETCH_BITS).alias("sketch"))
    )
    merged = yearly.groupingSets(
        [["state_code", "ref_year"], ["state_code"]], "state_code", "ref_year"
    ).agg(hll_union_agg("sketch").alias("sketch"))
    # After a union, the estimate uses only the sketch's registers, making it independent of row order.
    return merged.selectExpr(
        "state_code",
        "ref_year",
        "hll_sketch_estimate(hll_union(sketch, sketch)) AS n_entities",
    )


def approx_amount_quantiles(
    ledger: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of each period's positive amounts.

    The sketch stores integer cents, so every result is an amount that occurs in the data.
    """
    sketch_sql = (
        f"kll_sketch_agg_bigint(bigint(amount * 100), {QUANTILE_SKETCH_SIZE}) AS sketch"
    )
    stack_args = ", ".join(
        f"{pct:d}, kll_sketch_get_quantile_bigint(sketch, {pct / 100}D)"
        for pct in percentiles
    )
    return (
        ledger.filter("amount > 0")
        .withColumn("_branch", _merge_bucket_id())
        .groupBy(*PERIOD_COLUMNS, "_branch")
        .agg(expr("count(*) AS n_rows"), expr(sketch_sql))
        .groupBy(*PERIOD_COLUMNS)
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("kll_merge_agg_bigint(sketch) AS sketch"),
        )
        .selectExpr(
            *PERIOD_COLUMNS,
            "n_rows",
            f"stack({len(percentiles)}, {stack_args}) AS (pct, cents)",
        )
        .selectExpr(
            *PERIOD_COLUMNS,
            "pct",
            "n_rows",
            f"cast(cents * 0.01 AS {AMOUNT_TYPE}) AS amount",
        )
    )


def approx_frequent_descriptions(
    lines: DataFrame, min_share: float = 0.0045
) -> DataFrame:
    """Return account descriptions with an estimated share of at least ``min_share``, flagging claims."""
    sketch_sql = f"approx_top_k_accumulate(upper(trim(descricao)), {MAX_TRACKED_LABELS}) AS sketch"
    top_k_sql = f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})) AS (description, n_rows)"
    return (
        lines.filter("descricao IS NOT NULL")
        .withColumns({"_branch": _merge_bucket_id(), "_root": lit(0)})
        .groupBy("_root", "_branch")
        .agg(expr("count(*) AS n_lines"), expr(sketch_sql))
        .groupBy("_root")
        .agg(
            expr("sum(n_lines) AS n_lines"),
            expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_LABELS}) AS sketch"),
        )
        .selectExpr("n_lines", top_k_sql)
        .filter(col("n_rows") >= col("n_lines") * min_share)
        .select(
            "description", "n_rows", contains_keyword("description").alias("is_claims")
        )
    )


def audit_sample(ledger: DataFrame, one_in_n: int = 100, seed: int = 0) -> DataFrame:
    """Return a stratified sample of exactly ``ceil(row count / one_in_n)`` rows per period.

    Selects the rows with the lowest hashed IDs without sorting a whole period. Row counts per hash
    range identify the ranges that contribute to the sample, and only those are ranked, each separately.
    """
    hashed = ledger.selectExpr("*", f"xxhash64({seed:d}L, row_id) AS _draw")
    bucketed = hashed.selectExpr(
        "*", f"shiftright(_draw, {64 - SAMPLE_RANGE_BITS}) AS _range"
    )
    stratum = Window.partitionBy(*PERIOD_COLUMNS)
    range_quotas = (
        bucketed.groupBy(*PERIOD_COLUMNS, "_range")
        .count()
        .withColumns(
            {
                "stratum_rows": F.sum("count").over(stratum),
                "_through": F.sum("count").over(stratum.orderBy("_range")),
            }
        )
        .selectExpr(
            *PERIOD_COLUMNS,
            "_range",
            "stratum_rows",
            f"(stratum_rows - 1) div {one_in_n:d} + 1 - (_through - count) AS _places",
        )
        .filter("_places > 0")
    )
    rank = row_number().over(
        Window.partitionBy(*PERIOD_COLUMNS, "_range").orderBy("_draw", "row_id")
    )
    sampled = (
        lookup_join(bucketed, range_quotas, [*PERIOD_COLUMNS, "_range"])
        .withColumn("_place", rank)
        .filter("_place <= _places")
    )
    return sampled.select(*ledger.columns, "stratum_rows")


def _merge_bucket_id() -> Column:
    return spark_partition_id() % MERGE_BUCKETS
