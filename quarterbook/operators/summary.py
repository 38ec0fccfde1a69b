"""Summary statistics for valid expenses, grouped by legal name and state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, struct

from quarterbook.functions.moments import (
    MOMENT_COLUMNS,
    amount_moments,
    stddev_in_cents,
    with_scaled_squared_deviations,
)
from quarterbook.functions.money import AMOUNT_TYPE, rounded_ratio
from quarterbook.functions.text import UNKNOWN_STATE, state_or_unknown
from quarterbook.operators.joins import lookup_join
from quarterbook.operators.ordering import number_rows
from quarterbook.operators.validation import quality_measures, validate_rows
from quarterbook.storage import materialize

GROUP_KEYS = ("legal_name", "state_code")


def filter_summary_rows(ledger: DataFrame) -> DataFrame:
    """Return valid rows with a non-null legal name, defaulting missing states to ``UNKNOWN_STATE``."""
    return validate_rows(
        _fill_missing_state(ledger).filter("legal_name IS NOT NULL AND amount > 0")
    ).filter("is_valid")


def compute_moments_and_quality_counts(
    ledger: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Compute per-group moments and the ledger's data quality counts in a single pass."""
    validated = validate_rows(_fill_missing_state(ledger)).withColumn(
        "amount", expr("if(is_valid, amount, NULL)")
    )
    group_stats = materialize(
        validated.groupBy(*GROUP_KEYS).agg(
            *amount_moments(), struct(*quality_measures()).alias("quality")
        )
    )
    quality_counts = group_stats.select("quality.*")
    return (
        group_stats.filter("legal_name IS NOT NULL AND n_rows > 0").drop("quality"),
        quality_counts.selectExpr(
            *(f"coalesce(sum({name}), 0) AS {name}" for name in quality_counts.columns)
        ),
    )


def compute_group_moments(
    ledger: DataFrame,
    group_by: Sequence[Column | str] = (),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Compute mergeable moments per summary group, with optional additional ``group_by`` keys and ``extra`` aggregates."""
    return (
        filter_summary_rows(ledger)
        .groupBy(*group_by, *GROUP_KEYS)
        .agg(*amount_moments(), *extra)
    )


def compute_cumulative_moments(moments: DataFrame, order_by: str) -> DataFrame:
    """Compute running sums of each group's moments. Assumes the ``order_by`` column has low cardinality."""
    cumulative_window = Window.partitionBy(*GROUP_KEYS).orderBy(order_by)
    running_sums = (
        F.sum(name)
        .over(cumulative_window)
        .cast(moments.schema[name].dataType)
        .alias(name)
        for name in MOMENT_COLUMNS
    )
    return moments.select(order_by, *GROUP_KEYS, *running_sums)


def compute_group_statistics(moments: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Derive the total, mean per row, sample standard deviation and row count from moments."""
    return with_scaled_squared_deviations(moments).select(
        *GROUP_KEYS,
        "total",
        rounded_ratio("total", "n_rows").cast(AMOUNT_TYPE).alias("mean"),
        (F.round(stddev_in_cents()) / 100).alias("stddev"),
        "n_rows",
        *keep,
    )


def rank_by_total(moments: DataFrame) -> DataFrame:
    """Return statistics for all groups, ordered and numbered (``rank_no``) by descending total."""
    ranked = number_rows(moments, "rank_no", [desc("total"), *GROUP_KEYS])
    return compute_group_statistics(ranked, keep=["rank_no"])


def summarize_expenses(ledger: DataFrame) -> DataFrame:
    return rank_by_total(compute_group_moments(ledger))


def find_expense_outliers(ledger: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Return rows more than ``z_threshold`` standard deviations from their group mean."""
    group_stats = with_scaled_squared_deviations(compute_group_moments(ledger)).select(
        *GROUP_KEYS, "total", "n_rows", "scatter"
    )
    expenses_with_stats = lookup_join(
        filter_summary_rows(ledger).select("row_id", *GROUP_KEYS, "amount"),
        group_stats,
        GROUP_KEYS,
    )
    # Square both sides and avoid division so rounding does not flag a row exactly at the threshold.
    return (
        expenses_with_stats.selectExpr(
            "*", "cast((amount * n_rows - total) * 100 AS double) AS gap"
        )
        .filter(
            expr("gap * gap * (n_rows - 1)") > expr("n_rows * scatter") * z_threshold**2
        )
        .selectExpr(
            "row_id",
            *GROUP_KEYS,
            "amount",
            "gap / sqrt(scatter * n_rows / (n_rows - 1)) AS z_score",
        )
    )


def _fill_missing_state(ledger: DataFrame) -> DataFrame:
    state_code = (
        state_or_unknown() if "state_code" in ledger.columns else lit(UNKNOWN_STATE)
    )
    return ledger.withColumn("state_code", state_code)
