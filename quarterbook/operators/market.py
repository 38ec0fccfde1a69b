"""Benchmark operators against the market mean and their peers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, row_number

from quarterbook.functions.money import AMOUNT_TYPE, rounded_ratio, sum_or_zero
from quarterbook.functions.periods import (
    PERIOD_COLUMNS,
    quarter_index,
    start_date_from_index,
)
from quarterbook.operators.facts import (
    aggregate_entity_totals,
    filter_keyed_rows,
    compute_quarterly_totals,
    compute_registered_totals,
)
from quarterbook.operators.joins import lookup_join
from quarterbook.operators.ordering import number_rows
from quarterbook.operators.sizing import fits_broadcast
from quarterbook.storage import materialize

POOLED_QUARTER = ("ref_quarter",)


def compute_market_means(
    ledger: DataFrame, period: Sequence[str] = POOLED_QUARTER
) -> DataFrame:
    """Compute the mean operator total and the mean ledger row amount for each period."""
    return (
        aggregate_entity_totals(ledger, period)
        .groupBy(*period)
        .agg(
            sum_or_zero("total").alias("total"),
            expr("sum(n_rows) AS n_rows"),
            expr("count(*) AS n_entities"),
        )
        .withColumns(
            {
                "mean_of_totals": rounded_ratio("total", "n_entities"),
                "mean_of_rows": rounded_ratio("total", "n_rows").cast(AMOUNT_TYPE),
            }
        )
    )


def filter_above_market(totals: DataFrame, period: Sequence[str]) -> DataFrame:
    """Return rows whose ``total`` is strictly above the mean for their period.

    Uses a join because a window would send each period to a single task. The comparison multiplies
    instead of dividing to stay exact. The output includes ``market_total`` and ``market_size``.
    """
    market_stats = totals.groupBy(*period).agg(
        sum_or_zero("total").alias("market_total"), expr("count(*) AS market_size")
    )
    return lookup_join(totals, market_stats, period).filter(
        "total * market_size > market_total"
    )


def compare_to_market(ledger: DataFrame) -> DataFrame:
    """Return operator totals that exceed the mean operator total for their period, along with that mean."""
    totals = _prepare_totals_for_reuse(aggregate_entity_totals(ledger, PERIOD_COLUMNS))
    market_mean = rounded_ratio("market_total", "market_size").alias("market_mean")
    return filter_above_market(totals, PERIOD_COLUMNS).select(
        "entity_id", *PERIOD_COLUMNS, "total", market_mean
    )


def above_market_by_quarter(
    ledger: DataFrame, min_periods: int = 2, period: Sequence[str] = POOLED_QUARTER
) -> DataFrame:
    """Count operators whose total exceeds the mean operator total in at least ``min_periods`` periods."""
    return _count_recurring(
        filter_above_market(
            _prepare_totals_for_reuse(aggregate_entity_totals(ledger, period)), period
        ),
        min_periods,
    )


def count_above_market_by_row(
    ledger: DataFrame, min_rows: int = 2, period: Sequence[str] = POOLED_QUARTER
) -> DataFrame:
    """Count operators with at least ``min_rows`` rows above the mean row amount for their period."""
    amounts = filter_keyed_rows(ledger).selectExpr(
        "entity_id", *period, "coalesce(amount, 0.00) AS total"
    )
    return _count_recurring(filter_above_market(amounts, period), min_rows)


def find_above_market_by_year(
    quarterly_totals: DataFrame, min_quarters: int = 2
) -> DataFrame:
    """Find operators above the market mean in at least ``min_quarters`` quarters of a year."""
    return (
        filter_above_market(quarterly_totals, PERIOD_COLUMNS)
        .groupBy("entity_id", "ref_year")
        .agg(
            expr("cast(count(*) AS int) AS n_hits"),
            sum_or_zero("total").alias("hit_total"),
        )
        .filter(col("n_hits") >= min_quarters)
    )


def find_above_market_streaks(ledger: DataFrame, min_quarters: int = 2) -> DataFrame:
    """Find streaks of consecutive calendar quarters in which an operator is above the market mean."""
    totals = _prepare_totals_for_reuse(compute_quarterly_totals(ledger))
    above_market = filter_above_market(totals, PERIOD_COLUMNS).select(
        "entity_id", quarter_index().alias("index"), "total"
    )
    # Gaps and islands: the quarter index minus the row number is constant within a streak.
    streak_id = col("index") - row_number().over(
        Window.partitionBy("entity_id").orderBy("index")
    )
    return (
        above_market.withColumn("streak", streak_id)
        .groupBy("entity_id", "streak")
        .agg(
            start_date_from_index(F.min("index")).alias("first_start"),
            start_date_from_index(F.max("index")).alias("last_start"),
            expr("cast(count(*) AS int) AS n_quarters"),
            sum_or_zero("total").alias("total"),
        )
        .filter(col("n_quarters") >= min_quarters)
        .drop("streak")
    )


def compute_peer_percentiles(ledger: DataFrame, entities: DataFrame) -> DataFrame:
    """Compute the percent rank of each operator's yearly total within its category, and the exact peer median."""
    peer_keys = ["ref_year", "category"]
    yearly_totals = compute_registered_totals(ledger, entities, ["ref_year"]).select(
        "entity_id", *peer_keys, "total"
    )
    ranked = materialize(
        number_rows(
            materialize(yearly_totals),
            "place",
            ["total", "entity_id"],
            peer_keys,
            "n_peers",
        )
    )
    ties = (
        ranked.groupBy(*peer_keys, "total")
        .agg(expr("min(place) AS shared_place"), expr("count(*) AS n_tied"))
        .filter("n_tied > 1")
    )
    medians = (
        ranked.filter("2 * place BETWEEN n_peers AND n_peers + 2")
        .groupBy(*peer_keys)
        .agg(rounded_ratio(sum_or_zero("total"), count("*")).alias("peer_median"))
    )
    ranked_with_ties = lookup_join(
        ranked, ties, [*peer_keys, "total"], "left", null_safe=True
    )
    percent_rank_sql = (
        "(coalesce(shared_place, place) - 1) / greatest(n_peers - 1, 1) AS share_below"
    )
    return lookup_join(ranked_with_ties, medians, peer_keys, null_safe=True).selectExpr(
        "entity_id", *peer_keys, "total", "n_peers", percent_rank_sql, "peer_median"
    )


def _prepare_totals_for_reuse(totals: DataFrame) -> DataFrame:
    """Materialize large totals to avoid a second ledger scan. Broadcastable totals share an exchange with their means."""
    return totals if fits_broadcast(totals) else materialize(totals)


def _count_recurring(df: DataFrame, min_occurrences: int) -> DataFrame:
    return (
        df.groupBy("entity_id")
        .count()
        .filter(col("count") >= min_occurrences)
        .selectExpr("count(*) AS n_entities")
    )
