"""Aggregate expenses by state and operator category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, expr, when

from quarterbook.functions.money import AMOUNT_TYPE, rounded_ratio, sum_or_zero
from quarterbook.functions.periods import PERIOD_COLUMNS
from quarterbook.functions.text import UNKNOWN_STATE, state_or_unknown
from quarterbook.operators.facts import filter_valid_quarters, compute_registered_totals
from quarterbook.operators.joins import equi_join
from quarterbook.operators.rows import top_k


def state_mean_per_entity(
    ledger: DataFrame, entities: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top k states by total expenses, with the mean per operator."""
    top_states = _rank_registered_states(ledger, entities, k)
    return top_states.withColumn("mean", rounded_ratio("total", "n_entities")).drop(
        "n_rows"
    )


def rank_states_with_row_mean(
    ledger: DataFrame, entities: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top k states by total expenses, with the mean per ledger row."""
    top_states = _rank_registered_states(ledger, entities, k)
    return top_states.withColumn(
        "mean", rounded_ratio("total", "n_rows").cast(AMOUNT_TYPE)
    ).drop("n_rows")


def compute_state_totals(ledger: DataFrame, *group_by: str) -> DataFrame:
    """Sum expenses by the ledger's own ``state_code`` and any ``group_by`` columns."""
    return ledger.groupBy(*group_by, "state_code").agg(sum_or_zero().alias("total"))


def rank_states_by_year(state_totals: DataFrame, k: int = 5) -> DataFrame:
    """Return each year's top k known states from ``compute_state_totals``, with the total across all states."""
    yearly_totals = state_totals.groupBy("ref_year").agg(
        sum_or_zero("total").alias("year_total")
    )
    ranked = top_k(
        state_totals.filter(_is_known_state()), _total_sort_order(), k, ["ref_year"]
    )
    return ranked.join(yearly_totals, "ref_year").select(
        "ref_year", "rank_no", "state_code", "total", "year_total"
    )


def build_overview(state_totals: DataFrame, k: int = 5) -> DataFrame:
    """Summarize ``compute_state_totals`` output as one row with the grand ``total`` and a sorted ``top_states`` array."""
    ranked = top_k(state_totals.filter(_is_known_state()), _total_sort_order(), k)
    top_states = ranked.selectExpr(
        "sort_array(collect_list(struct(rank_no, state_code, total)))"
    ).scalar()
    return state_totals.agg(sum_or_zero("total").alias("total")).withColumn(
        "top_states", top_states
    )


def roll_up_by_state_and_category(ledger: DataFrame, entities: DataFrame) -> DataFrame:
    """Compute yearly totals by state and category, by each alone, and overall; ``grain`` labels the level."""
    grouping_sets = [["state_code", "category"], ["state_code"], ["category"], []]
    grain_sql = "elt(grouping(state_code) * 2 + grouping(category) + 1, 'state_category', 'state', 'category', 'all')"
    return (
        compute_registered_totals(ledger, entities, ["ref_year"])
        .groupingSets(
            [["ref_year", *keys] for keys in grouping_sets],
            "ref_year",
            "state_code",
            "category",
        )
        .agg(
            expr(f"{grain_sql} AS grain"),
            sum_or_zero("total").alias("total"),
            expr("count(*) AS n_entities"),
        )
        .select("ref_year", "grain", "state_code", "category", "total", "n_entities")
        .withColumn("mean", rounded_ratio("total", "n_entities"))
    )


def rank_entities_per_state(
    ledger: DataFrame, entities: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top k operators by expenses per state and year, with their share of the state total."""
    market_keys = ["ref_year", "state_code"]
    yearly_totals = compute_registered_totals(ledger, entities, ["ref_year"])
    state_totals = yearly_totals.groupBy(*market_keys).agg(
        sum_or_zero("total").alias("state_total")
    )
    top_entities = top_k(yearly_totals, [desc("total"), "entity_id"], k, market_keys)
    share_pct = when(
        col("state_total") > 0, rounded_ratio(col("total") * 100, "state_total")
    )
    return equi_join(top_entities, state_totals, market_keys, null_safe=True).select(
        *market_keys,
        "rank_no",
        "entity_id",
        "legal_name",
        "total",
        share_pct.alias("share_pct"),
    )


def compute_market_concentration(ledger: DataFrame, entities: DataFrame) -> DataFrame:
    """Compute the Herfindahl-Hirschman index (HHI) and the top five operators' share per state and quarter."""
    market_keys = [*PERIOD_COLUMNS, "state_code"]
    totals = compute_registered_totals(
        filter_valid_quarters(ledger), entities, PERIOD_COLUMNS
    )
    positive_totals = totals.filter("total > 0").withColumn(
        "state_code", state_or_unknown()
    )
    market_stats = positive_totals.groupBy(*market_keys).agg(
        expr("count(*) AS n_entities"),
        sum_or_zero("total").alias("total"),
        expr("sum(pow(total, 2)) AS squares"),
    )
    top5_totals = (
        top_k(positive_totals, [desc("total")], 5, market_keys)
        .groupBy(*market_keys)
        .agg(sum_or_zero("total").alias("top"))
    )
    return market_stats.join(top5_totals, market_keys).selectExpr(
        *market_keys,
        "n_entities",
        "total",
        "squares / pow(total, 2) AS hhi",
        "double(top) / double(total) AS top5_share",
    )


def _rank_registered_states(
    ledger: DataFrame, entities: DataFrame, k: int
) -> DataFrame:
    state_totals = (
        compute_registered_totals(ledger, entities)
        .groupBy("state_code")
        .agg(
            sum_or_zero("total").alias("total"),
            expr("count(*) AS n_entities"),
            expr("sum(n_rows) AS n_rows"),
        )
    )
    return top_k(state_totals, _total_sort_order(), k).select(
        "rank_no", "state_code", "total", "n_entities", "n_rows"
    )


def _is_known_state() -> Column:
    return col("state_code") != UNKNOWN_STATE


def _total_sort_order() -> list[Column]:
    return [desc("total"), asc_nulls_last("state_code")]
