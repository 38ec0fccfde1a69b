"""Growth, regional and market analytics queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators import accounts, growth, market, regions
from quarterbook.plans.inputs import load_entities, ledger, lines
from quarterbook.sources.statements import parse_lines


def top_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five company names whose expenses grew most from the first to the third quarter of 2025."""
    return growth.top_growth(
        ledger(spark, data_dir), load_entities(spark, data_dir, "legal_name")
    )


def top_growth_folded_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five company names by expense growth per year, ignoring case and accents."""
    return growth.rank_top_growth_by_normalized_name(
        ledger(spark, data_dir), load_entities(spark, data_dir, "legal_name")
    )


def quarter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company name's expenses per year, quarter by quarter, with its growth."""
    return growth.pivot_quarter_totals(
        ledger(spark, data_dir), load_entities(spark, data_dir, "legal_name")
    )


def entity_growth_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute QoQ growth, YoY growth and the trailing four-quarter total per operator and quarter."""
    return growth.compute_growth_series(ledger(spark, data_dir))


def filing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the quarters with no filing after each operator's first reported quarter."""
    return growth.find_filing_gaps(ledger(spark, data_dir))


def state_mean_per_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five states by total expenses, with the mean per operator."""
    return regions.state_mean_per_entity(
        ledger(spark, data_dir), load_entities(spark, data_dir, "state_code")
    )


def state_mean_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five states by total expenses, with the mean per ledger row."""
    return regions.rank_states_with_row_mean(
        ledger(spark, data_dir), load_entities(spark, data_dir, "state_code")
    )


def state_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly expenses, operator counts and means by state and category, with all subtotals."""
    operators = load_entities(spark, data_dir, "state_code", "category")
    return regions.roll_up_by_state_and_category(ledger(spark, data_dir), operators)


def top_entities_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five operators by expenses per state and year, with their share of the state total."""
    operators = load_entities(spark, data_dir, "state_code", "legal_name")
    return regions.rank_entities_per_state(ledger(spark, data_dir), operators)


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expense concentration (HHI and top-five share) per state and quarter."""
    return regions.compute_market_concentration(
        ledger(spark, data_dir), load_entities(spark, data_dir, "state_code")
    )


def market_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean expenses per operator and per ledger row for each quarter, pooled across years."""
    return market.compute_market_means(ledger(spark, data_dir))


def compare_to_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return operators whose expenses exceed the per-operator mean for the same year and quarter."""
    return market.compare_to_market(ledger(spark, data_dir))


def above_market_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count operators whose expenses exceed the per-operator mean in at least two quarters."""
    return market.above_market_by_quarter(ledger(spark, data_dir))


def above_market_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count operators with at least two ledger rows above the per-row mean for their quarter."""
    return market.count_above_market_by_row(ledger(spark, data_dir))


def above_market_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive quarters in which an operator's expenses exceed the market mean."""
    return market.find_above_market_streaks(ledger(spark, data_dir))


def peer_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each operator's yearly expense percentile within its category, with the exact peer median."""
    return market.compute_peer_percentiles(
        ledger(spark, data_dir), load_entities(spark, data_dir, "category")
    )


def claims_ratio(
    spark: SparkSession, data_dir: str, premium_code: str = accounts.PREMIUM_CODE
) -> DataFrame:
    """Compute the claims-to-premium ratio per operator and quarter, along with the market ratio."""
    return accounts.claims_ratio(parse_lines(lines(spark, data_dir)), premium_code)
