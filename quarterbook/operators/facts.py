"""Convert ledger rows to warehouse facts and compute the base aggregates for analyses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from quarterbook.functions.money import coalesce_zero, sum_or_zero
from quarterbook.functions.periods import PERIOD_COLUMNS, QUARTERS, quarter_start_date
from quarterbook.operators.ordering import number_rows
from quarterbook.operators.rows import project_with_defaults

# Default for expenses whose source has no description column.
DEFAULT_DESCRIPTION = "DESPESA GERAL"

FACT_COLUMNS = ("entity_id", *PERIOD_COLUMNS, "period_start", "amount", "description")


def filter_keyed_rows(ledger: DataFrame) -> DataFrame:
    """Keep rows with a non-null entity ID. This drops invalid keys and repeated header lines."""
    return ledger.filter("entity_id IS NOT NULL")


def filter_valid_quarters(ledger: DataFrame) -> DataFrame:
    """Keep rows with an entity ID and a valid quarter label."""
    return filter_keyed_rows(ledger).filter(col("ref_quarter").isin(*QUARTERS))


def filter_year(ledger: DataFrame, year: int) -> DataFrame:
    return ledger.filter(col("ref_year") == year)


def to_facts(ledger: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Convert rows with an entity ID to facts, adding the period start date and defaulting null amounts to 0."""
    default = lit(DEFAULT_DESCRIPTION)
    derived_cols = {"period_start": quarter_start_date(), "amount": coalesce_zero()}
    if "has_description" in ledger.columns:
        derived_cols["description"] = when(
            col("has_description"), col("description")
        ).otherwise(default)
    facts = filter_keyed_rows(ledger).withColumns(derived_cols)
    return project_with_defaults(
        facts,
        list(dict.fromkeys([*extra_cols, *FACT_COLUMNS])),
        {"description": default},
    )


def get_load_order_columns(ledger: DataFrame) -> list[str]:
    """Return the ledger's sort columns: its row ID, else its file and record number, else its fact columns."""
    sort_keys = (
        ["row_id"],
        ["expense_id"],
        ["file_id", "record_no"],
        ["source", "member", "record_no"],
    )
    fallback_cols = [name for name in FACT_COLUMNS if name in ledger.columns]
    return next(
        (sort_key for sort_key in sort_keys if set(sort_key) <= set(ledger.columns)),
        fallback_cols,
    )


def build_expenses(ledger: DataFrame) -> DataFrame:
    """Build expense facts with the surrogate key ``expense_id``, numbered from 1 in load order."""
    order_by = get_load_order_columns(ledger)
    return number_rows(to_facts(ledger, order_by), "expense_id", order_by).select(
        "expense_id", *FACT_COLUMNS
    )


def aggregate_entity_totals(
    ledger: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``total`` and ``n_rows``, grouped by operator and ``group_cols``.

    Analyses aggregate before joining to avoid skew: map-side partial aggregation reduces the
    largest operator to as few rows as any other.
    """
    return (
        filter_keyed_rows(ledger)
        .groupBy("entity_id", *group_cols)
        .agg(sum_or_zero().alias("total"), expr("count(*) AS n_rows"))
    )


def compute_quarterly_totals(ledger: DataFrame) -> DataFrame:
    """Compute one ``total`` per operator and calendar quarter, giving at most four rows per operator and year."""
    return aggregate_entity_totals(filter_valid_quarters(ledger), PERIOD_COLUMNS).drop(
        "n_rows"
    )


def compute_registered_totals(
    ledger: DataFrame, entities: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Join ``aggregate_entity_totals`` to the operator attributes, dropping unregistered operators."""
    return aggregate_entity_totals(ledger, group_cols).join(entities, "entity_id")
