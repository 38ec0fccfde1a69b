"""Quarterly expense growth analysis."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, collect_set, count, desc, expr

from quarterbook.functions.money import TOTAL_TYPE, percent_change, sum_or_zero
from quarterbook.functions.periods import (
    DEFAULT_YEAR,
    PERIOD_COLUMNS,
    QUARTERS,
    quarter_index,
    quarter_from_index,
    year_from_index,
)
from quarterbook.functions.text import fold_case_and_accents
from quarterbook.operators.facts import (
    filter_valid_quarters,
    filter_year,
    compute_quarterly_totals,
)
from quarterbook.operators.rows import top_k


def pivot_quarter_totals(
    ledger: DataFrame, entities: DataFrame, base: str = "1T", target: str = "3T"
) -> DataFrame:
    """Pivot quarterly totals into columns per company name and year, with growth from ``base`` to ``target``."""
    total_cols = {label: f"total_{label.lower()}" for label in QUARTERS}
    totals = _pivot_quarters(
        ledger,
        entities,
        "legal_name",
        {name: label for label, name in total_cols.items()},
    )
    return totals.drop("n_entities").withColumn(
        "growth_pct", percent_change(total_cols[base], total_cols[target])
    )


def top_growth(
    ledger: DataFrame,
    entities: DataFrame,
    year: int = DEFAULT_YEAR,
    base: str = "1T",
    target: str = "3T",
    k: int = 5,
) -> DataFrame:
    """Return the top ``k`` company names by growth between two quarters of a year."""
    filtered = filter_year(ledger, year).filter(col("ref_quarter").isin(base, target))
    ranked = top_k(
        _compute_growth(filtered, entities, "legal_name", base, target),
        _growth_sort_order("legal_name"),
        k,
    )
    return ranked.select(
        "rank_no", "legal_name", "base_total", "target_total", "growth_pct"
    )


def rank_top_growth_by_normalized_name(
    ledger: DataFrame,
    entities: DataFrame,
    base: str = "1T",
    target: str = "3T",
    k: int = 5,
) -> DataFrame:
    """Rank each year as in ``top_growth``, merging names that differ only in case or accents."""
    normalized = entities.select(
        "entity_id", fold_case_and_accents("legal_name").alias("name_key")
    )
    ranked = top_k(
        _compute_growth(ledger, normalized, "name_key", base, target),
        _growth_sort_order("name_key"),
        k,
        ["ref_year"],
    )
    return ranked.select(
        "ref_year",
        "rank_no",
        "name_key",
        "n_entities",
        "base_total",
        "target_total",
        "growth_pct",
    )


def compute_growth_series(ledger: DataFrame) -> DataFrame:
    """Compute QoQ growth, YoY growth and the trailing four-quarter total per operator and quarter."""
    entity_window = Window.partitionBy("entity_id").orderBy("index")
    trailing_window = entity_window.rangeBetween(-3, 0)

    def lag_positive_total(n_quarters: int) -> Column:
        return expr("max(if(total > 0, total, NULL))").over(
            entity_window.rangeBetween(-n_quarters, -n_quarters)
        )

    windowed = (
        compute_quarterly_totals(ledger)
        .withColumn("index", quarter_index())
        .withColumns(
            {
                "quarter_before": lag_positive_total(1),
                "year_before": lag_positive_total(4),
                "trailing_total": F.sum("total").over(trailing_window).cast(TOTAL_TYPE),
                "trailing_quarters": count("*").over(trailing_window).cast("int"),
            }
        )
    )
    return windowed.select(
        "entity_id",
        *PERIOD_COLUMNS,
        "total",
        percent_change("quarter_before", "total").alias("qoq_pct"),
        percent_change("year_before", "total").alias("yoy_pct"),
        "trailing_total",
        "trailing_quarters",
    )


def find_filing_gaps(ledger: DataFrame) -> DataFrame:
    """Return unreported quarters between each operator's first report and the latest quarter in the ledger."""
    reports = (
        filter_valid_quarters(ledger)
        .select("entity_id", quarter_index().alias("index"))
        .distinct()
    )
    latest_index = reports.agg(F.max("index")).scalar()
    missing_quarters_sql = "explode(array_except(sequence(array_min(reported), latest), reported)) AS index"
    return (
        reports.groupBy("entity_id")
        .agg(collect_set("index").alias("reported"))
        .withColumn("latest", latest_index)
        .selectExpr("entity_id", "reported", missing_quarters_sql)
        .select(
            "entity_id",
            year_from_index("index").alias("ref_year"),
            quarter_from_index("index").alias("ref_quarter"),
            expr("index < array_max(reported) AS resumed"),
        )
    )


def _pivot_quarters(
    ledger: DataFrame,
    entities: DataFrame,
    name_col: str,
    quarter_by_col: Mapping[str, str],
) -> DataFrame:
    """Aggregate by name and year, with one total column per requested quarter and an operator count."""
    quarter = col("ref_quarter")
    aggs = (
        sum_or_zero(where=quarter == label).alias(column)
        for column, label in quarter_by_col.items()
    )
    return (
        ledger.groupBy("entity_id", "ref_year")
        .agg(*aggs)
        .join(entities, "entity_id")
        .groupBy(name_col, "ref_year")
        .agg(
            *(sum_or_zero(column).alias(column) for column in quarter_by_col),
            expr("count(*) AS n_entities"),
        )
    )


def _compute_growth(
    ledger: DataFrame, entities: DataFrame, name_col: str, base: str, target: str
) -> DataFrame:
    totals = _pivot_quarters(
        ledger, entities, name_col, {"base_total": base, "target_total": target}
    )
    return totals.filter("base_total > 0").withColumn(
        "growth_pct", percent_change("base_total", "target_total")
    )


def _growth_sort_order(name_col: str) -> list[Column]:
    return [desc("growth_pct"), asc_nulls_last(name_col)]
