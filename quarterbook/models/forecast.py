"""A seasonal forecast of each operator's next quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, median

from quarterbook.functions.periods import DEFAULT_YEAR, QUARTERS, quarter_index
from quarterbook.operators.facts import compute_quarterly_totals

# Real totals are far below e^60; this cap only prevents overflow when extrapolating an extreme trend.
_MAX_LOG_TOTAL = 60


def forecast_quarter_totals(
    ledger: DataFrame, year: int = DEFAULT_YEAR, quarter: str = "4T"
) -> DataFrame:
    """Forecast a quarter's totals for operators active in the previous quarter, using only earlier data.

    An operator's annual growth rate is the median of its year-on-year changes. Each total for the
    same quarter in an earlier year is extrapolated at that rate, and their median is the forecast.
    Medians make it robust to a doubled or misparsed filing. With no history for that quarter, the
    forecast falls back to the previous total. ``actual_total`` is included for comparison when known.
    """
    target_index = year * 4 + QUARTERS.index(quarter)
    totals = (
        compute_quarterly_totals(ledger)
        .withColumn("age", target_index - quarter_index())
        .filter("age >= 0")
    )
    history = totals.selectExpr(
        "*", "if(age > 0 AND total > 0, ln(total), NULL) AS level"
    )
    entity_window = Window.partitionBy("entity_id")
    prior_year_level = F.max("level").over(
        entity_window.orderBy("age").rangeBetween(4, 4)
    )
    extrapolated_sql = f"if(age % 4 = 0 AND level IS NOT NULL, least(level + growth * age / 4, {_MAX_LOG_TOTAL}), NULL)"
    return (
        history.withColumn("change", col("level") - prior_year_level)
        .withColumn("growth", coalesce(median("change").over(entity_window), lit(0.0)))
        .groupBy("entity_id")
        .agg(
            expr("max(if(age = 1, total, NULL)) AS previous_total"),
            expr("max(if(age = 0, total, NULL)) AS actual_total"),
            expr(f"exp(median({extrapolated_sql})) AS forecast"),
        )
        .filter("previous_total > 0")
        .withColumn("forecast", expr("coalesce(forecast, double(previous_total))"))
    )
