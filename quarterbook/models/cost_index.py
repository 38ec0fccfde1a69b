"""A like-for-like expense index, fitted by least squares with operator and period fixed effects."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quarterbook.functions.periods import (
    PERIOD_COLUMNS,
    quarter_index,
    quarter_from_index,
    year_from_index,
)
from quarterbook.operators.facts import compute_quarterly_totals
from quarterbook.storage import materialize

# Pickle this module's functions by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def like_for_like_index(ledger: DataFrame) -> DataFrame:
    """Compute each quarter's expense index relative to the earliest quarter, using only within-operator changes.

    The logarithm of a total is modelled as an operator effect plus a period effect. Demeaning by
    operator (the within transformation) removes the operator effects exactly. This leaves one normal
    equation per period, whose coefficients are summed across partitions. The index is null for a
    period that is not connected to the earliest by a chain of shared operators.
    """
    totals = (
        compute_quarterly_totals(ledger)
        .filter("total > 0")
        .withColumn("index", quarter_index())
    )
    operators = materialize(
        totals.groupBy("entity_id").agg(
            expr("collect_list(struct(index, ln(total) AS level)) AS reports"),
            expr("avg(ln(total)) AS mean"),
        )
    )
    periods = (
        operators.selectExpr("inline(reports)", "mean")
        .groupBy("index")
        .agg(expr("count(*) AS n_entities"), expr("sum(level - mean) AS deviation"))
        .select(
            "*",
            year_from_index("index").alias("ref_year"),
            quarter_from_index("index").alias("ref_quarter"),
        )
        .toArrow()
        .sort_by("index")
    )
    compute_coefficients = partial(
        _compute_partial_coefficients, periods["index"].to_numpy()
    )
    cells = operators.select("reports.index").mapInArrow(
        compute_coefficients, "cell bigint, value double"
    )
    coefficients = np.zeros((len(periods), len(periods)))
    for cell, value in cells.groupBy("cell").sum("value").collect():
        coefficients.flat[cell] = value
    effects = _solve_period_effects(coefficients, periods["deviation"].to_numpy())
    cost_index = pa.array(100 * np.exp(effects), mask=np.isnan(effects))
    result = periods.select([*PERIOD_COLUMNS, "n_entities"]).append_column(
        "cost_index", cost_index
    )
    return ledger.sparkSession.createDataFrame(result)


def _compute_partial_coefficients(
    indices: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's contribution to the period-by-period normal equation matrix, as (flat index, value) rows."""
    matrix = np.zeros((len(indices), len(indices)))
    for batch in batches:
        reported_periods = batch.column(0)
        indicators = np.zeros((len(reported_periods), len(indices)))
        columns = np.searchsorted(indices, reported_periods.flatten().to_numpy())
        indicators[reported_periods.value_parent_indices().to_numpy(), columns] = 1
        matrix += np.diag(indicators.sum(axis=0)) - indicators.T @ (
            indicators / indicators.sum(axis=1, keepdims=True)
        )
    cells = np.flatnonzero(matrix)
    yield pa.record_batch({"cell": cells, "value": matrix.flat[cells]})


def _solve_period_effects(
    coefficients: np.ndarray, deviations: np.ndarray
) -> np.ndarray:
    """Solve for the period effects with the first fixed at 0. Periods not connected to it get NaN."""
    connected = np.arange(len(deviations)) == 0
    while (frontier := coefficients[connected].any(axis=0) & ~connected).any():
        connected |= frontier
    effects = np.where(connected, 0.0, np.nan)
    free_indices = np.flatnonzero(connected)[1:]
    effects[free_indices] = np.linalg.solve(
        coefficients[np.ix_(free_indices, free_indices)], deviations[free_indices]
    )
    return effects
