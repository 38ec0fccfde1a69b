"""Market mean with outlier operators removed by iterative sigma clipping.

A quarter's retained totals always form a contiguous range, so the state between passes over the data
is two bounds per quarter, and each pass is one aggregation. Clipping takes dozens of iterations, most
of which remove few totals. While few are being removed, each pass also collects a fixed number of
values from both tails of each range, and iteration continues on that digest on the driver for as long
as the bounds stay within the tails.
"""

from __future__ import annotations

import math
from collections import defaultdict
from decimal import Decimal

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, expr

from quarterbook.functions.periods import PERIOD_COLUMNS, quarter_index
from quarterbook.operators.facts import compute_quarterly_totals
from quarterbook.operators.rows import top_k, union_all
from quarterbook.storage import materialize

Range = tuple[Decimal, Decimal]

# Maximum number of totals collected per pass from each tail of a quarter's distribution.
TAIL_SIZE = 500


def clipped_market_mean(ledger: DataFrame, n_sigma: float = 3.0) -> DataFrame:
    """Compute each quarter's mean total, before and after sigma clipping to convergence."""
    if n_sigma < 1:
        raise ValueError("clipping at less than one deviation could remove every total")
    totals = materialize(
        compute_quarterly_totals(ledger).select(
            *PERIOD_COLUMNS, quarter_index().alias("index"), "total"
        )
    )
    return (
        totals.selectExpr(
            "*",
            f"if({_in_range_sql(_compute_clip_ranges(totals, n_sigma))}, total, NULL) AS kept",
        )
        .groupBy(*PERIOD_COLUMNS)
        .agg(
            expr("count(*) AS n_entities"),
            expr("count(kept) AS n_kept"),
            expr("double(sum(total)) / count(*) AS market_mean"),
            expr("double(sum(kept)) / count(kept) AS clipped_mean"),
        )
    )


def _compute_clip_ranges(totals: DataFrame, n_sigma: float) -> dict[int, Range]:
    ranges = {}
    counts = {}
    remaining = totals
    collect_tails = True
    while True:
        unconverged, max_removed = {}, 0
        for index, bins in _collect_digests(
            remaining, _compute_inner_ranges(remaining) if collect_tails else {}
        ).items():
            count = sum(row.n for row in bins)
            max_removed, counts[index] = (
                max(max_removed, counts.get(index, count) - count),
                count,
            )
            ranges[index], converged = _sigma_clip(bins, n_sigma)
            if not converged:
                unconverged[index] = ranges[index]
        if not unconverged:
            return ranges
        remaining = totals.filter(_in_range_sql(unconverged))
        collect_tails = max_removed < TAIL_SIZE / 2


def _in_range_sql(ranges: dict[int, Range]) -> str:
    """Build a SQL predicate that checks a total is in its quarter's range. Never true for a quarter with no range."""
    entries = ", ".join(
        f"{index}, array({low:f}, {high:f})" for index, (low, high) in ranges.items()
    )
    return (
        f"total BETWEEN map({entries})[index][0] AND map({entries})[index][1]"
        if ranges
        else "false"
    )


def _compute_inner_ranges(totals: DataFrame) -> dict[int, Range]:
    """Return each quarter's range of totals between its lower and upper tails."""
    lower_tail = top_k(totals, [asc("total")], TAIL_SIZE, ["index"]).selectExpr(
        "index", "total AS low"
    )
    upper_tail = top_k(totals, [desc("total")], TAIL_SIZE, ["index"]).selectExpr(
        "index", "total AS high"
    )
    inner_ranges = (
        union_all([lower_tail, upper_tail])
        .groupBy("index")
        .agg(F.max("low"), F.min("high"))
    )
    return {index: (low, high) for index, low, high in inner_ranges.collect()}


def _collect_digests(
    totals: DataFrame, inner_ranges: dict[int, Range]
) -> dict[int, list[Row]]:
    """Summarise each quarter as ascending bins: one per distinct total outside its inner range, and one for the rest."""
    tail_value = expr(
        f"if({_in_range_sql(inner_ranges) if inner_ranges else 'true'}, NULL, total)"
    )
    bins = totals.groupBy("index", tail_value).agg(
        expr("count(*) AS n"),
        expr("double(sum(total) / count(*)) AS mean"),
        expr("var_pop(total) AS variance"),
        expr("min(total) AS low"),
        expr("max(total) AS high"),
    )
    digests = defaultdict(list)
    for row in sorted(bins.collect(), key=lambda row: row.low):
        digests[row["index"]].append(row)
    return digests


def _sigma_clip(bins: list[Row], n_sigma: float) -> tuple[Range, bool]:
    """Clip until convergence or until a bound splits a bin. Return the range and whether it converged."""
    retained = np.arange(len(bins))
    bin_stats = np.array(
        [(row.n, row.mean, row.variance, row.low, row.high) for row in bins],
        dtype=float,
    )
    while True:
        n, means, variances, lows, highs = bin_stats[retained].T
        current_range = bins[retained[0]].low, bins[retained[-1]].high
        mean = np.average(means, weights=n)
        margin = n_sigma * math.sqrt(
            n @ (variances + (means - mean) ** 2) / max(n.sum() - 1, 1)
        )
        overlaps_bounds = (highs >= mean - margin) & (lows <= mean + margin)
        within_bounds = (lows >= mean - margin) & (highs <= mean + margin)
        if within_bounds.all() or lows[0] == highs[-1]:
            return current_range, True
        if (overlaps_bounds != within_bounds).any():
            low = math.ceil(Decimal(mean - margin) * 100)
            high = math.floor(Decimal(mean + margin) * 100)
            return (
                max(Decimal(low) / 100, current_range[0]),
                min(Decimal(high) / 100, current_range[1]),
            ), False
        retained = retained[within_bounds]
