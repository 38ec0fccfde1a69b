"""Anomaly detection that ranks quarterly filings for review, highest score first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, greatest, lit, median

from quarterbook.functions.money import sum_or_zero
from quarterbook.functions.periods import PERIOD_COLUMNS
from quarterbook.operators.facts import filter_valid_quarters
from quarterbook.operators.joins import lookup_join
from quarterbook.operators.ordering import number_rows
from quarterbook.storage import materialize

FILING_KEY = ("entity_id", *PERIOD_COLUMNS)

# Operators differ from each other for legitimate reasons, so a deviation from peers gets half the
# weight of a deviation from the operator's own history.
SIGNAL_WEIGHTS = {
    "size_vs_history": 1.0,
    "mix_vs_history": 1.0,
    "size_vs_peers": 0.5,
    "mix_vs_peers": 0.5,
}

# Lower bounds on the standard deviations of log size and mix distance, so that a small change at a
# very stable operator is not flagged.
MIN_SIZE_SPREAD = 0.15
MIN_MIX_SPREAD = 0.08

# Converts a median absolute deviation (MAD) to a standard deviation for normally distributed data.
_MAD_SCALE = 1.4826


def score_unusual_filings(ledger: DataFrame, entities: DataFrame) -> DataFrame:
    """Rank all quarterly filings by an anomaly score that combines four z-score signals.

    Size is the logarithm of the sum of absolute amounts. Mix is the distribution of that sum over
    account labels, compared by Hellinger distance. Each is compared with the operator's own filings,
    using the median and MAD, and with its category in the same quarter. ``score`` is the Euclidean
    norm of the four weighted signals, and ``main_signal`` names the largest.
    """
    filings = materialize(_build_filing_features(ledger, entities))
    peer_keys = ["category", *PERIOD_COLUMNS]
    peer_stats = filings.groupBy(*peer_keys).agg(
        expr("avg(size) AS peer_size"),
        expr(f"greatest(stddev(size), {MIN_SIZE_SPREAD}D) AS peer_size_spread"),
        expr("avg(peer_distance) AS usual_distance"),
        expr(f"greatest(stddev(peer_distance), {MIN_MIX_SPREAD}D) AS distance_spread"),
    )
    history_scores = _with_history_z_score(
        filings, "size", "size_vs_history", MIN_SIZE_SPREAD
    )
    history_scores = _with_history_z_score(
        history_scores, "own_distance", "mix_vs_history", MIN_MIX_SPREAD
    )
    signals = {
        "size_vs_history": "size_vs_history",
        "mix_vs_history": "greatest(mix_vs_history, 0)",
        "size_vs_peers": "(size - peer_size) / peer_size_spread",
        "mix_vs_peers": "greatest((peer_distance - usual_distance) / distance_spread, 0)",
    }
    weighted_signals = {
        name: f"abs({name}) * {weight}D" for name, weight in SIGNAL_WEIGHTS.items()
    }
    sum_of_squares = " + ".join(
        f"pow({value}, 2)" for value in weighted_signals.values()
    )
    signal_structs = ", ".join(
        f"struct({value} AS value, '{name}' AS name)"
        for name, value in weighted_signals.items()
    )
    scored = (
        lookup_join(history_scores, peer_stats, peer_keys, null_safe=True)
        .selectExpr(
            *FILING_KEY,
            "category",
            "total",
            *(f"round({sql}, 4) AS {name}" for name, sql in signals.items()),
        )
        .selectExpr(
            "*",
            f"round(sqrt({sum_of_squares}), 4) AS score",
            f"greatest({signal_structs}).name AS main_signal",
        )
    )
    return number_rows(scored, "rank_no", [desc("score"), *FILING_KEY]).select(
        "rank_no", *scored.columns
    )


def _build_filing_features(ledger: DataFrame, entities: DataFrame) -> DataFrame:
    """Compute each filing's total, log size, and distances from the mean mix of its operator and its category."""
    label_totals = materialize(
        filter_valid_quarters(ledger)
        .groupBy(*FILING_KEY, expr("lower(trim(description)) AS label"))
        .agg(
            sum_or_zero().alias("total"),
            expr("coalesce(sum(abs(double(amount))), 0) AS volume"),
        )
    )
    filings = materialize(
        label_totals.groupBy(*FILING_KEY)
        .agg(sum_or_zero("total").alias("total"), expr("sum(volume) AS filing_volume"))
        .join(entities.select("entity_id", "category"), "entity_id", "left")
    )
    label_volumes = lookup_join(
        label_totals.filter("volume > 0").drop("total"), filings, FILING_KEY
    )
    shares = materialize(
        label_volumes.selectExpr(
            *FILING_KEY, "category", "label", "volume / filing_volume AS share"
        )
    )
    return (
        filings.selectExpr(
            *FILING_KEY, "category", "total", "ln(1 + filing_volume) AS size"
        )
        .join(
            _compute_hellinger_distances(shares, "entity_id", "own_distance"),
            list(FILING_KEY),
            "left",
        )
        .join(
            _compute_hellinger_distances(shares, "category", "peer_distance"),
            list(FILING_KEY),
            "left",
        )
    )


def _compute_hellinger_distances(
    shares: DataFrame, group_col: str, output_col: str
) -> DataFrame:
    """Compute each filing's Hellinger distance from the mean mix of its group's filings.

    Only sums and joins are used, so an operator's labels, however many, are never collected in one task.
    """
    share_sums = shares.groupBy(group_col, "label").agg(expr("sum(share) AS summed"))
    group_sizes = shares.groupBy(group_col).agg(expr("sum(share) AS n_filings"))
    overlaps = (
        lookup_join(shares, share_sums, [group_col, "label"], null_safe=True)
        .groupBy(*FILING_KEY, "category")
        .agg(expr("sum(sqrt(share * summed)) AS overlap"))
    )
    distance_sql = f"sqrt(greatest(1 - overlap / sqrt(n_filings), 0)) AS {output_col}"
    return lookup_join(
        overlaps, group_sizes, [group_col], null_safe=True, costly_rows=True
    ).selectExpr(*FILING_KEY, distance_sql)


def _with_history_z_score(
    filings: DataFrame, input_col: str, output_col: str, min_spread: float
) -> DataFrame:
    """Add a robust z-score of ``input_col`` per operator. Window partitions are small: four filings per year."""
    entity_window = Window.partitionBy("entity_id")
    centred = filings.withColumn(
        output_col, col(input_col) - median(input_col).over(entity_window)
    )
    spread = greatest(
        median(F.abs(output_col)).over(entity_window) * _MAD_SCALE, lit(min_spread)
    )
    return centred.withColumn(output_col, col(output_col) / spread)
