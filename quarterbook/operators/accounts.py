"""Checks on typed statement lines: the account hierarchy, restatements and misparsed amounts.

A filing is the set of lines for one operator in one delivery. A parent's account code is a prefix of
its children's, so sorting by code puts each account directly before its descendants. Regular filings
are shuffled once and scanned in that order. Filings too large for one task stay distributed, and
ancestor accounts are found by equi-joins on code prefixes. Neither path needs an all-pairs self-join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    last,
    lead,
    length,
    lit,
    nullif,
    struct,
    when,
)

from quarterbook.functions.money import (
    TOTAL_TYPE,
    percent_change,
    rounded_ratio,
    sum_or_zero,
)
from quarterbook.functions.parsing import (
    is_grouped_amount,
    parse_amount,
    try_parse_amount,
)
from quarterbook.functions.periods import PERIOD_COLUMNS
from quarterbook.functions.text import contains_keyword
from quarterbook.operators.facts import filter_keyed_rows
from quarterbook.operators.joins import find_hot_keys, key_hash, lookup_join
from quarterbook.operators.rows import evaluate_once, keep_last
from quarterbook.operators.sizing import get_shuffle_partitions
from quarterbook.storage import materialize, stash

FILING_KEY = ("delivery_id", "entity_id")
BALANCE_KEY = ("entity_id", *PERIOD_COLUMNS, "account")

# Code prefix for premium income in the chart of accounts.
PREMIUM_CODE = "31"

# Target lines per partition for regular filings, so the per-task sort size does not grow with the table.
LINES_PER_TASK = 250_000


def is_postable() -> Column:
    """Return whether a line has both an entity ID and an account code. The result is never null."""
    return expr("entity_id IS NOT NULL AND coalesce(account, '') != ''")


def latest_balances(lines: DataFrame) -> DataFrame:
    """Return the most recently landed line per operator, period and account. Safe to reapply to its output."""
    balances = lines.select(
        *BALANCE_KEY, "line_id", "amount", "description", "landed_at"
    )
    return keep_last(balances, BALANCE_KEY, ["landed_at", "line_id"])


def restatement_impact(lines: DataFrame) -> DataFrame:
    """Compare the first and latest reported claims for each operator and period with a restated balance."""
    claims = when(contains_keyword("description"), col("amount")).alias("claims")
    report = struct("landed_at", "line_id", "amount", claims)
    return (
        lines.filter(is_postable())
        .groupBy(*BALANCE_KEY)
        .agg(F.min(report).alias("first"), F.max(report).alias("last"))
        .groupBy("entity_id", *PERIOD_COLUMNS)
        .agg(
            expr("count(*) AS n_accounts"),
            expr("count_if(first.amount != last.amount) AS n_restated"),
            sum_or_zero("first.claims").alias("first_claims"),
            sum_or_zero("last.claims").alias("current_claims"),
        )
        .filter("n_restated > 0")
        .withColumn("change_pct", percent_change("first_claims", "current_claims"))
    )


def check_account_sums(lines: DataFrame) -> DataFrame:
    """Return subtotal accounts whose balance differs from the sum of their direct children."""
    regular, large = (
        subset.distinct()
        .groupBy(*FILING_KEY, "account")
        .agg(sum_or_zero().alias("balance"))
        for subset in _split_by_filing_size(
            lines.filter("account != ''").select(
                "line_id", *FILING_KEY, "account", "amount"
            )
        )
    )
    return (
        _aggregate_children_sorted(regular)
        .unionByName(_aggregate_children_by_prefix(stash(large)))
        .selectExpr(
            "*", f"cast(balance - children_total AS {TOTAL_TYPE}) AS difference"
        )
        .filter("difference != 0")
    )


def leaf_account_totals(lines: DataFrame) -> DataFrame:
    """Sum each filing's claims with and without subtotal accounts, which double-count their children."""
    is_claims = contains_keyword("description").alias("is_claims")
    claims_aggs = [
        expr("count_if(is_claims) AS n_claims"),
        sum_or_zero(where=col("is_claims")).alias("claims"),
    ]
    regular, large = (
        subset.distinct().groupBy(*FILING_KEY, "account").agg(*claims_aggs)
        for subset in _split_by_filing_size(
            lines.select("line_id", *FILING_KEY, "account", "amount", is_claims)
        )
    )
    return (
        _flag_subtotals(regular, large)
        .filter("n_claims > 0")
        .groupBy(*FILING_KEY)
        .agg(
            sum_or_zero("claims").alias("keyword_total"),
            sum_or_zero("claims", ~col("is_subtotal")).alias("leaf_total"),
            expr("sum(if(is_subtotal, n_claims, 0)) AS n_subtotals"),
        )
    )


def claims_ratio(lines: DataFrame, premium_code: str = PREMIUM_CODE) -> DataFrame:
    """Compute current claims as a percentage of premium income per operator and period, plus the market ratio.

    Subtotal accounts are excluded to avoid double counting. An operator without positive
    premiums gets a null ratio and is excluded from the market ratio.
    """
    filing_key = ["entity_id", *PERIOD_COLUMNS]
    is_claims = contains_keyword("description").alias("is_claims")
    posted = lines.filter("account != ''").select(
        *BALANCE_KEY, "line_id", "amount", "description", "landed_at"
    )
    regular, large = (
        latest_balances(subset).select(*BALANCE_KEY, "amount", is_claims)
        for subset in _split_by_filing_size(posted, filing_key)
    )
    totals = materialize(
        _flag_subtotals(regular, large, filing_key)
        .filter("NOT is_subtotal")
        .groupBy(*filing_key)
        .agg(
            sum_or_zero(where=col("is_claims")).alias("claims_total"),
            sum_or_zero(where=col("account").startswith(premium_code)).alias(
                "premium_total"
            ),
        )
    )
    market_pct = rounded_ratio(
        sum_or_zero("claims_total") * 100, sum_or_zero("premium_total")
    ).alias("market_pct")
    market_ratios = (
        totals.filter("premium_total > 0").groupBy(*PERIOD_COLUMNS).agg(market_pct)
    )
    ratio_pct = when(
        col("premium_total") > 0,
        rounded_ratio(col("claims_total") * 100, "premium_total"),
    )
    return lookup_join(
        totals.withColumn("ratio_pct", ratio_pct), market_ratios, PERIOD_COLUMNS, "left"
    )


def recover_grouped_amounts(claims: DataFrame) -> DataFrame:
    """Return original and corrected totals wherever an amount with thousands separators was parsed as 0."""
    return (
        claims.groupBy("entity_id", *PERIOD_COLUMNS)
        .agg(
            count_if(is_grouped_amount("amount_text")).alias("n_grouped"),
            sum_or_zero().alias("default_total"),
            sum_or_zero(
                parse_amount("amount_text", thousands=True),
                is_grouped_amount("amount_text"),
            ).alias("lost"),
        )
        .filter("n_grouped > 0")
        .withColumn("corrected_total", expr("default_total + lost").cast(TOTAL_TYPE))
        .drop("lost")
    )


def daily_quality(lines: DataFrame) -> DataFrame:
    """Count total lines, claims lines and each type of data quality issue per landing date."""
    return lines.groupBy(expr("to_date(landed_at) AS landed_on")).agg(
        expr("count(*) AS n_rows"),
        count_if(contains_keyword("description")).alias("n_claims"),
        expr("count_if(description IS NULL) AS n_no_description"),
        expr("count_if(entity_id IS NULL) AS n_bad_key"),
        count_if(try_parse_amount("amount_text").isNull()).alias("n_bad_amount"),
    )


def _split_by_filing_size(
    lines: DataFrame, filing_key: Sequence[str] = FILING_KEY
) -> tuple[DataFrame, DataFrame]:
    """Split lines with an entity ID into regular filings, repartitioned by filing key, and large filings."""
    shuffle_partitions = get_shuffle_partitions(lines.sparkSession)
    n_partitions = max(shuffle_partitions, math.ceil(lines.count() / LINES_PER_TASK))
    keyed = filter_keyed_rows(
        evaluate_once(lines, **{name: col(name) for name in filing_key})
    )
    is_large = key_hash(keyed, filing_key).isin(
        find_hot_keys(keyed, filing_key, fill=0.5 * shuffle_partitions / n_partitions)
    )
    return keyed.filter(~is_large).repartition(n_partitions, *filing_key), keyed.filter(
        is_large
    )


def _aggregate_children_sorted(accounts: DataFrame) -> DataFrame:
    """Compute ``n_children`` and ``children_total`` for each parent account by sorting each filing.

    This works like bracket matching: an account opens at its code and closes at its code plus 0xFF,
    which sorts after all descendants because UTF-8 never contains that byte. Closing a child returns
    to the depth its parent opened, and no other account opens that depth in between.
    """
    brackets = accounts.withColumn("step", expr("explode(array(1, -1))")).selectExpr(
        *FILING_KEY,
        "concat(binary(account), if(step = 1, X'', X'FF')) AS place",
        "step",
        "balance",
    )
    running_window = Window.orderBy("place").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last_opened = last(
        expr("if(step = 1, struct(place, balance), NULL)"), ignorenulls=True
    )
    return (
        brackets.withColumn(
            "depth", F.sum("step").over(running_window.partitionBy(*FILING_KEY))
        )
        .filter("depth > 0")
        .withColumn(
            "parent", last_opened.over(running_window.partitionBy(*FILING_KEY, "depth"))
        )
        .filter("step = -1")
        .selectExpr(
            *FILING_KEY,
            "string(parent.place) AS account",
            "parent.balance",
            "balance AS amount",
        )
        .groupBy(*FILING_KEY, "account", "balance")
        .agg(expr("count(*) AS n_children"), sum_or_zero().alias("children_total"))
    )


def _aggregate_children_by_prefix(accounts: DataFrame) -> DataFrame:
    """Compute the same result as ``_aggregate_children_sorted`` using a prefix join.

    Handles filings of any size. ``accounts`` should already be materialized.
    """
    # Accounts with the same stem share a parent, so pre-aggregate them before the parent lookup.
    by_stem = _with_stem(accounts).groupBy(*FILING_KEY, "stem")
    siblings = stash(
        by_stem.agg(expr("count(*) AS n"), sum_or_zero("balance").alias("sum"))
    )
    max_stem_length = siblings.selectExpr("max(length(stem))").scalar()
    parents = accounts.filter(length("account") <= max_stem_length).selectExpr(
        *FILING_KEY, "account AS prefix", "balance"
    )
    with_parent = (
        lookup_join(_explode_prefixes(siblings), parents, [*FILING_KEY, "prefix"])
        .groupBy(*siblings.columns)
        .agg(
            expr("max(length(prefix)) AS depth"),
            expr("max_by(balance, length(prefix)) AS balance"),
        )
    )
    by_parent = with_parent.groupBy(
        *FILING_KEY, expr("left(stem, depth) AS account"), "balance"
    )
    return by_parent.agg(
        expr("sum(n) AS n_children"), sum_or_zero("sum").alias("children_total")
    )


def _flag_subtotals(
    regular: DataFrame, large: DataFrame, filing_key: Sequence[str] = FILING_KEY
) -> DataFrame:
    """Union regular and large filings, setting ``is_subtotal`` where an account code is a prefix of another."""
    next_account = lead("account").over(
        Window.partitionBy(*filing_key).orderBy("account")
    )
    flagged = regular.withColumn(
        "is_subtotal", next_account.startswith(nullif("account", lit("")))
    )
    large = materialize(large)
    subtotals = _explode_prefixes(_with_stem(large)).selectExpr(
        *filing_key, "prefix AS account", "true AS is_subtotal"
    )
    joined = large.join(subtotals.distinct(), [*filing_key, "account"], "left")
    return flagged.unionByName(joined).fillna(False, "is_subtotal")


def _with_stem(accounts: DataFrame) -> DataFrame:
    """Add ``stem``: each code's longest proper prefix whose length matches that of an existing code."""
    code_lengths = accounts.selectExpr("collect_set(length(account))").scalar()
    stem_sql = (
        "left(account, array_max(filter(_lengths, n -> n < length(account)))) AS stem"
    )
    return accounts.withColumn("_lengths", code_lengths).selectExpr(
        *accounts.columns, stem_sql
    )


def _explode_prefixes(stems: DataFrame) -> DataFrame:
    """Explode each row into one row per non-empty ``prefix`` of its stem."""
    exploded = stems.selectExpr(
        "*", "explode(if(stem != '', sequence(1, length(stem)), NULL)) AS _depth"
    )
    return exploded.selectExpr(*stems.columns, "left(stem, _depth) AS prefix")
