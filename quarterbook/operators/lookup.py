"""Batch operator lookups by registration number or tax ID for a request log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, regexp_replace, struct

from quarterbook.functions.money import coalesce_zero, sum_or_zero
from quarterbook.functions.periods import PERIOD_COLUMNS, period_label
from quarterbook.functions.text import digits_only
from quarterbook.operators.facts import aggregate_entity_totals, get_load_order_columns
from quarterbook.operators.joins import lookup_join
from quarterbook.operators.ordering import number_rows
from quarterbook.operators.rows import keep_first
from quarterbook.storage import stash


def extract_requested_identifiers(requests: DataFrame, *routes: str) -> DataFrame:
    """Return deduplicated requests for the given routes, with each identifier normalized to ``digits``."""
    route_requests = requests.filter(col("route").isin(*routes))
    return route_requests.select(
        "request_id", digits_only("lookup_text").alias("digits")
    ).dropDuplicates()


def match_identifiers(identifiers: DataFrame, entities: DataFrame) -> DataFrame:
    """Match each distinct ``digits`` value to an operator, dropping unmatched values.

    Registration numbers ignore leading zeros and take precedence over tax IDs. If operators share
    a tax ID, the first in the registry is used. Numbers are compared as strings to avoid overflow.
    """
    lookup_keys = identifiers.select("digits").filter("digits != ''").distinct()
    entity_struct = struct(*(name for name in entities.columns if name != "row_no"))
    by_key = entities.select(
        expr("string(entity_id) AS number"), entity_struct.alias("by_key")
    )
    by_tax_id = entities.select(
        digits_only("tax_id").alias("digits"),
        "row_no",
        entity_struct.alias("by_tax_id"),
    )
    return (
        lookup_keys.withColumn("number", regexp_replace("digits", "^0+(?=.)", ""))
        .join(by_key, "number", "left")
        .join(keep_first(by_tax_id, ["digits"], ["row_no"]), "digits", "left")
        .selectExpr(
            "digits",
            "nvl2(by_key, 'key', 'tax_id') AS matched_by",
            "coalesce(by_key, by_tax_id) AS found",
        )
        .filter("found IS NOT NULL")
        .select("digits", "matched_by", "found.*")
    )


def resolve_identifiers(
    identifiers: DataFrame, entities: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each request to its operator. A left join keeps unmatched requests."""
    return lookup_join(
        identifiers, match_identifiers(identifiers, entities), ["digits"], how
    ).drop("digits")


def get_entity_history(
    ledger: DataFrame, identifiers: DataFrame, entities: DataFrame
) -> DataFrame:
    """Return the ledger rows for each requested operator, with ``seq_no`` assigned in period order."""
    requested_ids = stash(match_identifiers(identifiers, entities).select("entity_id"))
    order_by = [*PERIOD_COLUMNS, *get_load_order_columns(ledger)]
    projected = ledger.select(
        *dict.fromkeys(["entity_id", *order_by, "amount", "description"])
    )
    return number_rows(
        projected, "seq_no", order_by, ["entity_id"], only=requested_ids
    ).select(
        "entity_id",
        "seq_no",
        *PERIOD_COLUMNS,
        coalesce_zero().alias("amount"),
        expr("coalesce(description, '') AS description"),
    )


def summarize_entity_history(ledger: DataFrame) -> DataFrame:
    """Return the row count, total amount and latest period label for each operator."""
    summaries = (
        aggregate_entity_totals(ledger, PERIOD_COLUMNS)
        .groupBy("entity_id")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            sum_or_zero("total").alias("total"),
            F.max(struct(*PERIOD_COLUMNS)).alias("latest"),
        )
    )
    return summaries.withColumn(
        "latest_period", period_label("latest.ref_year", "latest.ref_quarter")
    ).drop("latest")
