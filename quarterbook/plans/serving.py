"""Lookup service and report queries, computed in batch over the full request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators import lookup, reports, search
from quarterbook.operators.entities import ENTITY_ATTRIBUTES, ENRICHMENT_COLUMNS
from quarterbook.operators.ordering import number_rows
from quarterbook.plans.inputs import load_entities, ledger, requests

# Matches health corporation names, tax IDs with a leading zero, and any value ending in 77.
DEFAULT_SEARCH_PATTERN = r"sa.de.*s[./]a|^0[0-9]|77$"


def search_entities_paged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested page of matching operators for each logged search."""
    searches = search.parse_search_requests(requests(spark, data_dir))
    return search.get_search_pages(
        searches, load_entities(spark, data_dir, *ENRICHMENT_COLUMNS)
    )


def page_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches and pages for each logged search, rejecting invalid pagination parameters."""
    searches = search.parse_search_requests(requests(spark, data_dir))
    return search.compute_page_metadata(
        searches, load_entities(spark, data_dir, "tax_id", "legal_name")
    )


def search_entities_regex(
    spark: SparkSession, data_dir: str, pattern: str = DEFAULT_SEARCH_PATTERN
) -> DataFrame:
    """Find operators whose name, tax ID or registration number matches a regular expression."""
    matches = search.search_entities(
        load_entities(spark, data_dir, *ENRICHMENT_COLUMNS), pattern, regex=True
    )
    return number_rows(matches, "match_no", ["row_no"]).select(
        "entity_id", "match_no", *ENRICHMENT_COLUMNS
    )


def resolve_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each requested registration number or tax ID to an operator, ignoring punctuation."""
    identifiers = lookup.extract_requested_identifiers(
        requests(spark, data_dir), "detail", "history"
    )
    resolved = lookup.resolve_identifiers(identifiers, load_entities(spark, data_dir))
    return resolved.select("request_id", "entity_id", "matched_by", *ENTITY_ATTRIBUTES)


def entity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered expense history of each requested operator."""
    identifiers = lookup.extract_requested_identifiers(
        requests(spark, data_dir), "history"
    )
    return lookup.get_entity_history(
        ledger(spark, data_dir), identifiers, load_entities(spark, data_dir, "tax_id")
    )


def format_expense_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each ledger row for reporting, with a period label and Brazilian currency formatting."""
    return reports.format_expense_report(ledger(spark, data_dir))
