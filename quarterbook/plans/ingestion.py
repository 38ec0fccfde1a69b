"""Ingestion steps from site listings and landed files to typed rows, each exposed as a standalone query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterbook.functions.periods import PERIOD_COLUMNS
from quarterbook.operators import entities, history
from quarterbook.plans import inputs
from quarterbook.sources import (
    archives,
    delimited,
    folders,
    handoff,
    listings,
    registry,
    statements,
)
from quarterbook.sources.tables import read_table


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the links from every stored directory listing."""
    return listings.extract_links(read_table(spark, data_dir, "listing_pages"))


def latest_period_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links to the three most recent periods for each publishing site."""
    return listings.find_latest_period_links(
        listings.extract_current_links(read_table(spark, data_dir, "listing_pages"))
    )


def resolve_archive_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the archives to download for the latest periods, following directory links one level deep."""
    links = listings.extract_current_links(read_table(spark, data_dir, "listing_pages"))
    return listings.resolve_archive_links(
        listings.find_latest_period_links(links), links
    )


def screen_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each downloaded archive, reporting any failure reason and whether a newer one supersedes it."""
    downloads = folders.read_archives(
        spark, folders.resolve_landed_path(spark, data_dir, "statement_archives")
    )
    return archives.screen_archives(archives.unpack_archives(downloads))


def scan_files_recursive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively scan downloaded statement files as raw text lines, including unreadable files."""
    return folders.scan_files_recursive(
        spark, folders.resolve_landed_path(spark, data_dir, "statement_files")
    )


def detect_csv_dialect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the encoding, delimiter and header line of each statement file."""
    files = delimited.keep_first_pieces(_read_text_files(spark, data_dir))
    return delimited.detect_dialect(files).select(
        "file_id", "encoding", "sep", "header"
    )


def scan_csv_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse statement files, padding records with too few fields and skipping those with too many."""
    return delimited.read_fields(
        statements.read_statement_blocks(_read_text_files(spark, data_dir)), ["file_id"]
    )


def conform_statement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform statement files with different headers to a common schema, keeping lines for all accounts."""
    return statements.conform_statements(_read_text_files(spark, data_dir))


def screen_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landed file is consolidated, any rejection reason and how many lines it contributes."""
    return statements.screen_statements(
        folders.read_landed(spark, data_dir, "statement_files")
    )


def profile_registry_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the columns that enrichment and the dimension load read from each registry file."""
    return registry.compare_header_rules(
        folders.read_landed(spark, data_dir, "registry_files")
    )


def scan_consolidated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed rows from the consolidated handoff files produced by other runs."""
    return _read_handoff_rows(spark, data_dir).drop("has_description", "has_state")


def parse_statement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse claims lines from the statement feed into typed key, amount and period columns."""
    return statements.claims_from_lines(inputs.lines(spark, data_dir)).select(
        "line_id", *statements.EXPENSE_COLUMNS
    )


def enrich_with_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each claims line with its operator's tax ID, name and state."""
    operators = inputs.load_entities(spark, data_dir, *entities.ENRICHMENT_COLUMNS)
    return entities.enrich_with_registry(
        parse_statement_lines(spark, data_dir), operators
    )


def enrich_as_of_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each claims line to the registry as of its landing time, to reproduce past reports."""
    claims = statements.claims_from_lines(inputs.lines(spark, data_dir))
    lines = claims.select(
        "line_id", "entity_id", *PERIOD_COLUMNS, "amount", "landed_at"
    ).distinct()
    versions = history.registry_history(
        inputs.load_standard_registry_records(spark, data_dir)
    )
    return history.enrich_as_of(
        lines, versions, inputs.load_entities(spark, data_dir)
    ).drop("landed_at")


def attach_state_if_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return handoff rows with their state, falling back to the registry if the file has no state column."""
    ledger = _read_handoff_rows(spark, data_dir)
    enriched = entities.attach_state_if_missing(
        ledger, inputs.load_entities(spark, data_dir, "state_code")
    )
    return enriched.select(
        "file_id", "record_no", "entity_id", "amount", "state_code", "from_registry"
    )


def _read_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    path = folders.resolve_landed_path(spark, data_dir, "statement_files")
    return folders.read_files(spark, path, folders.TEXT_FILES).filter(
        delimited.is_text_file()
    )


def _read_handoff_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return handoff.read_by_header(
        folders.read_landed(spark, data_dir, "handoff_files", handoff.SEPARATOR)
    )
