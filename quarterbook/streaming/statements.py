"""Streaming ingestion and data quality monitoring for statement lines and archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators import accounts, audits
from quarterbook.operators.entities import get_current_entities, enrich_with_registry
from quarterbook.operators.joins import lookup_join
from quarterbook.operators.rows import keep_last
from quarterbook.sinks.merged import MergedTable, last_write_wins
from quarterbook.sinks.outputs import Outputs
from quarterbook.sources import statements
from quarterbook.sources.archives import (
    corrupt_archives,
    get_member_files,
    unpack_archives,
)
from quarterbook.sources.tables import read_table, stream_table
from quarterbook.streaming.runner import process_available_batches

_EXPENSE = "entity_id bigint, ref_year int, ref_quarter string, amount decimal(18,2), description string"
_DOWNLOAD = "archive_id bigint, url string, landed_at timestamp_ntz"

CLAIMS_LINES_SCHEMA = f"line_id bigint, {_EXPENSE}, is_registered boolean"
ARCHIVE_LEDGER_SCHEMA = (
    f"archive_id bigint, url string, member string, record_no bigint, {_EXPENSE}, "
    "tax_id string, legal_name string, state_code string"
)


def stream_dedup_statement_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate and store claims lines, however late duplicates arrive; quarantine lines with invalid keys."""
    outputs = Outputs(spark, output, "stream-lines")
    registry = read_table(spark, data_dir, "operator_registry")
    claims = statements.claims_from_lines(
        stream_table(spark, data_dir, "statement_lines", files_per_batch)
    )
    deduped_claims = claims.select(
        "line_id", "reg_ans", *statements.EXPENSE_COLUMNS
    ).dropDuplicates(["line_id"])
    claims_table = MergedTable(spark, outputs.path("claims_lines"), CLAIMS_LINES_SCHEMA)
    quarantine_table = MergedTable(
        spark, outputs.path("bad_key_lines"), deduped_claims.schema
    )

    def append_batch(batch_name: str, batch_df: DataFrame) -> None:
        claims_table.merge(
            batch_name,
            audits.flag_registered(batch_df.filter("entity_id IS NOT NULL"), registry),
        )
        quarantine_table.merge(batch_name, batch_df.filter("entity_id IS NULL"))

    process_available_batches(deduped_claims, outputs, append_batch)
    return claims_table.read()


def stream_daily_quality(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count invalid keys, unparseable amounts and missing descriptions per landing date, including late rows."""
    outputs = Outputs(spark, output, "stream-quality")
    lines = statements.parse_lines(
        stream_table(spark, data_dir, "statement_lines", files_per_batch)
    )
    updates = accounts.daily_quality(lines)
    table = MergedTable(
        spark,
        outputs.path("daily_quality"),
        updates.schema,
        last_write_wins("landed_on"),
    )
    process_available_batches(updates, outputs, table.merge)
    return table.read()


def stream_consolidate_archives(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load claims from incoming archives into the ledger, using the latest valid download per URL.

    ``downloads`` tracks the current download for each URL, and the ledger is filtered to those
    downloads on read. A newer download therefore supersedes an older one without rewriting any rows.
    Archives that cannot be opened are recorded in ``corrupt_archives``.
    """
    outputs = Outputs(spark, output, "stream-archives")
    entities = get_current_entities(read_table(spark, data_dir, "operator_registry"))
    unpacked = unpack_archives(
        stream_table(spark, data_dir, "statement_archives", files_per_batch)
    )
    quarantine_table = MergedTable(
        spark, outputs.path("corrupt_archives"), f"{_DOWNLOAD}, error string"
    )
    downloads_table = MergedTable(
        spark, outputs.path("downloads"), _DOWNLOAD, _get_latest_downloads
    )

    def filter_to_latest_downloads(df: DataFrame) -> DataFrame:
        return lookup_join(
            df, downloads_table.read().select("archive_id"), ["archive_id"], "left_semi"
        )

    ledger_table = MergedTable(
        spark, outputs.path("ledger"), ARCHIVE_LEDGER_SCHEMA, filter_to_latest_downloads
    )

    def consolidate_batch(batch_name: str, batch_df: DataFrame) -> None:
        quarantine_table.merge(batch_name, corrupt_archives(batch_df))
        downloads_table.merge(
            batch_name, _get_latest_downloads(batch_df.filter("error IS NULL"))
        )
        key_columns = ("archive_id", "url", "member")
        claims = statements.claims_from_files(
            filter_to_latest_downloads(get_member_files(batch_df, key_columns)),
            key_columns,
            path="member",
        )
        ledger_table.merge(
            batch_name, enrich_with_registry(claims, entities, costly_rows=True)
        )

    process_available_batches(unpacked, outputs, consolidate_batch)
    return ledger_table.read().drop("archive_id")


def _get_latest_downloads(downloads: DataFrame) -> DataFrame:
    return keep_last(
        downloads.select("archive_id", "url", "landed_at"),
        ["url"],
        ["landed_at", "archive_id"],
    )
