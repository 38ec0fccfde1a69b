"""Schemas and readers for a data directory, where each table is a Parquet file or directory named after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterbook.storage import escape_glob

# Limit the micro-batch size so that a stream interrupted while processing a backlog loses little work.
BATCH_BYTES = 64 * 1024**3

SCHEMAS = {
    "expense_ledger": (
        "row_id bigint, entity_id bigint, ref_year int, ref_quarter string, amount decimal(18,2), "
        "description string, tax_id string, legal_name string, state_code string, filed_at timestamp_ntz"
    ),
    "operator_registry": (
        "row_no bigint, entity_id bigint, tax_id string, legal_name string, trade_name string, "
        "category string, street string, street_no string, address_extra string, district string, "
        "city string, state_code string, postal_code string, area_code string, phone string, "
        "fax string, email string, agent_name string, agent_title string, sales_region string, "
        "registered_on string"
    ),
    "statement_lines": (
        "line_id bigint, delivery_id bigint, file_name string, reg_ans string, "
        "cd_conta_contabil string, descricao string, vl_saldo_final string, landed_at timestamp_ntz"
    ),
    "statement_files": "file_id bigint, file_path string, file_bytes binary, landed_at timestamp_ntz",
    "statement_archives": "archive_id bigint, url string, archive_bytes binary, landed_at timestamp_ntz",
    "registry_files": (
        "file_id bigint, file_path string, layout string, file_bytes binary, landed_at timestamp_ntz"
    ),
    "handoff_files": (
        "file_id bigint, file_path string, layout string, file_bytes binary, landed_at timestamp_ntz"
    ),
    "listing_pages": "page_id bigint, url string, html string, fetched_at timestamp_ntz",
    "lookup_requests": (
        "request_id bigint, requested_at timestamp_ntz, route string, lookup_text string, "
        "search_term string, page_no int, page_size int"
    ),
}


def table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(
        escape_glob(table_path(data_dir, table))
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream, picking up Parquet files as they are added."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BATCH_BYTES}
    )
    reader = spark.readStream.schema(SCHEMAS[table]).options(**rate_limit)
    # A streaming source requires a plain path to be a directory, so use a glob to also support a single file.
    escaped_path = escape_glob(table_path(data_dir, table))
    return reader.parquet(f"{escaped_path[:-1]}[{escaped_path[-1]}]")
