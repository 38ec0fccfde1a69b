"""Stage 1: consolidate raw statement files and archives into the enriched claims-expense ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quarterbook.operators.entities import enrich_with_registry
from quarterbook.operators.joins import lookup_join
from quarterbook.operators.rows import keep_last, union_all
from quarterbook.sinks.outputs import Outputs, run_concurrently
from quarterbook.sources import folders, listings, registry, statements
from quarterbook.sources.archives import (
    corrupt_archives,
    get_member_files,
    read_member_lines,
    screen_archives,
    unpack_archives,
)
from quarterbook.sources.delimited import is_text_file
from quarterbook.sources.handoff import LEDGER_HEADERS
from quarterbook.sources.tables import read_table, table_path
from quarterbook.storage import materialize, stash


def consolidate_files(
    spark: SparkSession,
    statements_path: str,
    registry_path: str | None,
    output: str | None = None,
) -> DataFrame:
    """Consolidate a directory tree of statement files and return the resulting ledger.

    Writes ``ledger``, ``ledger_csv``, ``ledger_csv_gz`` and the ``skipped_files`` report. Without a
    usable registry, all rows are kept but have no tax ID or name.
    """
    files = folders.read_files(spark, statements_path, folders.TEXT_FILES).filter(
        is_text_file()
    )
    entities = folders.extract_entities(
        folders.read_registry_if_usable(spark, registry_path), registry.RANKED_HEADERS
    )
    return _write_ledger(
        Outputs(spark, output, "consolidate"), files, ["file_id"], entities
    )


def consolidate_expenses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Consolidate the landed statement files and enrich them with the current operator registry."""
    paths = folders.resolve_landed_path(spark, data_dir, "statement_files"), table_path(
        data_dir, "operator_registry"
    )
    return consolidate_files(spark, *paths, output)


def write_ledger_from_archives(
    archives: DataFrame, registry_df: DataFrame, outputs: Outputs
) -> DataFrame:
    """Write the ledger from the latest valid archive per URL, along with reports of all skipped inputs."""
    unpacked = stash(unpack_archives(archives))
    statuses = stash(screen_archives(unpacked))
    superseded_ids = statuses.filter("status = 'superseded'").select("archive_id")
    members = get_member_files(
        lookup_join(unpacked, superseded_ids, ["archive_id"], "left_anti"),
        ["url", "member"],
    )
    files = members.selectExpr("*", "url AS source", "member AS file_path")
    entities = folders.extract_entities(registry_df, registry.RANKED_HEADERS)
    return run_concurrently(
        lambda: _write_ledger(outputs, files, ["source", "member"], entities),
        lambda: outputs.write_table(
            "skipped_archives", statuses.filter("status != 'ok'")
        ),
        lambda: report_unusable_registry(registry_df, outputs),
    )[0]


def consolidate_archives(
    spark: SparkSession,
    archives_path: str,
    registry_path: str | None,
    output: str | None = None,
) -> DataFrame:
    """Consolidate a directory tree of downloaded ZIP archives and return the resulting ledger.

    Writes the ``consolidate_files`` outputs plus the ``skipped_archives`` and ``skipped_registry_files`` reports.
    """
    archives = folders.read_archives(spark, archives_path)
    outputs = Outputs(spark, output, "consolidate")
    return write_ledger_from_archives(
        archives, folders.read_registry_if_usable(spark, registry_path), outputs
    )


def report_unusable_registry(registry_df: DataFrame, outputs: Outputs) -> None:
    """Report raw registry files that contribute no operators to the dimension. No-op for a typed registry."""
    if "file_bytes" in registry_df.columns:
        outputs.write_table(
            "skipped_registry_files",
            registry.find_unusable_files(registry_df, registry.TOKEN_HEADERS),
        )


def crawl_and_consolidate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Consolidate each site's latest archives and previously landed files, enriched from raw registry files.

    Writes the same ledger outputs as ``consolidate_files``, plus the ``skipped_archives``,
    ``skipped_files`` and ``skipped_registry_files`` reports.
    """
    outputs = Outputs(spark, output, "crawl")
    links = listings.extract_current_links(read_table(spark, data_dir, "listing_pages"))
    archive_links = listings.resolve_archive_links(
        listings.find_latest_period_links(links), links
    )
    members, skipped_archives = _extract_latest_archives(
        archive_links, read_table(spark, data_dir, "statement_archives")
    )
    landed_files = folders.read_landed(spark, data_dir, "statement_files").filter(
        is_text_file()
    )
    files = union_all(
        [
            members.selectExpr("*", "url AS source", "member AS file_path"),
            landed_files.selectExpr("*", "file_path AS source", "'' AS member"),
        ]
    )
    registry_files = folders.read_landed(spark, data_dir, "registry_files")
    entities = registry.deduplicate_entities(
        registry.read_by_header(registry_files, registry.RANKED_HEADERS)
    )
    skipped_registry_files = registry.find_unusable_files(
        registry_files, registry.RANKED_HEADERS
    )
    ledger, *_ = run_concurrently(
        lambda: _write_ledger(outputs, files, ["source", "member"], entities),
        lambda: outputs.write_table("skipped_archives", skipped_archives),
        lambda: outputs.write_table("skipped_registry_files", skipped_registry_files),
    )
    return ledger


def extract_archives(
    spark: SparkSession, archives_path: str, output: str | None = None
) -> DataFrame:
    """Extract archives into the ``members`` table, report ``corrupt_archives``, and return the members' lines."""
    outputs = Outputs(spark, output, "extract")
    unpacked = outputs.write_table(
        "members", unpack_archives(folders.read_archives(spark, archives_path))
    )
    outputs.write_table("corrupt_archives", corrupt_archives(unpacked))
    return read_member_lines(unpacked)


def scan_zip_archives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the text lines of the statement files inside all downloaded archives, reporting corrupt archives."""
    return extract_archives(
        spark,
        folders.resolve_landed_path(spark, data_dir, "statement_archives"),
        output,
    )


def _extract_latest_archives(
    archive_links: DataFrame, archives: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the members of the latest download per requested URL, and the URLs of missing or corrupt archives.

    Downloads are selected using metadata columns only, so unselected archives are never unpacked.
    """
    latest_downloads = keep_last(
        archives.select("url", "landed_at", "archive_id"),
        ["url"],
        ["landed_at", "archive_id"],
    )
    manifest = materialize(
        archive_links.selectExpr("archive_url AS url")
        .distinct()
        .join(latest_downloads, "url", "left")
    )
    selected_archives = lookup_join(
        archives, manifest.select("archive_id").dropna(), ["archive_id"], "left_semi"
    )
    unpacked = stash(unpack_archives(selected_archives.select("url", "archive_bytes")))
    missing_archives = manifest.filter("archive_id IS NULL").select(
        "url", lit("never downloaded").alias("error")
    )
    return get_member_files(unpacked, ["url", "member"]), missing_archives.unionByName(
        corrupt_archives(unpacked)
    )


def _write_ledger(
    outputs: Outputs, files: DataFrame, key: list[str], entities: DataFrame
) -> DataFrame:
    """Write and export the enriched claims, and report the status of files that contributed no rows.

    Files are parsed once. The report only needs each file's claims and its first record.
    """
    file_columns = [*key, "file_path"]
    parsed = stash(
        statements.read_statements(files, file_columns).filter(
            "is_kept OR record_no <= 1"
        )
    )

    def write_enriched_claims() -> DataFrame:
        claims = statements.filter_claims(parsed).drop("file_path")
        ledger = outputs.write_table("ledger", enrich_with_registry(claims, entities))
        outputs.export("ledger", ledger, LEDGER_HEADERS)
        return ledger

    def report_skipped_files() -> DataFrame:
        statuses = statements.compute_file_statuses(parsed, file_columns).select(
            *file_columns, "status"
        )
        return outputs.write_table("skipped_files", statuses.filter("status != 'ok'"))

    return run_concurrently(write_enriched_claims, report_skipped_files)[0]
