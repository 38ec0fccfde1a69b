"""Ledger export jobs, including the stage 3 SQL export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct, to_csv

from quarterbook.operators import regions, reports
from quarterbook.operators.facts import to_facts, get_load_order_columns
from quarterbook.operators.rows import union_all
from quarterbook.operators.sizing import repartition_if_underpartitioned
from quarterbook.sinks.outputs import DELIMITED_FORMAT, Outputs, run_concurrently
from quarterbook.sources import folders
from quarterbook.sources.handoff import LEDGER_HEADERS
from quarterbook.sources.registry import TOKEN_HEADERS
from quarterbook.sources.tables import read_table, table_path
from quarterbook.storage import materialize


def write_sql_inserts(
    entities: DataFrame, facts: DataFrame, outputs: Outputs
) -> tuple[DataFrame, DataFrame]:
    """Write the INSERT statements and return the operators and facts with a ``statement`` column added.

    Output directories are numbered in execution order, since the foreign key requires loading operators first.
    """
    entities = reports.with_insert_statement(
        entities, reports.SQL_ENTITY_TABLE, reports.SQL_ENTITY_COLUMNS
    )
    facts = reports.with_insert_statement(
        facts, reports.SQL_EXPENSE_TABLE, reports.SQL_EXPENSE_COLUMNS
    )
    run_concurrently(
        lambda: outputs.write_lines("sql_1_entities", entities, "statement"),
        lambda: outputs.write_lines("sql_2_expenses", facts, "statement"),
    )
    return entities, facts


def export_sql(
    spark: SparkSession, ledger_path: str, registry_path: str, output: str | None = None
) -> DataFrame:
    """Export and return INSERT statements for a ledger and a registry, read from tables or raw files."""
    ledger = _repartition_ledger(folders.read_ledger(spark, ledger_path))
    entities = folders.read_entities(spark, registry_path, TOKEN_HEADERS)
    written_dfs = write_sql_inserts(
        entities,
        to_facts(ledger, get_load_order_columns(ledger)),
        Outputs(spark, output, "export-sql"),
    )
    return union_all(
        [
            df.withColumn("kind", lit(kind))
            for kind, df in zip(("entity", "expense"), written_dfs)
        ]
    )


def export_sql_inserts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export one safely quoted INSERT statement per operator and per ledger row with a non-null ``entity_id``."""
    paths = table_path(data_dir, "expense_ledger"), table_path(
        data_dir, "operator_registry"
    )
    return export_sql(spark, *paths, output).selectExpr(
        "kind", "coalesce(row_no, row_id) AS source_id", "statement"
    )


def export_consolidated(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the ledger as plain and compressed semicolon-delimited CSV, and return the serialized records."""
    ledger = _repartition_ledger(read_table(spark, data_dir, "expense_ledger"))
    Outputs(spark, output, "export-ledger").export("ledger", ledger, LEDGER_HEADERS)
    return ledger.select(
        to_csv(struct(*LEDGER_HEADERS), DELIMITED_FORMAT).alias("record")
    )


def export_json_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the ledger as JSON Lines, using the record format served by history lookups."""
    records = reports.with_json_text(
        _repartition_ledger(read_table(spark, data_dir, "expense_ledger"))
    )
    Outputs(spark, output, "export-json").write_lines(
        "ledger_json", records, "json_text"
    )
    return records.select("row_id", "entity_id", "json_text")


def expense_overview(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the dashboard JSON and return the grand total (rank 0) and the top five states by expenses."""
    return write_overview(
        read_table(spark, data_dir, "expense_ledger"),
        Outputs(spark, output, "overview"),
    )


def write_overview(ledger: DataFrame, outputs: Outputs) -> DataFrame:
    """Write ``overview`` as a single JSON document and return it flattened into rows."""
    overview = regions.build_overview(materialize(regions.compute_state_totals(ledger)))
    top_states_sql = (
        "transform(top_states, top -> struct(top.state_code AS uf, top.total AS total))"
    )
    document = overview.selectExpr(
        "total AS total_geral", f"{top_states_sql} AS top_ufs"
    )
    written_df = outputs.write_json("overview", document)
    entries_sql = (
        "array_prepend(top_ufs, struct(string(NULL) AS uf, total_geral AS total))"
    )
    return written_df.selectExpr(
        f"posexplode({entries_sql}) AS (rank_no, entry)"
    ).selectExpr("rank_no", "entry.uf AS state_code", "entry.total")


def _repartition_ledger(ledger: DataFrame) -> DataFrame:
    return repartition_if_underpartitioned(ledger, get_load_order_columns(ledger))
