"""Jobs that load raw files into typed tables, and typed tables into the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, lit

from quarterbook.functions.money import coalesce_zero
from quarterbook.functions.periods import PERIOD_COLUMNS, quarter_start_date
from quarterbook.jobs.consolidate import write_ledger_from_archives
from quarterbook.operators import audits, facts, summary
from quarterbook.operators.entities import ENTITY_ATTRIBUTES, ENRICHMENT_COLUMNS
from quarterbook.operators.joins import lookup_join
from quarterbook.operators.sizing import fits_broadcast
from quarterbook.sinks.outputs import Outputs, run_concurrently
from quarterbook.sinks.warehouse import Warehouse
from quarterbook.sources import folders, handoff, registry
from quarterbook.sources.tables import table_path
from quarterbook.storage import materialize, stash


def entities_from_files(
    spark: SparkSession, registry_path: str, output: str | None = None
) -> DataFrame:
    """Write the ``entities`` dimension and the ``skipped_registry_files`` report from raw registry files."""
    return _write_deduplicated_registry(
        spark, registry_path, registry.TOKEN_HEADERS, "entities", output
    )


def build_entities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the operator dimension from the landed registry files, matching columns by header tokens."""
    return entities_from_files(
        spark, folders.resolve_landed_path(spark, data_dir, "registry_files"), output
    )


def conform_registry_by_priority(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the enrichment lookup from the landed registry files, resolving the key column by header priority."""
    path = folders.resolve_landed_path(spark, data_dir, "registry_files")
    return _write_deduplicated_registry(
        spark, path, registry.RANKED_HEADERS, "registry_lookup", output
    )


def expenses_from_files(
    spark: SparkSession, handoff_path: str, output: str | None = None
) -> DataFrame:
    """Write the ``expenses`` fact table from hand-off files, with deterministic surrogate keys."""
    records = handoff.read_by_header(
        folders.read_files(spark, handoff_path, sep=handoff.SEPARATOR)
    )
    # Row numbering samples its input before sorting, so materialize it to avoid parsing every file twice.
    ledger = materialize(records.drop(*ENRICHMENT_COLUMNS))
    return Outputs(spark, output, "build-expenses").write_table(
        "expenses", facts.build_expenses(ledger)
    )


def build_expenses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build dated facts from the landed hand-off files, assigning surrogate keys in load order."""
    return expenses_from_files(
        spark, folders.resolve_landed_path(spark, data_dir, "handoff_files"), output
    )


def bulk_load_registry(
    spark: SparkSession,
    registry_path: str,
    output: str | None = None,
    layout: str | None = "standard",
) -> DataFrame:
    """Load standard registry files into ``operators`` by field position, and write the ``key_violations`` report.

    If ``layout`` is None, only files declared as standard are read.
    """
    outputs = Outputs(spark, output, "load-registry")
    files = folders.read_files(
        spark, registry_path, layout=layout, sep=registry.STANDARD_SEPARATOR
    )
    records = registry.read_by_position(files)
    operators = outputs.write_table(
        "operators",
        records.select("file_id", "record_no", "entity_id", *ENTITY_ATTRIBUTES),
    )
    outputs.write_table(
        "key_violations", audits.find_key_violations(operators, "entity_id")
    )
    return operators


def load_registry_positional(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Bulk-load the landed standard registry files by field position, including invalid and duplicate keys."""
    return bulk_load_registry(
        spark,
        folders.resolve_landed_path(spark, data_dir, "registry_files"),
        output,
        layout=None,
    )


def bulk_load_ledger(
    spark: SparkSession,
    handoff_path: str,
    output: str | None = None,
    layout: str | None = None,
) -> DataFrame:
    """Load hand-off files into ``expenses`` by field position, using ``layout`` or each file's declared layout.

    Only the exact quarter labels 1T to 3T are recognised; any other label defaults to October.
    """
    if layout is not None and layout not in handoff.LAYOUTS:
        raise ValueError(f"the layout must be one of {', '.join(handoff.LAYOUTS)}")
    records = handoff.read_by_position(
        folders.read_files(spark, handoff_path, layout=layout, sep=handoff.SEPARATOR)
    )
    dated_records = records.withColumn(
        "period_start", quarter_start_date(default_month=10, exact=True)
    )
    expenses = dated_records.select("file_id", "record_no", *facts.FACT_COLUMNS)
    return Outputs(spark, output, "load-ledger").write_table("expenses", expenses)


def load_ledger_positional(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Bulk-load the landed hand-off files, using the field order declared by each file's sender."""
    return bulk_load_ledger(
        spark, folders.resolve_landed_path(spark, data_dir, "handoff_files"), output
    )


def write_warehouse(
    ledger: DataFrame, entities: DataFrame, outputs: Outputs, database: str | None
) -> DataFrame:
    """Load the three ``warehouse`` tables, validate primary keys, and return the facts joined to their operators.

    Facts with an unregistered operator are still loaded, and are reported in ``orphan_expenses``.
    """
    warehouse = Warehouse(outputs.spark, outputs.path("warehouse"), database)
    run_concurrently(
        lambda: warehouse.load("entities", entities),
        lambda: warehouse.load("expenses", facts.build_expenses(ledger)),
        lambda: warehouse.load("expense_summary", summary.summarize_expenses(ledger)),
    )
    dimension = warehouse.read("entities")
    expenses = warehouse.read("expenses")

    def join_and_report_orphans() -> DataFrame:
        joined = lookup_join(
            expenses, dimension.withColumn("is_known", lit(True)), ["entity_id"], "left"
        )
        # Persist a shuffle join so that the report and the result do not each recompute it.
        joined = joined if fits_broadcast(dimension) else stash(joined)
        outputs.write_table(
            "orphan_expenses",
            joined.filter("is_known IS NULL").select(*expenses.columns),
        )
        return joined.selectExpr(
            "expense_id",
            *facts.FACT_COLUMNS,
            *ENTITY_ATTRIBUTES,
            "is_known IS NULL AS is_orphan",
        )

    return run_concurrently(
        join_and_report_orphans,
        lambda: _validate_primary_key(dimension, "entity_id"),
        lambda: _validate_primary_key(expenses, "expense_id"),
    )[0]


def load_warehouse(
    spark: SparkSession,
    ledger_path: str,
    registry_path: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load the warehouse from a ledger and a registry, and return the facts joined to their operators."""
    ledger = folders.read_ledger(spark, ledger_path)
    entities = folders.read_entities(spark, registry_path)
    return write_warehouse(
        ledger, entities, Outputs(spark, output, "warehouse"), database
    )


def warehouse_from_archives(
    spark: SparkSession,
    archives_path: str,
    registry_path: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Build the ledger and load the warehouse from downloaded ZIP archives and raw registry files.

    Writes the same outputs as ``consolidate_archives`` and ``write_warehouse``. Returns the fact row count
    and total per operator and period, with a zero-filled row for each operator without facts.
    """
    outputs = Outputs(spark, output, "warehouse")
    registry_files = folders.read_registry_if_usable(spark, registry_path)
    ledger = write_ledger_from_archives(
        folders.read_archives(spark, archives_path), registry_files, outputs
    )
    write_warehouse(
        ledger,
        folders.extract_entities(registry_files, registry.TOKEN_HEADERS),
        outputs,
        database,
    )
    warehouse = Warehouse(spark, outputs.path("warehouse"), database)
    totals = facts.aggregate_entity_totals(warehouse.read("expenses"), PERIOD_COLUMNS)
    joined = totals.join(
        warehouse.read("entities").withColumn("is_known", lit(True)),
        "entity_id",
        "full",
    )
    measures = [
        expr("coalesce(n_rows, 0) AS n_rows"),
        coalesce_zero("total").alias("total"),
    ]
    return joined.select(
        "entity_id",
        *PERIOD_COLUMNS,
        *measures,
        *ENTITY_ATTRIBUTES,
        isnull("is_known").alias("is_orphan"),
    )


def warehouse_from_downloads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the warehouse directly from the downloaded archives and the landed registry files."""
    paths = (
        folders.resolve_landed_path(spark, data_dir, table)
        for table in ("statement_archives", "registry_files")
    )
    return warehouse_from_archives(spark, *paths, output)


def load_star_schema(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create the warehouse and load it from the ledger and the registry. The load is idempotent."""
    paths = table_path(data_dir, "expense_ledger"), table_path(
        data_dir, "operator_registry"
    )
    return load_warehouse(spark, *paths, output)


def _write_deduplicated_registry(
    spark: SparkSession,
    path: str,
    rules: registry.HeaderRules,
    name: str,
    output: str | None,
) -> DataFrame:
    outputs = Outputs(spark, output, name)
    files = folders.read_files(spark, path)
    entities, _ = run_concurrently(
        lambda: outputs.write_table(
            name, registry.deduplicate_entities(registry.read_by_header(files, rules))
        ),
        lambda: outputs.write_table(
            "skipped_registry_files", registry.find_unusable_files(files, rules)
        ),
    )
    return entities


def _validate_primary_key(df: DataFrame, key: str) -> None:
    if n_violations := audits.count_key_violations(df, key):
        raise ValueError(f"{n_violations} stored values of {key} are null or repeated")
