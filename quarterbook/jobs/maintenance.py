"""Jobs that update stored tables with new deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from quarterbook.functions.periods import PERIOD_COLUMNS
from quarterbook.operators import accounts, entities, facts, history
from quarterbook.operators.joins import lookup_join
from quarterbook.operators.rows import union_all
from quarterbook.plans import inputs
from quarterbook.sinks.merged import MergedTable, compute_content_hash
from quarterbook.sinks.outputs import Outputs, run_concurrently
from quarterbook.sources import registry, statements
from quarterbook.storage import materialize


def reload_periods(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Seed the fact table from the ledger, then overwrite only the periods in the statement feed.

    Returns the row count and total of the stored facts per operator and period.
    """
    outputs = Outputs(spark, output, "reload-periods")

    def write_facts(df: DataFrame, reloaded: bool) -> DataFrame:
        flagged_facts = facts.to_facts(df).withColumn("reloaded", lit(reloaded))
        return outputs.write_periods("facts", flagged_facts, keep_others=reloaded)

    if not outputs.has("facts"):
        write_facts(inputs.ledger(spark, data_dir), reloaded=False)
    stored_facts = write_facts(
        statements.claims_from_lines(inputs.lines(spark, data_dir)), reloaded=True
    )
    totals = facts.aggregate_entity_totals(stored_facts, [*PERIOD_COLUMNS, "reloaded"])
    return totals.select("entity_id", *PERIOD_COLUMNS, "n_rows", "total", "reloaded")


def merge_deliveries(lines: DataFrame, outputs: Outputs) -> DataFrame:
    """Upsert pending deliveries into ``balances`` and return the current balances.

    Lines without an operator or an account go to ``rejected_lines``. A delivery is identified by its ID
    and a digest of its line IDs, so one with new lines is merged again; this is idempotent for its old lines.
    A backlog is merged one landing year at a time, oldest first, so an interruption loses at most one batch.
    """
    spark = outputs.spark
    parsed_lines = statements.parse_lines(lines)
    deliveries = lines.groupBy("delivery_id").agg(
        expr("year(min(landed_at)) AS year"),
        expr("sum(cast(xxhash64(line_id) AS decimal(38,0))) AS digest"),
    )
    get_latest = accounts.latest_balances
    balances = MergedTable(
        spark, outputs.path("balances"), get_latest(parsed_lines).schema, get_latest
    )
    rejected_lines = MergedTable(
        spark,
        outputs.path("rejected_lines"),
        parsed_lines.schema,
        lambda df: df.distinct(),
    )
    applied_deliveries = MergedTable(
        spark, outputs.path("applied_deliveries"), deliveries.schema
    )

    def merge_batch(batch: DataFrame) -> None:
        load_id = compute_content_hash(batch)
        batch_lines = lookup_join(
            parsed_lines, batch.select("delivery_id"), ["delivery_id"], "left_semi"
        )
        run_concurrently(
            lambda: balances.merge(
                load_id, get_latest(batch_lines.filter(accounts.is_postable()))
            ),
            lambda: rejected_lines.merge(
                load_id, batch_lines.filter(~accounts.is_postable())
            ),
        )
        applied_deliveries.merge(load_id, batch)

    pending = materialize(
        deliveries.join(applied_deliveries.read(), deliveries.columns, "left_anti")
    )
    for (year,) in sorted(pending.select("year").distinct().collect()):
        merge_batch(pending.filter(col("year") == year))
    return balances.read().drop("landed_at")


def upsert_restatements(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the statement feed into the stored account balances; restatements replace earlier balances."""
    return merge_deliveries(
        inputs.lines(spark, data_dir), Outputs(spark, output, "restatements")
    )


def upsert_entities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the standard registry downloads into the stored dimension. Rows are never deleted."""
    records = inputs.load_standard_registry_records(spark, data_dir)
    updates = materialize(registry.last_landed(facts.filter_keyed_rows(records)))
    path = Outputs(spark, output, "upsert-entities").path("entities")
    table = MergedTable(spark, path, updates.schema, registry.last_landed)
    # The seed rows have no landing timestamp, so any download takes precedence over them.
    seed_entities = inputs.load_entities(spark, data_dir)
    table.merge("start", union_all([seed_entities, updates.limit(0)]))
    if load_id := compute_content_hash(updates):
        table.merge(load_id, updates)
    return entities.classify_merge_outcomes(table.read_loads(["start"]), table.read())


def registry_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each operator's versions and their validity intervals (SCD Type 2) from all standard downloads."""
    records = inputs.load_standard_registry_records(spark, data_dir)
    return Outputs(spark, output, "registry-history").write_table(
        "registry_history", history.registry_history(records)
    )


def refresh_enrichment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the full ledger with the registry's current tax IDs, names and states; return the repaired rows."""
    current_entities = inputs.load_entities(spark, data_dir)
    repaired_ledger = entities.refresh_enrichment(
        inputs.ledger(spark, data_dir), current_entities
    )
    stored_ledger = Outputs(spark, output, "refresh-enrichment").write_table(
        "repaired_ledger", repaired_ledger
    )
    return stored_ledger.filter("repair IS NOT NULL").select(
        "row_id", "entity_id", *entities.ENRICHMENT_COLUMNS, "repair"
    )
