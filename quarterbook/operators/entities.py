"""Build the operator dimension and enrich ledger rows with it. An entity is one registered operator."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from quarterbook.functions.text import state_or_unknown
from quarterbook.operators.joins import lookup_join
from quarterbook.operators.rows import keep_first

ENTITY_ATTRIBUTES = ("tax_id", "legal_name", "category", "state_code")
ENRICHMENT_COLUMNS = ("tax_id", "legal_name", "state_code")


def get_current_entities(
    registry: DataFrame, attribute_cols: Sequence[str] = ENTITY_ATTRIBUTES
) -> DataFrame:
    """Return the first registry row for each entity ID, with the requested columns."""
    keyed = registry.filter("entity_id IS NOT NULL").select(
        "entity_id", "row_no", *attribute_cols
    )
    return keep_first(keyed, ["entity_id"], ["row_no"])


def dedup_registry(registry: DataFrame) -> DataFrame:
    """Deduplicate by entity ID, keeping the first row and adding a row count and an attribute conflict flag."""
    attributes = struct(*ENTITY_ATTRIBUTES)
    return (
        registry.filter("entity_id IS NOT NULL")
        .groupBy("entity_id")
        .agg(
            F.min(struct("row_no", *ENTITY_ATTRIBUTES)).alias("first"),
            expr("count(*) AS n_rows"),
            (F.min(attributes) != F.max(attributes)).alias("has_conflict"),
        )
        .select("entity_id", "first.*", "n_rows", "has_conflict")
    )


def enrich_with_registry(
    ledger: DataFrame, entities: DataFrame, costly_rows: bool = False
) -> DataFrame:
    """Add the operator's tax ID, name and state to every row, without dropping or duplicating rows.

    Set ``costly_rows`` when the ledger is parsed from files and should not be recomputed.
    """
    attributes = entities.select("entity_id", *ENRICHMENT_COLUMNS)
    enriched = lookup_join(
        ledger, attributes, ["entity_id"], "left", costly_rows=costly_rows
    )
    return enriched.select(
        *ledger.columns, "tax_id", "legal_name", state_or_unknown().alias("state_code")
    )


def attach_state_if_missing(ledger: DataFrame, entities: DataFrame) -> DataFrame:
    """Fill in the state from the registry for rows whose source had no state column.

    A multi-source ledger tracks this per row in ``has_state``. A state provided by the source is
    kept, even when empty. ``from_registry`` indicates where each row's state came from.
    """
    if "has_state" not in ledger.columns:
        if "state_code" in ledger.columns:
            return ledger.withColumn("from_registry", lit(False))
        ledger = ledger.selectExpr(
            "*", "false AS has_state", "cast(NULL AS string) AS state_code"
        )
    states = entities.selectExpr("entity_id", "state_code AS _registered")
    resolved_cols = {
        "state_code": expr("if(has_state, state_code, _registered)"),
        "from_registry": expr("NOT has_state"),
    }
    joined = lookup_join(ledger, states, ["entity_id"], "left", costly_rows=True)
    return joined.withColumns(resolved_cols).drop("_registered")


def refresh_enrichment(ledger: DataFrame, entities: DataFrame) -> DataFrame:
    """Refresh each row's enrichment columns. ``repair`` is "filled", "changed", or null if unchanged."""
    current = struct("tax_id", "legal_name", state_or_unknown().alias("state_code"))
    joined = lookup_join(
        ledger,
        entities.select("entity_id", current.alias("_new")),
        ["entity_id"],
        "left",
    )
    repair_sql = """
        CASE WHEN _new != struct(tax_id, legal_name, state_code)
             THEN if(tax_id IS NULL AND legal_name IS NULL, 'filled', 'changed') END"""
    refreshed_cols = {
        name: expr(f"if(_new IS NULL, {name}, _new.{name})")
        for name in ENRICHMENT_COLUMNS
    }
    return joined.withColumns({**refreshed_cols, "repair": expr(repair_sql)}).select(
        *ledger.columns, "repair"
    )


def classify_merge_outcomes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Classify each operator in a merged dimension as inserted, updated or unchanged."""
    previous = before.select("entity_id", struct(*ENTITY_ATTRIBUTES).alias("_before"))
    outcome_sql = f"""
        CASE WHEN _before IS NULL THEN 'inserted'
             WHEN _before != struct({", ".join(ENTITY_ATTRIBUTES)}) THEN 'updated'
             ELSE 'unchanged' END AS outcome"""
    return after.join(previous, "entity_id", "left").selectExpr(
        "entity_id", *ENTITY_ATTRIBUTES, outcome_sql
    )
