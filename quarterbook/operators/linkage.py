"""Group related operators by tax ID root or legal name, and fuzzy-match legal names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quarterbook.functions.money import sum_or_zero
from quarterbook.functions.tax_id import COMPANY_ROOT_LENGTH
from quarterbook.functions.text import fold_name
from quarterbook.operators.facts import aggregate_entity_totals
from quarterbook.operators.graph import connected_components
from quarterbook.operators.joins import lookup_join
from quarterbook.operators.similarity import find_similar_pairs
from quarterbook.operators.validation import validate_tax_ids
from quarterbook.storage import materialize


def find_similar_legal_names(registry: DataFrame) -> DataFrame:
    """Return pairs of normalized legal names with an edit distance of 1 or 2."""
    return find_similar_pairs(
        registry.select(fold_name("legal_name").alias("name")).filter("name != ''")
    )


def build_entity_groups(entities: DataFrame, ledger: DataFrame) -> DataFrame:
    """Group operators transitively by shared tax ID root or name, adding each group's size and total expenses."""
    components = connected_components(_build_edges(entities)).withColumnRenamed(
        "node", "entity_id"
    )
    members = entities.join(components, "entity_id", "left").selectExpr(
        "entity_id", "coalesce(root, entity_id) AS group_id"
    )
    group_stats = (
        members.join(aggregate_entity_totals(ledger), "entity_id", "left")
        .groupBy("group_id")
        .agg(expr("count(*) AS group_size"), sum_or_zero("total").alias("group_total"))
    )
    return lookup_join(members, group_stats, ["group_id"]).select(
        "entity_id", "group_id", "group_size", "group_total"
    )


def _build_edges(entities: DataFrame) -> DataFrame:
    """Link each operator to the lowest entity ID sharing a match key, forming a star to avoid all-pairs edges."""
    normalized = validate_tax_ids(entities).select(
        "entity_id",
        expr(
            f"if(tax_id_valid, left(tax_digits, {COMPANY_ROOT_LENGTH}), NULL) AS tax_root"
        ),
        fold_name("legal_name").alias("name"),
    )
    exploded = normalized.selectExpr(
        "entity_id", "posexplode(array(tax_root, name)) AS (kind, trait)"
    )
    match_keys = materialize(exploded.filter("trait != ''"))
    key_stats = match_keys.groupBy("kind", "trait").agg(
        expr("min(entity_id) AS low"), expr("count(*) AS n")
    )
    linked = lookup_join(match_keys, key_stats.filter("n > 1"), ["kind", "trait"])
    return linked.selectExpr("entity_id AS high", "low").filter("high > low")
