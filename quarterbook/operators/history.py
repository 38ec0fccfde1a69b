"""Operator version history (SCD Type 2) and point-in-time lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, asc_nulls_last, expr, struct

from quarterbook.functions.text import state_or_unknown
from quarterbook.operators.entities import ENTITY_ATTRIBUTES, ENRICHMENT_COLUMNS
from quarterbook.operators.joins import lookup_join
from quarterbook.operators.ordering import number_rows, with_previous
from quarterbook.operators.rows import keep_first, union_all


def registry_history(records: DataFrame) -> DataFrame:
    """Build SCD Type 2 history, collapsing an operator's consecutive identical snapshots into one version."""
    snapshots = keep_first(
        records.filter("entity_id IS NOT NULL").select(
            "entity_id",
            "file_id",
            "record_no",
            "landed_at",
            struct(*ENTITY_ATTRIBUTES).alias("values"),
        ),
        ["entity_id", "file_id"],
        ["record_no"],
    )
    order_by = ["landed_at", "file_id"]
    partition_by = ["entity_id"]
    changes = with_previous(
        snapshots, "values", "before", order_by, partition_by
    ).filter("NOT values <=> before")
    versions = number_rows(
        changes.drop("before", "record_no"), "version_no", order_by, partition_by
    )
    end_times = versions.selectExpr(
        "entity_id", "version_no - 1 AS version_no", "landed_at AS valid_to"
    )
    return versions.join(end_times, ["entity_id", "version_no"], "left").selectExpr(
        "entity_id",
        "cast(version_no AS int)",
        "values.*",
        "landed_at AS valid_from",
        "valid_to",
    )


def enrich_as_of(
    lines: DataFrame, history: DataFrame, entities: DataFrame
) -> DataFrame:
    """Enrich each line with the operator version in effect at its ``landed_at`` (an as-of join).

    Before an operator's first version, its row in ``entities`` is used as version 0. A range join
    would compare each of an operator's lines with every version. Instead, distinct landing times
    are unioned with the versions and sorted, and the preceding version is forward-filled.
    """

    def select_versions(
        df: DataFrame, valid_from_sql: str, version_no_sql: str
    ) -> DataFrame:
        version = struct(expr(f"{version_no_sql} AS version_no"), *ENRICHMENT_COLUMNS)
        return df.select(
            "entity_id",
            expr(f"{valid_from_sql} AS landed_at"),
            version.alias("version"),
        )

    timeline = union_all(
        [
            select_versions(entities, "cast(NULL AS timestamp_ntz)", "0"),
            select_versions(history, "valid_from", "version_no"),
            lines.filter("entity_id IS NOT NULL")
            .select("entity_id", "landed_at")
            .distinct(),
        ]
    )
    order_by = [asc_nulls_first("landed_at"), asc_nulls_last("version.version_no")]
    effective_versions = with_previous(
        timeline, "version", "held", order_by, ["entity_id"]
    ).filter("version IS NULL")
    enriched = lookup_join(
        lines, effective_versions.drop("version"), ["entity_id", "landed_at"], "left"
    )
    return enriched.select(*lines.columns, "held.*").withColumn(
        "state_code", state_or_unknown()
    )
