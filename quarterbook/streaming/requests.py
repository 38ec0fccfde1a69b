"""Streaming responses to logged history lookup requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from quarterbook.functions.money import coalesce_zero
from quarterbook.operators import lookup
from quarterbook.operators.entities import get_current_entities
from quarterbook.sinks.merged import MergedTable
from quarterbook.sinks.outputs import Outputs
from quarterbook.sources.tables import read_table, stream_table
from quarterbook.storage import materialize
from quarterbook.streaming.runner import process_available_batches

ANSWERS_SCHEMA = "request_id bigint, entity_id bigint, n_rows bigint, total decimal(28,2), latest_period string"


def stream_history_lookups(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Store one response per history request, including requests with unknown identifiers.

    The ledger is pre-aggregated per operator before the stream starts, so micro-batches never scan it.
    """
    outputs = Outputs(spark, output, "stream-lookups")
    entities = get_current_entities(
        read_table(spark, data_dir, "operator_registry"), ["tax_id"]
    )
    history_summaries = lookup.summarize_entity_history(
        read_table(spark, data_dir, "expense_ledger")
    )
    entity_lookup = materialize(entities.join(history_summaries, "entity_id", "left"))
    responses_table = MergedTable(spark, outputs.path("answers"), ANSWERS_SCHEMA)

    def write_responses(batch_name: str, batch_df: DataFrame) -> None:
        zero_defaults = {
            "n_rows": expr("coalesce(n_rows, 0)"),
            "total": coalesce_zero("total"),
        }
        responses_table.merge(
            batch_name,
            lookup.resolve_identifiers(batch_df, entity_lookup, "left").withColumns(
                zero_defaults
            ),
        )

    requests = stream_table(spark, data_dir, "lookup_requests", files_per_batch)
    process_available_batches(
        lookup.extract_requested_identifiers(requests, "history"),
        outputs,
        write_responses,
    )
    return responses_table.read()
