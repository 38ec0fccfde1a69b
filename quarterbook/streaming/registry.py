"""Streaming upserts from registry files into the operator dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterbook.operators.entities import ENRICHMENT_COLUMNS
from quarterbook.sinks.merged import MergedTable
from quarterbook.sinks.outputs import Outputs
from quarterbook.sources import registry
from quarterbook.sources.tables import stream_table
from quarterbook.streaming.runner import process_available_batches


def stream_registry_upserts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert operators from registry files, regardless of layout or arrival order.

    Each row stores its file's landing time and the latest takes precedence, so the stream is stateless.
    """
    outputs = Outputs(spark, output, "stream-registry")
    files = stream_table(spark, data_dir, "registry_files", files_per_batch)
    records = registry.read_by_header(files, registry.RANKED_HEADERS)
    table = MergedTable(
        spark, outputs.path("entities"), records.schema, registry.last_landed
    )
    process_available_batches(
        records,
        outputs,
        lambda batch_name, batch_df: table.merge(
            batch_name, registry.last_landed(batch_df)
        ),
    )
    return table.read().select("entity_id", *ENRICHMENT_COLUMNS, "file_id")
