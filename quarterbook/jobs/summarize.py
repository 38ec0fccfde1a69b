"""Stage 2: validate the ledger and summarise it by company name and state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, timestamp_micros

from quarterbook.functions.moments import merge_moments
from quarterbook.functions.money import round_money
from quarterbook.operators import summary, validation
from quarterbook.operators.rows import union_all
from quarterbook.sinks.merged import MergedTable, compute_content_hash
from quarterbook.sinks.outputs import Outputs, run_concurrently
from quarterbook.sources import folders
from quarterbook.sources.tables import read_table, table_path
from quarterbook.storage import escape_glob, materialize

# Maps each summary column to its export header.
SUMMARY_HEADERS = {
    "legal_name": "RazaoSocial",
    "state_code": "UF",
    "total": "Valor_Total",
    "mean": "Media_Trimestral",
    "stddev": "Desvio_Padrao",
    "n_rows": "Qtd_Registros",
}


def write_summary(ledger: DataFrame, outputs: Outputs) -> DataFrame:
    """Write ``summary`` and its two exports in rank order, plus the ``validation_counts`` report."""
    moments, quality_counts = summary.compute_moments_and_quality_counts(ledger)
    ranked = summary.rank_by_total(moments)
    stored_summary, *_ = run_concurrently(
        lambda: outputs.write_table("summary", ranked),
        lambda: outputs.export(
            "summary",
            ranked.withColumn("stddev", round_money("stddev")),
            SUMMARY_HEADERS,
        ),
        lambda: outputs.write_json("validation_counts", quality_counts),
    )
    return stored_summary


def summarize_ledger(
    spark: SparkSession, ledger_path: str, output: str | None = None
) -> DataFrame:
    """Summarise a ledger table or a folder of hand-off files. Raises an error if the input is missing."""
    return write_summary(
        folders.read_ledger(spark, ledger_path), Outputs(spark, output, "summarize")
    )


def summarize_expenses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the ledger and export its statistics per company name and state, by descending total."""
    return summarize_ledger(spark, table_path(data_dir, "expense_ledger"), output)


def validate_ledger_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate ledger rows and write them to the ``verdict=valid`` or ``verdict=rejected`` partition in one pass."""
    validated = validation.validate_rows(read_table(spark, data_dir, "expense_ledger"))
    labelled = validated.selectExpr("*", "if(is_valid, 'valid', 'rejected') AS verdict")
    stored_rows = Outputs(spark, output, "validate").write_table(
        "validated_rows", labelled, "verdict"
    )
    return stored_rows.select(
        "row_id", "amount", "tax_id_valid", "amount_valid", "is_valid"
    )


def refresh_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally merge new ledger rows into the summary; return cumulative group statistics per filing year.

    The table stores exact moments, so late-arriving rows are added to their year without reprocessing
    earlier loads. Each load is committed together with a bitmap of its row IDs, so no row is
    double-counted, even if it is redelivered in another file or replayed after an interruption.
    """
    outputs = Outputs(spark, output, "refresh-summary")
    path = table_path(data_dir, "expense_ledger")
    files = spark.read.load(escape_glob(path), "binaryFile").select(
        "path", "length", "modificationTime"
    )
    applied_files = MergedTable(spark, outputs.path("applied_files"), files.schema)
    new_files = materialize(
        files.join(applied_files.read(), files.columns, "left_anti")
    )
    min_mtime_micros = new_files.selectExpr(
        "unix_micros(min(modificationTime))"
    ).first()[0]
    # Filtering on file metadata lets Spark prune older files without opening them.
    is_recent = col("_metadata.file_modification_time") >= timestamp_micros(
        lit(min_mtime_micros).cast("bigint")
    )
    bitmap_exprs = [
        "shiftright(row_id, 6) AS id_word",
        "shiftleft(1L, int(row_id & 63)) AS id_bit",
    ]
    recent_rows = read_table(spark, data_dir, "expense_ledger").filter(is_recent)
    candidates = recent_rows.selectExpr(
        "*", "year(filed_at) AS load_year", *bitmap_exprs
    )

    table = MergedTable(
        spark, outputs.path("summary_loads"), _aggregate_load(candidates).schema
    )
    applied_ids = (
        table.read()
        .filter("id_word IS NOT NULL")
        .groupBy("id_word")
        .agg(expr("bit_or(id_bits) AS id_bits"))
    )
    pending = materialize(
        _aggregate_load(
            candidates.join(applied_ids, "id_word", "left").filter(
                "coalesce(id_bits & id_bit, 0) = 0"
            )
        )
    )
    for (year,) in sorted(pending.select("load_year").distinct().collect()):
        batch = pending.filter(col("load_year") == year)
        table.merge(f"{year}-{compute_content_hash(batch)}", batch)
    if load_id := compute_content_hash(new_files):
        applied_files.merge(load_id, new_files)

    yearly_moments = (
        table.read()
        .filter("id_word IS NULL")
        .groupBy("load_year", *summary.GROUP_KEYS)
        .agg(*merge_moments())
    )
    statistics = summary.compute_group_statistics(
        summary.compute_cumulative_moments(yearly_moments, "load_year"),
        keep=["load_year"],
    )
    return statistics.select("load_year", *SUMMARY_HEADERS)


def _aggregate_load(df: DataFrame) -> DataFrame:
    """Return the union of summary group moments and 64-bit words of the row ID bitmap, per filing year."""
    id_bitmap = df.groupBy("load_year", "id_word").agg(
        expr("bit_or(id_bit) AS id_bits")
    )
    return union_all([summary.compute_group_moments(df, ["load_year"]), id_bitmap])
