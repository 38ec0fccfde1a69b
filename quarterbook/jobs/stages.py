"""The end-to-end pipeline: consolidation, summary and SQL export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from quarterbook.functions.money import TOTAL_TYPE, sum_or_zero
from quarterbook.jobs.consolidate import crawl_and_consolidate
from quarterbook.jobs.exports import write_sql_inserts
from quarterbook.jobs.summarize import write_summary
from quarterbook.operators.facts import to_facts
from quarterbook.operators.rows import union_all
from quarterbook.sinks.outputs import Outputs
from quarterbook.sources import folders, registry


class StageFailedError(RuntimeError):
    """Raised when a stage fails. Downstream stages are not run."""

    def __init__(self, stage: str, cause: Exception) -> None:
        super().__init__(f"stage '{stage}' failed: {cause}")
        self.stage = stage


def _run_consolidate_stage(data_dir: str, outputs: Outputs) -> None:
    crawl_and_consolidate(outputs.spark, data_dir, outputs.folder)


def _run_summarize_stage(data_dir: str, outputs: Outputs) -> None:
    write_summary(outputs.read_table("ledger"), outputs)


def _run_export_sql_stage(data_dir: str, outputs: Outputs) -> None:
    facts = to_facts(outputs.read_table("ledger"))
    registry_files = folders.read_landed(outputs.spark, data_dir, "registry_files")
    records = registry.read_by_header(registry_files, registry.TOKEN_HEADERS)
    write_sql_inserts(
        outputs.write_table("entities", registry.deduplicate_entities(records)),
        facts,
        outputs,
    )


STAGES = {
    "consolidate": _run_consolidate_stage,
    "summarize": _run_summarize_stage,
    "export-sql": _run_export_sql_stage,
}


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_stage: str = "consolidate",
) -> DataFrame:
    """Run consolidation, summary and SQL export in order; return the row count and total of each output.

    Stages share data only through written outputs, and each overwrites its own. An interrupted run can
    restart from the beginning or resume from ``first_stage``; a partially written ledger is never read.
    """
    outputs = Outputs(spark, output, "all-stages")
    stage_names = list(STAGES)
    for name in stage_names[stage_names.index(first_stage) :]:
        try:
            STAGES[name](data_dir, outputs)
        except Exception as error:
            raise StageFailedError(name, error) from error
    ledger = outputs.read_table("ledger")
    return union_all(
        [
            _summarize_output("ledger", ledger, sum_or_zero()),
            _summarize_output(
                "summary", outputs.read_table("summary"), sum_or_zero("total")
            ),
            _summarize_output(
                "entity_inserts",
                outputs.read_table("entities"),
                lit(None).cast(TOTAL_TYPE),
            ),
            _summarize_output("expense_inserts", to_facts(ledger), sum_or_zero()),
        ]
    )


def _summarize_output(name: str, df: DataFrame, total: Column) -> DataFrame:
    return df.agg(
        lit(name).alias("output_name"), expr("count(*) AS n_rows"), total.alias("total")
    )
