"""Reporting stage: build the dashboard overview and the three standard reports from upstream outputs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from quarterbook.functions.periods import DEFAULT_YEAR
from quarterbook.jobs.consolidate import report_unusable_registry
from quarterbook.jobs.exports import write_overview
from quarterbook.operators import growth, market, regions
from quarterbook.operators.entities import attach_state_if_missing
from quarterbook.operators.rows import union_all
from quarterbook.sinks.outputs import Outputs, run_concurrently
from quarterbook.sinks.warehouse import Warehouse
from quarterbook.sources import folders
from quarterbook.sources.registry import TOKEN_HEADERS
from quarterbook.storage import stash

ANSWER_COLUMNS = (
    *("answer", "rank_no", "legal_name", "state_code", "total"),
    *("base_total", "target_total", "growth_pct", "n_entities", "mean"),
)


def answer_questions(
    spark: SparkSession,
    ledger_path: str,
    registry_path: str | None,
    output: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Write the overview and the growth, state and market reports from a stored ledger, and return their union.

    Without a usable registry, reports that need operator data are empty; the others are still produced.
    """
    outputs = Outputs(spark, output, "answers")
    ledger = folders.read_ledger(spark, ledger_path)
    registry_df = folders.read_registry_if_usable(spark, registry_path)
    report_unusable_registry(registry_df, outputs)
    return _write_answers(
        ledger,
        stash(folders.extract_entities(registry_df, TOKEN_HEADERS)),
        year,
        outputs,
    )


def answer_from_warehouse(
    spark: SparkSession,
    warehouse_path: str,
    output: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Write the overview and the three reports from a warehouse, looking up each fact's state by operator."""
    if not Outputs(spark, warehouse_path).has("expenses"):
        raise FileNotFoundError(f"no warehouse at {warehouse_path}")
    warehouse = Warehouse(spark, warehouse_path)
    outputs = Outputs(spark, output, "answers")
    return _write_answers(
        warehouse.read("expenses"), warehouse.read("entities"), year, outputs
    )


def answer_from_handoff(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the overview and the three reports from the landed hand-off files and raw registry files."""
    paths = (
        folders.resolve_landed_path(spark, data_dir, table)
        for table in ("handoff_files", "registry_files")
    )
    return answer_questions(spark, *paths, output)


def _write_answers(
    ledger: DataFrame, entities: DataFrame, year: int, outputs: Outputs
) -> DataFrame:
    reports = {
        "top_growth": growth.top_growth(ledger, entities, year),
        "state_mean_per_entity": regions.state_mean_per_entity(ledger, entities),
        "above_market_by_quarter": market.above_market_by_quarter(ledger).withColumn(
            "rank_no", lit(1)
        ),
    }
    # Pre-aggregate amounts before looking up missing states to reduce the join to a few rows per operator.
    state_columns = [
        name for name in ("has_state", "state_code") if name in ledger.columns
    ]
    entity_totals = ledger.groupBy("entity_id", *state_columns).agg(
        F.sum("amount").alias("amount")
    )
    written_dfs = run_concurrently(
        lambda: write_overview(
            attach_state_if_missing(entity_totals, entities), outputs
        ),
        *(partial(outputs.write_table, name, df) for name, df in reports.items()),
    )
    tagged_dfs = [
        df.withColumn("answer", lit(name))
        for name, df in zip(["expense_overview", *reports], written_dfs)
    ]
    return union_all(tagged_dfs).select(*ANSWER_COLUMNS)
