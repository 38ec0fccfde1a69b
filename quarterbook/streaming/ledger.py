"""Streaming aggregations over the expense ledger.

Each job processes the data that has arrived since its last run with the same output directory,
and returns the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr

from quarterbook.functions.periods import PERIOD_COLUMNS
from quarterbook.operators import facts, market, regions, summary
from quarterbook.sinks.merged import MergedTable, last_write_wins
from quarterbook.sinks.outputs import Outputs
from quarterbook.sources.tables import stream_table
from quarterbook.streaming.runner import process_available_batches

ABOVE_MARKET_SCHEMA = (
    "entity_id bigint, ref_year int, n_hits int, hit_total decimal(28,2)"
)


def stream_expense_summary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain expense statistics per company name and state, upserting the groups that change."""
    outputs = Outputs(spark, output, "stream-summary")
    ledger = stream_table(spark, data_dir, "expense_ledger", files_per_batch)
    moments = summary.compute_group_moments(
        ledger, extra=[expr("max(filed_at) AS last_filed_at")]
    )
    updates = summary.compute_group_statistics(moments, keep=["last_filed_at"])
    table = MergedTable(
        spark,
        outputs.path("summary"),
        updates.schema,
        last_write_wins(*summary.GROUP_KEYS),
    )
    process_available_batches(updates, outputs, table.merge)
    return table.read()


def stream_top_states(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each year's top five states and overall total, publishing after every micro-batch.

    Totals are stored for all states, since a negative amount can move any of them into the top five.
    """
    outputs = Outputs(spark, output, "stream-top-states")
    updates = regions.compute_state_totals(
        stream_table(spark, data_dir, "expense_ledger", files_per_batch), "ref_year"
    )
    key_columns = ["ref_year", "state_code"]
    totals_table = MergedTable(
        spark,
        outputs.path("state_totals"),
        updates.schema,
        last_write_wins(*key_columns),
    )

    def update_top_states(batch_name: str, batch_df: DataFrame) -> None:
        totals_table.merge(batch_name, batch_df)
        outputs.write_table(
            "top_states", regions.rank_states_by_year(totals_table.read())
        )

    process_available_batches(updates, outputs, update_top_states)
    if outputs.has("top_states"):
        return outputs.read_table("top_states")
    return regions.rank_states_by_year(totals_table.read())


def stream_above_market(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a table of operators above the market mean in two or more quarters of a year.

    A late filing changes the mean for all operators, so the years affected by a micro-batch are
    recomputed from the stored totals. Only changed rows are merged; an operator that no longer
    qualifies gets a tombstone (null ``n_hits``).
    """
    outputs = Outputs(spark, output, "stream-above-market")
    updates = facts.compute_quarterly_totals(
        stream_table(spark, data_dir, "expense_ledger", files_per_batch)
    )
    totals_table = MergedTable(
        spark,
        outputs.path("totals"),
        updates.schema,
        last_write_wins("entity_id", *PERIOD_COLUMNS),
    )
    key_columns = ["entity_id", "ref_year"]

    def get_qualifying_operators(df: DataFrame) -> DataFrame:
        return last_write_wins(*key_columns)(df).filter("n_hits IS NOT NULL")

    result_table = MergedTable(
        spark,
        outputs.path("above_market"),
        ABOVE_MARKET_SCHEMA,
        get_qualifying_operators,
    )

    def update_above_market(batch_name: str, batch_df: DataFrame) -> None:
        totals_table.merge(batch_name, batch_df)
        is_affected_year = col("ref_year").isin(
            batch_df.agg(collect_set("ref_year")).first()[0]
        )
        before = (
            result_table.read()
            .filter(is_affected_year)
            .selectExpr(*key_columns, "struct(n_hits, hit_total) AS before")
        )
        after = market.find_above_market_by_year(
            totals_table.read().filter(is_affected_year)
        )
        result_table.merge(
            batch_name,
            after.join(before, key_columns, "full").filter(
                "NOT before <=> struct(n_hits, hit_total)"
            ),
        )

    process_available_batches(updates, outputs, update_above_market)
    return result_table.read()
