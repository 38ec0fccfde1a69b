"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest

from quarterbook.plans import analytics, ingestion, quality, serving
from tests.expected import QUERIES
from tests.support import get_query_plan, settings, get_shuffle_columns

READ_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.startswith("quarterbook.plans.")
]


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plan_has_no_cross_join_forced_broadcast_or_python_udf(
    spark, as_if_large, tiny_dir, name
):
    plan = get_query_plan(QUERIES[name](spark, tiny_dir))
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|BroadcastExchange|BatchEvalPython", plan
    )


def test_top_growth_pushes_down_filters_prunes_columns_and_limits_before_ranking(
    spark, tiny_dir
):
    plan = get_query_plan(analytics.top_growth(spark, tiny_dir))
    assert "EqualTo(ref_year,2025)" in plan and "In(ref_quarter, [1T,3T])" in plan
    assert (
        "struct<entity_id:bigint,ref_year:int,ref_quarter:string,amount:decimal(18,2)>"
        in plan
    )
    assert "struct<row_no:bigint,entity_id:bigint,legal_name:string>" in plan
    assert "TakeOrderedAndProject" in plan


def test_top_entities_per_state_applies_group_limit_before_shuffle(spark, tiny_dir):
    assert re.search(
        r"row_number\(\), 5, Partial",
        get_query_plan(analytics.top_entities_per_state(spark, tiny_dir)),
    )


def test_expensive_expressions_are_not_duplicated_in_filters(spark, tiny_dir):
    assert (
        get_query_plan(quality.reconcile_totals(spark, tiny_dir)).count(
            "regexp_replace(tax_id"
        )
        <= 2
    )
    assert (
        get_query_plan(ingestion.conform_statement_files(spark, tiny_dir)).count(
            "StringDecode.decode"
        )
        == 1
    )


@pytest.fixture
def stored(spark, monkeypatch):
    """Capture the intermediate DataFrames that a query checkpoints."""
    df_class, captured_dfs = type(spark.range(0)), []
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: captured_dfs.append(df.select("*")) or checkpoint(df),
    )
    return captured_dfs


def test_compare_to_market_scans_ledger_once(spark, as_if_large, sample_dir, stored):
    result = analytics.compare_to_market(spark, sample_dir)
    assert (
        sum(
            get_query_plan(df).count("expense_ledger.parquet")
            for df in [result, *stored]
        )
        == 1
    )


def test_entity_history_shuffles_regular_and_hot_key_rows_once_each(
    spark, as_if_large, sample_dir, stored
):
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        result = serving.entity_history(spark, sample_dir)
    assert [
        sum("amount#" in columns for columns in get_shuffle_columns(df))
        for df in [result, *stored]
    ] == [1, 1]
