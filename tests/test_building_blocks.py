"""Tests for the generic operators: correctness under skew and distribution of rows across tasks."""

import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, last, lit, row_number, spark_partition_id

from quarterbook import storage
from quarterbook.operators import audits, joins, ordering, rows
from quarterbook.operators.graph import connected_components
from quarterbook.operators.similarity import find_similar_pairs
from tests.support import assert_same_rows, edit_distance, settings, collect_tuples


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and another third have a null key."""
    return spark.range(0, 24_000, 1, 8).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 1000 END AS key"
    )


def largest_task_share(df) -> float:
    counts = [count for _, count in df.groupBy(spark_partition_id()).count().collect()]
    return max(counts) / sum(counts)


def get_join_strategies(df) -> set[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {
        strategy
        for strategy in ("BroadcastHashJoin", "SortMergeJoin")
        if strategy in plan
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_join_matches_equi_join(spark, as_if_large, skewed, how, null_safe):
    lookup_df = spark.range(1200).selectExpr(
        "nullif(id div 2, 77) AS key", "id AS value"
    )
    expected = joins.equi_join(skewed, lookup_df, ["key"], how, null_safe)
    assert_same_rows(
        joins.lookup_join(skewed, lookup_df, ["key"], how, null_safe), expected
    )


def test_salting_distributes_identical_rows_with_hot_or_null_keys(
    spark, as_if_large, skewed
):
    lookup_df = spark.range(1000).selectExpr("id AS key", "id AS value")
    assert (
        largest_task_share(skewed.select("key").join(lookup_df, "key", "left")) > 1 / 3
    )
    assert (
        largest_task_share(
            joins.lookup_join(skewed.select("key"), lookup_df, ["key"], "left")
        )
        < 0.15
    )


def test_unique_keys_are_not_salted(spark, as_if_large):
    df = spark.range(50_000).toDF("key")
    lookup_df = spark.range(1000).selectExpr("id AS key", "id AS value")
    with settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        assert joins.find_hot_keys(df, ["key"]) == []
        assert (
            "_salt"
            not in joins.lookup_join(df, lookup_df, ["key"])
            ._jdf.queryExecution()
            .toString()
        )


def test_find_hot_keys_returns_only_high_frequency_keys(skewed):
    is_hot = joins.key_hash(skewed, ["key"]).isin(joins.find_hot_keys(skewed, ["key"]))
    assert_same_rows(skewed.filter(is_hot).select("key").distinct(), [(0,), (None,)])


def test_scratch_context_deletes_temp_tables_and_keeps_results(spark):
    with storage.scratch(spark) as scratch:
        result = storage.stash(
            scratch.stash(spark.range(100).repartition(3)).groupBy().count()
        )
        assert storage.exists(spark, scratch.folder)
    assert not storage.exists(spark, scratch.folder)
    assert collect_tuples(result) == [(100,)]


def test_lookup_join_respects_broadcast_threshold(spark, skewed):
    def build_lookup(n_keys):
        return spark.range(50_000).groupBy((col("id") % n_keys).alias("key")).count()

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10000"}):
        assert get_join_strategies(
            joins.lookup_join(skewed, build_lookup(10), ["key"])
        ) == {"BroadcastHashJoin"}
        assert get_join_strategies(
            joins.lookup_join(skewed, build_lookup(5000), ["key"])
        ) == {"SortMergeJoin"}


@pytest.mark.parametrize("within", [[], ["key"]])
def test_number_rows_matches_window_row_number(as_if_large, skewed, within):
    window = Window.partitionBy(*within)
    order_by = [desc(col("id") % 7), "id"]
    expected = skewed.select(
        "*", F.count("*").over(window), row_number().over(window.orderBy(*order_by))
    )
    numbered_df = ordering.number_rows(
        skewed, "number", order_by, within, count_name="size"
    )
    assert_same_rows(numbered_df.select("id", "key", "size", "number"), expected)


def test_number_rows_returns_only_selected_groups(spark, as_if_large, skewed):
    keys_df = spark.createDataFrame([(0,), (7,), (7,), (5000,)], "key bigint")
    expected = skewed.filter("key IN (0, 7)").select(
        "*", row_number().over(Window.partitionBy("key").orderBy("id"))
    )
    assert_same_rows(
        ordering.number_rows(skewed, "number", ["id"], ["key"], only=keys_df), expected
    )


def test_with_previous_forward_fills_across_partitions(as_if_large, skewed):
    sparse_df = skewed.selectExpr(
        "*", "if(id % 9001 < 3 OR id % 1000 = 4, id, NULL) AS value"
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = sparse_df.select(
        "*", last("value", ignorenulls=True).over(preceding_window)
    )
    assert_same_rows(
        ordering.with_previous(sparse_df, "value", "before", ["id"], ["key"]), expected
    )


def test_keep_first_and_keep_last_preserve_nulls(spark):
    df = spark.createDataFrame(
        [(1, 2, "later"), (1, 1, None), (None, 3, "keyless")],
        "key int, at int, value string",
    )
    assert_same_rows(
        rows.keep_first(df, ["key"], ["at"]), [(1, 1, None), (None, 3, "keyless")]
    )
    assert_same_rows(
        rows.keep_last(df, ["key"], ["at"]), [(1, 2, "later"), (None, 3, "keyless")]
    )


def test_null_and_duplicate_keys_count_as_violations(spark):
    keys_df = spark.createDataFrame(
        [(key,) for key in (0, 63, 64, -1, -64, 2**63 - 1, 63, 63, None)], "key bigint"
    )
    assert [
        audits.count_key_violations(df, "key")
        for df in (keys_df, keys_df.dropna().distinct())
    ] == [3, 0]


def test_missing_columns_are_defaulted_or_null(spark):
    df = spark.createDataFrame([(1, None)], "a int, b string")
    projected_df = rows.project_with_defaults(
        df, ["c", "b", "d"], {"b": lit("unused"), "c": lit("N/A")}
    )
    assert (projected_df.columns, collect_tuples(projected_df)) == (
        ["c", "b"],
        [("N/A", None)],
    )
    assert_same_rows(
        rows.union_all([df, df, projected_df]),
        [(1, None, None)] * 2 + [(None, None, "N/A")],
    )


def test_connected_components_handles_long_chains_and_stars(spark, as_if_large):
    rng = random.Random(3)
    nodes = rng.sample(range(-(10**12), 10**12), 1500)
    chain = nodes[:400]
    star = nodes[400:1000]
    random_graph = nodes[1000:1300]
    sorted_chain = sorted(nodes[1300:])
    pairs = [
        *itertools.pairwise(chain),
        *itertools.pairwise(sorted_chain),
        *((star[0], node) for node in star[1:]),
    ]
    pairs += [
        (node, rng.choice(random_graph[:i]))
        for i, node in enumerate(random_graph)
        if i
        for _ in range(2)
    ]
    edges = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in pairs], "high bigint, low bigint"
    )
    expected = [
        (node, min(ids))
        for ids in (chain, star, random_graph, sorted_chain)
        for node in ids
        if node != min(ids)
    ]
    assert_same_rows(connected_components(edges), expected)


@pytest.mark.parametrize("bucket_names", [1, 1000])
def test_similar_pairs_are_exact_regardless_of_bucket_size(spark, bucket_names):
    rng = random.Random(4)
    names = {
        "".join(rng.choices("ab🩺", k=rng.randrange(1, 7))) + suffix
        for suffix in ("", " saude ltda") * 90
    }
    for name in sorted(names)[::2]:
        pos = rng.randrange(len(name))
        names.add(
            name[:pos]
            + rng.choice(["x", "xy", name[pos] * 2])
            + name[pos + rng.randrange(3) :]
        )
    distances = (
        (a, b, edit_distance(a, b)) for a, b in itertools.combinations(sorted(names), 2)
    )
    df = spark.createDataFrame([(name,) for name in names], "name string")
    assert_same_rows(
        find_similar_pairs(df, bucket_names),
        [pair for pair in distances if pair[2] <= 2],
    )
