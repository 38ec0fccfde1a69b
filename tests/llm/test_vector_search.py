"""Test exact and approximate vector search against a brute-force reference."""

import math
import random

import numpy as np
import pytest

from quarterbook.llm import multi_index, queries, top_k
from tests.support import assert_same_rows, read_table_rows, collect_tuples

INVALID_VECTOR_ROWS = [
    (900, None),
    (901, [1.0, None]),
    (902, [math.nan, 1.0]),
    (903, [-math.inf]),
    (None, [9.0, 9.0]),
]


def create_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    return top_k.select_valid_vectors(
        df.selectExpr("*", "'mine' AS vector", "'mine' AS score", "1 AS cell")
    )


def inner_product(left, right):
    total = 0
    for x, y in zip(left, right):
        total += x * y
    return total


def brute_force(vectors, query_ids, k):
    rows = []
    for query_id in query_ids:
        ranked = sorted(
            (-inner_product(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return rows


def test_exact_top_k_handles_ties_and_edge_cases_across_blocks_and_merge_levels(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(top_k, "MERGE_FAN_IN", 2)
    rng = random.Random(2)
    vector_pool = [
        [rng.uniform(-1, 1) for _ in range(rng.choice([3, 37, 37]))] for _ in range(25)
    ]
    vectors = {vec_id: rng.choice(vector_pool) for vec_id in range(-40, 260)} | {
        300: [],
        320: [0.0],
    }
    valid_df = create_vectors_df(
        spark, [*vectors.items(), *INVALID_VECTOR_ROWS, (0, vectors[0]), (20, [5.0])]
    )
    result_df = top_k.exact_top_k(
        valid_df.filter("vec_id % 20 = 0"), valid_df, 15, block_bytes=10_000
    )
    assert sorted(collect_tuples(result_df)) == brute_force(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 15
    )


def test_integer_scores_are_exact_beyond_double_precision_and_saturate_on_overflow(
    spark,
):
    large_value = 2**31
    vectors = {
        0: [large_value, 1],
        1: [large_value, 1],
        2: [large_value, 3],
        3: [large_value, 2],
        4: [2**62, 0],
        5: [-(2**62), 0],
    }
    vectors_df = spark.createDataFrame(
        list(vectors.items()), "vec_id bigint, vector array<bigint>"
    )
    result_df = top_k.exact_top_k(
        vectors_df.filter("vec_id = 0"), vectors_df, 10
    ).orderBy("rank")
    expected = [
        (4, 2**63 - 1),
        (2, 2**62 + 3),
        (3, 2**62 + 2),
        (1, 2**62 + 1),
        (5, 1 - 2**63),
    ]
    assert collect_tuples(result_df.select("vec_id", "score")) == expected


def test_cells_are_traversed_in_order_of_summed_distance():
    first_codebook, second_codebook, query = np.random.default_rng(3).normal(
        size=(3, 7, 4)
    )
    distances = -(first_codebook @ query[0])[:, None] - second_codebook[:5] @ query[1]
    assert (
        list(
            multi_index.Codebooks(first_codebook, second_codebook[:5]).traverse(
                *query[:2]
            )
        )
        == np.argsort(distances.ravel()).tolist()
    )


def test_approximate_report_has_exact_scores_and_high_recall(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(sample_dir, "embeddings")
    }
    expected = brute_force(
        vectors, sorted(vec_id for vec_id in vectors if vec_id % 20 == 0), 20
    )
    actual = sorted(collect_tuples(queries.approximate_neighbours(spark, sample_dir)))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        score == inner_product(vectors[query_id], vectors[vec_id])
        for query_id, _, vec_id, score, _ in actual
    )
    recall = len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)
    assert recall >= 0.9 and recall == pytest.approx(actual[0][4])


def test_clustered_vectors_need_few_probes_for_held_out_queries(spark):
    rng = np.random.default_rng(4)
    points = (
        np.repeat(rng.normal(size=(80, 15)), 75, axis=0)
        + rng.normal(size=(6000, 15)) / 5
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points[4000:] = points[-1]
    vectors_df = create_vectors_df(spark, list(enumerate(points.tolist())))
    index = multi_index.build_index(vectors_df, sample_rows=1500)
    n_probes, _ = index.tune(vectors_df.filter("vec_id % 20 = 1"), 10, 0.95)
    assert (
        index.cell_sizes.sum() == 6000
        and n_probes < np.count_nonzero(index.cell_sizes) / 4
    )
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    approximate_df = index.search(queries_df, 10, n_probes)
    exact_df = top_k.exact_top_k(queries_df, vectors_df, 10)
    assert (
        approximate_df.join(exact_df, ["query_id", "vec_id", "score"]).count()
        >= 0.9 * 3000
    )


@pytest.mark.parametrize(
    "vectors",
    [{}, {0: [1.0]}, {0: [1.0, 2.0, 3.0], 1: [1.0], 2: [1.0], 3: [0.0, -1.0]}],
)
def test_index_returns_all_candidates_when_fewer_than_k(spark, vectors):
    valid_df = create_vectors_df(
        spark,
        [*vectors.items(), *vectors.items(), *(INVALID_VECTOR_ROWS if vectors else [])],
    )
    result_df = multi_index.approximate_top_k(valid_df, valid_df, 20).drop(
        "measured_recall"
    )
    assert_same_rows(result_df, brute_force(vectors, vectors, 20))
