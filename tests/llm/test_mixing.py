"""Test per-source targets against exact fractions and verify the guarantees of systematic sampling."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from quarterbook.llm import queries
from quarterbook.llm.mixing import mix_sources, plan_mixture
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    as_stored,
    documents,
    make_document_rows,
    add_duplicate_and_null_ids,
    split_words,
)
from tests.support import assert_same_rows, read_table_rows, collect_tuples


def expected_targets(rows):
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += len(split_words(row["text"]))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = Fraction(
            sizes.total() - sum(targets.values()), sum(weights.values())
        )
        if not (
            capped_sources := [
                source
                for source in weights
                if words_per_weight * weights[source] > 3 * sizes[source]
            ]
        ):
            return sizes, targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_valid_mixing_plan(plan, rows):
    sizes, targets = expected_targets(rows)
    expected = [
        (row["doc_id"], len(split_words(row["text"])), row["source"]) for row in rows
    ]
    assert_same_rows([(row.doc_id, row.size, row.source) for row in plan], expected)
    docs_by_source = defaultdict(list)
    for row in plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        docs_by_source[row.source].append(row)
    for source, docs in docs_by_source.items():
        sampling_rate = targets[source] / (sizes[source] or 1)
        assert {doc.copies for doc in docs} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert abs(sum(doc.copies for doc in docs) - sampling_rate * len(docs)) <= 1
        assert abs(sum(doc.copies * doc.size for doc in docs) - targets[source]) <= max(
            doc.size for doc in docs
        )


def test_source_mixture_report_on_sample_data(spark, sample_dir):
    plan = queries.source_mixture(spark, sample_dir).collect()
    assert_valid_mixing_plan(plan, read_table_rows(sample_dir, "documents"))
    assert all(row.taken == row.copies * row.size for row in plan)


def test_mixing_handles_caps_skew_and_edge_cases_regardless_of_partitioning(
    spark, as_if_large
):
    rng = random.Random(9)
    texts = ["w " * rng.randrange(1, 200) for _ in range(900)] + EDGE_CASE_TEXTS
    rows = add_duplicate_and_null_ids(
        make_document_rows(
            texts, source=["web"] * 20 + ["Z", "a", "é", "￿", "🩺", None]
        )
    )
    rows += [
        {**rows[0], "doc_id": -1, "source": "", "text": "one"},
        {**rows[0], "source": "blank", "text": None},
    ]
    plan = plan_mixture(documents(spark, rows), (5, 2, 1)).collect()
    assert_valid_mixing_plan(plan, rows)
    mixed_rows = collect_tuples(
        mix_sources(documents(spark, rows[::-1], partitions=5), (5, 2, 1))
    )
    assert set(mixed_rows) <= set(map(as_stored, rows))
    expected = [
        (row.doc_id, row.size, row.source) for row in plan for _ in range(row.copies)
    ]
    assert_same_rows(
        [(row[0], len(split_words(row[1])), row[3]) for row in mixed_rows], expected
    )


def test_named_weights_exclude_unlisted_sources(spark):
    docs_df = documents(
        spark, make_document_rows(["a b"] * 30, source=["x", None, "other"])
    )
    copy_counts_df = (
        plan_mixture(docs_df, {"x": 1, None: 2}, share=0.5)
        .groupBy("source")
        .sum("copies")
    )
    assert_same_rows(copy_counts_df, [("x", 5), (None, 10), ("other", 0)])


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_produces_empty_mixture(spark, texts):
    assert (
        mix_sources(documents(spark, make_document_rows(texts)), (5, 2, 1)).collect()
        == []
    )
