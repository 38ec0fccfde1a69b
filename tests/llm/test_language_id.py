"""Test language identification using held-out accuracy. The languages aa, bb and cc are synthetic."""

import random
import re
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from quarterbook.llm import language_id, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    as_stored,
    documents,
    generate_text,
    make_document_rows,
    add_duplicate_and_null_ids,
)
from tests.support import assert_same_rows, read_table_rows, collect_tuples


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(5)
    langs = ["aa"] * 40 + ["bb"] * 9 + ["cc", None]
    texts = [generate_text(rng, 30, langs[n % len(langs)] or "bb") for n in range(1000)]
    docs = documents(
        spark,
        add_duplicate_and_null_ids(
            make_document_rows([*texts, *EDGE_CASE_TEXTS], lang=langs)
        ),
    )
    return language_id.train_language_identifier(docs, max_examples=300)


def test_held_out_accuracy_and_calibration_on_sample_data(spark, sample_dir):
    langs = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    rows = queries.predicted_languages(spark, sample_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (n, zlib.crc32(b"%d" % n) % 3 == 1) for n in sorted(langs)
    ]
    held_out = [row for row in rows if row.held_out and row.lang_pred != "und"]
    accuracy = np.mean([row.lang_pred == langs[row.doc_id] for row in held_out])
    assert accuracy > 0.95 and np.mean(
        [row.score for row in held_out]
    ) == pytest.approx(accuracy, abs=0.04)


def test_learns_rare_language_with_sparse_weights(spark, model):
    rng, langs = random.Random(6), ["aa", "bb", "cc"]
    rows = make_document_rows(
        [generate_text(rng, 20, langs[n % 3]) for n in range(30)], lang=["misleading"]
    )
    rows.append(
        {
            **rows[0],
            "doc_id": 31,
            "text": generate_text(rng, 2000, "aa")
            + " "
            + generate_text(rng, 60_000, "bb"),
        }
    )
    assert all(
        row.lang_pred == langs[row.doc_id % 3]
        for row in model.predict(documents(spark, rows)).collect()
    )
    assert (
        model.languages == ("aa", "bb", "cc")
        and np.count_nonzero(model.weights) < model.weights.size / 100
    )


def test_predicts_and_filters_edge_case_rows_without_modifying_them(spark, model):
    rng = random.Random(7)
    rows = add_duplicate_and_null_ids(
        make_document_rows(
            [generate_text(rng, 30, "bb") for _ in range(3)] + EDGE_CASE_TEXTS
        )
    )
    has_letter = [any(map(str.isalpha, row["text"] or "")) for row in rows]
    predictions = model.predict(documents(spark, rows)).selectExpr(
        "doc_id", "lang_pred != 'und'", "score > 0"
    )
    assert_same_rows(
        predictions,
        [
            (row["doc_id"], detected, detected)
            for row, detected in zip(rows, has_letter)
        ],
    )
    recognised_df = model.keep_recognised(documents(spark, rows), min_score=0.3)
    assert_same_rows(
        recognised_df,
        [as_stored(row) for row, detected in zip(rows, has_letter) if detected],
    )


@pytest.mark.parametrize("texts", [[], ["ka lo", "12"]])
def test_model_without_labels_predicts_und_and_drops_only_texts_without_letters(
    spark, texts
):
    docs = documents(spark, make_document_rows(texts, lang=[None]))
    untrained_model = language_id.train_language_identifier(docs)
    assert_same_rows(
        untrained_model.predict(docs), [(n, "und", 0.0) for n in range(len(texts))]
    )
    assert collect_tuples(untrained_model.keep_recognised(docs).select("text")) == [
        (text,) for text in texts[:1]
    ]


def test_trains_on_single_labelled_document(spark):
    docs = documents(spark, make_document_rows(["ka"]))
    assert collect_tuples(
        language_id.train_language_identifier(docs).predict(docs)
    ) == [(0, "aa", 1.0)]


def test_ngrams_are_counted_per_text():
    normalised_texts = [" ab ab ", " ", " жж é ", " "]
    grams = language_id._count_ngrams(pa.array(["Ab, 12 aB", None, "Жж\0É", ""]))
    for text, counts in zip(
        normalised_texts, np.split(grams.counts, grams.offsets[1:-1]), strict=True
    ):
        expected = Counter(
            text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)
        )
        assert sorted(counts) == sorted(expected.values())


def hashed_n_grams(text):
    normalised = re.sub(r"[^a-z\x80-\U0010FFFF]+", " ", f" {(text or '').lower()} ")
    counts = Counter()
    for i in range(len(normalised)):
        rolling_hash = 0
        for char in normalised[i : i + 3]:
            rolling_hash = (rolling_hash + ord(char)) * 0x9E3779B9 % 2**32
            rolling_hash ^= rolling_hash >> 15
            counts[rolling_hash >> 14] += 1
    return sorted(counts.items())


@pytest.mark.parametrize(
    "n_characters, n_blank_texts", [(0, 0), (300, 0), (3_000, 0), (140_000, 1_100)]
)
def test_batch_features_match_per_text_reference_for_any_alphabet_size(
    n_characters, n_blank_texts
):
    alphabet = "".join(map(chr, range(0x20000, 0x20000 + n_characters)))
    texts = [
        *EDGE_CASE_TEXTS,
        alphabet,
        generate_text(random.Random(9), 300, "cc"),
        "@Az[`aZ{ é",
        "🩺",
        *[""] * n_blank_texts,
    ]
    grams = language_id._count_ngrams(pa.array(texts))
    feature_counts = list(zip(grams.features.tolist(), grams.counts.tolist()))
    assert [
        feature_counts[start:stop] for start, stop in pairwise(grams.offsets)
    ] == list(map(hashed_n_grams, texts))
    assert grams.has_letter.tolist() == [
        any(map(str.isalpha, text or "")) for text in texts
    ]


def test_ngram_counting_sorts_about_one_key_per_character(monkeypatch):
    text = generate_text(random.Random(10), 5_000, "bb")
    original_sort = np.sort
    sizes = []
    monkeypatch.setattr(
        np, "sort", lambda keys: sizes.append(len(keys)) or original_sort(keys)
    )
    language_id._count_ngrams(pa.array([text]))
    assert len(text) <= sum(sizes) < 1.1 * len(text)


def test_l1_penalty_increases_sparsity_and_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(8)
    examples = [
        (np.array([n % 2, rng.integers(2, 500)]), np.float32([0.9, 0.4]), n % 2)
        for n in range(400)
    ]
    no_l1_weights, l1_weights = (
        language_id._train_ftrl(examples, 2, language_id.FtrlParams(l1=l1))
        for l1 in (0, 1)
    )
    assert np.count_nonzero(l1_weights) == 4 < np.count_nonzero(no_l1_weights)
    labels = (rng.random(5000) < 0.8).astype(int)
    assert language_id._fit_temperature(
        np.tile([0, 4 * np.log(4)], (5000, 1)), labels
    ) == pytest.approx(4, rel=0.1)
