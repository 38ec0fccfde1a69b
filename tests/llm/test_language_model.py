"""Test the interpolated n-gram model against a dictionary-based reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from quarterbook.llm import queries
from quarterbook.llm.language_model import score_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_document_rows,
    add_duplicate_and_null_ids,
    split_words,
)
from tests.support import assert_same_rows, read_table_rows


def trigrams(text):
    tokens = ["start", "start", *split_words(text), "end"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def count(texts):
    grams = Counter(
        gram[-n:] for text in texts for gram in trigrams(text) for n in (1, 2, 3)
    )
    contexts = Counter()
    for gram, n in grams.items():
        contexts[gram[:-1]] += n
    return grams, contexts


def probability(gram, grams, contexts, vocab_size, weights):
    prob = 1 / (vocab_size + 1)
    for n, bucket_weights in enumerate(weights, 1):
        if context_count := contexts[gram[-n:-1]]:
            weight = bucket_weights[context_count.bit_length()]
            prob = weight * grams[gram[-n:]] / context_count + (1 - weight) * prob
    return prob


def generate_markov_texts(rng, n_texts):
    """Generate texts in which most words are determined by the previous two."""
    texts = []
    for _ in range(n_texts):
        words = [rng.randrange(12), rng.randrange(12)]
        for _ in range(rng.randrange(60)):
            words.append(
                (words[-1] + words[-2]) % 12
                if rng.random() < 0.7
                else int(rng.paretovariate(0.7))
            )
        texts.append(" ".join(f"{rng.choice('wW')}{word}" for word in words))
    return texts


def test_report_matches_unigram_reference_and_beats_baseline(spark, tiny_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(tiny_dir, "documents")
    }
    held_out_ids = {n for n in texts if zlib.crc32(b"%d" % n) % 7 == 2}
    counts = Counter(
        gram[2] for n in texts.keys() - held_out_ids for gram in trigrams(texts[n])
    )
    total, expected = counts.total(), []
    for n, text in texts.items():
        token_counts = [counts[gram[2]] for gram in trigrams(text)]
        base_score = sum(
            math.log10((c + 1) / (total + len(counts) + 1)) for c in token_counts
        )
        expected.append(
            (
                n,
                n in held_out_ids,
                len(token_counts),
                sum(map(bool, token_counts)),
                total,
                base_score,
            )
        )
    rows = queries.language_model_scores(spark, tiny_dir).collect()
    assert_same_rows([row[:6] for row in rows], expected)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_scores_match_reference_across_blocks_and_edge_case_rows(spark, as_if_large):
    rows = add_duplicate_and_null_ids(
        make_document_rows(
            generate_markov_texts(random.Random(10), 300) + EDGE_CASE_TEXTS * 2
        )
    )
    scores, model = score_documents(
        documents(spark, rows), expr("doc_id % 4 = 3"), block_tokens=500
    )
    held_out_mask = [(row["doc_id"] or 0) % 4 == 3 for row in rows]
    grams, contexts = count(
        row["text"] for row, held_out in zip(rows, held_out_mask) if not held_out
    )
    vocabulary = [gram[0] for gram in grams if len(gram) == 1]

    def get_probability(gram):
        return probability(gram, grams, contexts, len(vocabulary), model.weights)

    expected = [
        (
            row["doc_id"],
            held_out,
            len(doc_grams),
            math.fsum(math.log10(get_probability(gram)) for gram in doc_grams),
        )
        for row, held_out, doc_grams in zip(
            rows, held_out_mask, (trigrams(row["text"]) for row in rows)
        )
    ]
    assert_same_rows(scores.select("doc_id", "held_out", "n_tokens", "score"), expected)
    for context in [
        ("start", "start"),
        (b"w1", b"w2"),
        (b"new", b"w1"),
        (b"new", b"new"),
    ]:
        assert sum(
            get_probability((*context, word)) for word in [*vocabulary, b"unknown"]
        ) == pytest.approx(1)
    fitted, baseline = (
        scores.filter("held_out AND doc_id < 300")
        .selectExpr("sum(score)", "sum(base_score)")
        .first()
    )
    assert fitted > 0.7 * baseline


def test_weights_maximise_leave_one_document_out_likelihood(spark):
    texts = generate_markov_texts(random.Random(11), 80)
    _, model = score_documents(
        documents(spark, make_document_rows(texts)), lit(False), tuning_share=1
    )
    corpus_counts = count(texts)
    estimates = defaultdict(list)
    for text in texts:
        grams, contexts = (
            totals - doc_counts
            for totals, doc_counts in zip(corpus_counts, count([text]))
        )
        for gram in trigrams(text):
            if context_count := contexts[gram[:2]]:
                lower_order = probability(
                    gram, grams, contexts, model.n_words, model.weights[:2]
                )
                estimates[context_count.bit_length()].append(
                    (grams[gram] / context_count, lower_order)
                )
    grid = np.linspace(0.001, 0.999, 999)[:, None]
    for bucket, pairs in estimates.items():
        higher_order, lower_order = np.array([*pairs, (1, 0), (0, 1)]).T
        best_weight = grid[
            np.log(grid * higher_order + (1 - grid) * lower_order).sum(axis=1).argmax(),
            0,
        ]
        assert model.weights[2][bucket] == pytest.approx(best_weight, abs=0.01)


@pytest.mark.parametrize("texts", [[], ["a b", None]])
def test_scores_are_zero_without_training_rows(spark, texts):
    scores, _ = score_documents(
        documents(spark, make_document_rows(texts)), lit(True), order=2
    )
    assert_same_rows(
        scores,
        [(n, True, len(trigrams(text)), 0, 0.0, 0.0) for n, text in enumerate(texts)],
    )
