"""Evaluate weak supervision by held-out accuracy. The abusive texts and words are synthetic test data."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from quarterbook.llm import queries
from quarterbook.llm.label_model import UNKNOWN_LABEL, fit_label_model
from quarterbook.llm.toxicity import train_toxicity_model
from quarterbook.llm.voters import DEFAULT_VOTERS, VoterEnsemble, unpack_votes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_document_rows,
    add_duplicate_and_null_ids,
)
from tests.support import assert_same_rows, read_table_rows


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(sample_dir, "labels")
    }
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert len(rows) == len(read_table_rows(sample_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert (
        np.mean(
            [
                row.predicted == labels[row.doc_id]
                for row in rows
                if row.held_out and row.doc_id in labels
            ]
        )
        > 0.93
    )


def test_label_model_learns_accuracies_and_voter_correlation_without_labels():
    rng = np.random.default_rng(12)
    true_labels = rng.random(50_000) < 0.25
    vote_probs = np.where(
        true_labels[:, None],
        [0.7, 0.6, 0.5, 0.6, 0.4, 0.05],
        [0.02, 0.05, 0.01, 0.03, 0.2, 0.4],
    )
    votes = (rng.random(vote_probs.shape) < vote_probs).astype(int)
    votes, voter_labels = np.column_stack([votes, votes[:, 4]]), np.array(
        [1, 1, 1, 1, 1, 0, 1]
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(
        patterns, counts, np.full(len(counts), UNKNOWN_LABEL), voter_labels
    )
    assert model.prior == pytest.approx(0.25, abs=0.02)
    assert model.accuracies == pytest.approx(
        [np.mean(true_labels[v == 1] == y) for v, y in zip(votes.T, voter_labels)],
        abs=0.03,
    )
    assert (
        model.parents[6] == 4
        and model.correlations[4, 6] > 0.99
        and abs(model.correlations[0, 1]) < 0.05
    )
    correlated_pattern = np.array([[0, 0, 0, 0, 1, 0, 1]])
    assert model.posterior(correlated_pattern) == pytest.approx(
        true_labels[(votes == correlated_pattern).all(axis=1)].mean(), abs=0.02
    )


def test_voters_match_words_stems_and_patterns():
    texts = [
        "What IDIOTS.",
        "a trashcan",
        "oh, shut up",
        "thanks, you are such a m0ron",
        None,
    ]
    votes = unpack_votes(
        VoterEnsemble(DEFAULT_VOTERS).read(pa.array(texts))[0], len(DEFAULT_VOTERS)
    )
    matched_voters = [
        {voter.name for voter, matched in zip(DEFAULT_VOTERS, row) if matched}
        for row in votes
    ]
    assert matched_voters == [
        {"name_calling"},
        set(),
        {"dismissal"},
        {"courtesy", "accusation", "masked_word"},
        set(),
    ]


def test_classifier_trained_only_on_weak_labels_scores_edge_case_rows(spark):
    rng = random.Random(13)
    toxic_terms = ["idiot", "pathetic", "vermin", "shut up", "crap"]
    texts = [
        generate_text(rng, 40)
        + (" " + " ".join(rng.sample(toxic_terms, 3))) * (i % 5 == 0)
        for i in range(400)
    ]
    rows = add_duplicate_and_null_ids(
        make_document_rows(
            [
                *texts,
                generate_text(rng, 50_000) + " pathetic idiot, shut up",
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    docs_df = documents(spark, rows)
    scores_df = train_toxicity_model(
        docs_df.filter("doc_id IS NULL OR doc_id % 2 = 1")
    ).score(docs_df)
    expected = [
        (row["doc_id"], any(term in (row["text"] or "") for term in toxic_terms))
        for row in rows
    ]
    assert_same_rows(scores_df.selectExpr("doc_id", "score >= 0.5"), expected)


def test_classifier_learns_stem_from_labels_when_no_voter_matches(spark):
    rng = random.Random(14)

    def make_text(i):
        inflected_words = " ".join(f"grumbl{generate_text(rng, 1)}" for _ in range(3))
        return [
            generate_text(rng, 60) + " " + inflected_words,
            generate_text(rng, 900) + " grumblo",
            generate_text(rng, 60),
        ][min(i % 7, 2)]

    docs_df = documents(spark, make_document_rows(map(make_text, range(500))))
    label_rows = [(i, int(i % 7 == 0)) for i in range(200)] + [
        (0, 0),
        (201, None),
        (None, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id bigint, toxic int")
    scores_df = train_toxicity_model(
        docs_df.filter("doc_id < 400"), labels_df, max_examples=150
    ).score(docs_df)
    assert all(
        (row.score >= 0.5) == (row.doc_id % 7 == 0) for row in scores_df.collect()
    )


def test_model_trained_on_empty_table_flags_nothing(spark):
    model = train_toxicity_model(documents(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    assert (
        model.score(documents(spark, make_document_rows(["ka lo"]))).first().score < 0.5
    )
