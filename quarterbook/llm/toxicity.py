"""Toxicity scoring with weak supervision.

Labelling functions (lexicon and regex voters) vote on every training document. A generative label
model estimates their accuracies and correlations from their agreement, and converts the votes into
posterior labels. A linear classifier over votes, words and stems is then trained on those soft labels.
Ground-truth labels are optional: if given, they anchor the label model and are used to mine lexicons
for other languages.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, sqrt, try_divide

from quarterbook import storage
from quarterbook.llm import arrays
from quarterbook.llm.corpus import bounded_sample
from quarterbook.llm.label_model import UNKNOWN_LABEL, LabelModel, fit_label_model
from quarterbook.llm.tasks import SLAB_BYTES, map_batches, slabs
from quarterbook.llm.voters import (
    DEFAULT_VOTERS,
    TermHits,
    VoterEnsemble,
    Voter,
    count_terms,
    unpack_votes,
)

# The label model reads one row per combination of votes, so the number of voters bounds its input size.
MAX_VOTERS = 20
MINED_LEXICONS = 6
# A term is added to a mined lexicon if, at full strength, it multiplies the odds of toxicity by about 50 or more.
MIN_MINED_WEIGHT = 4.0
# The classifier selects at most MAX_TERMS candidate terms. A candidate must occur in at least
# MIN_SUSPECT_DOCS documents suspected of being toxic.
CANDIDATE_TERMS = 16_384
MAX_TERMS = 256
MIN_SUSPECT_DOCS = 3
L2_PENALTY = 0.02


class LinearClassifier(NamedTuple):
    """Logistic regression coefficients: log-odds = ``bias`` + weighted votes + weighted strengths of ``terms``."""

    bias: float
    vote_weights: np.ndarray
    terms: np.ndarray
    term_weights: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    voters: tuple[Voter, ...]
    label_model: LabelModel
    classifier: LinearClassifier

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a toxicity probability for each input row, based only on its full text.

        Null or empty text scores the same as any text with no matching features, and identical texts get
        identical scores. Duplicate rows and null ids are preserved, other columns are ignored, and empty
        input gives an empty result.
        """
        texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
        return map_batches(
            texts,
            _score,
            "doc_id bigint, score double",
            voters=self.voters,
            classifier=self.classifier,
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[Voter] = DEFAULT_VOTERS,
    max_examples: int = 4_000,
) -> ToxicityModel:
    """Train a toxicity model on ``docs``, using ``labels`` (``doc_id``, ``toxic``) where available.

    The label model is fitted on all documents. The lexicons and classifier are fitted on at most
    ``max_examples`` labelled and ``max_examples`` unlabelled documents, sampled by id and then
    deduplicated by text. Null labels are ignored, and conflicting labels resolve to toxic.
    """
    if not 0 < len(voters) <= MAX_VOTERS - MINED_LEXICONS:
        raise ValueError(
            f"between 1 and {MAX_VOTERS - MINED_LEXICONS} voters are needed"
        )
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    labels = (
        texts.selectExpr("doc_id", "0 AS toxic").limit(0) if labels is None else labels
    )
    with storage.scratch(docs.sparkSession) as scratch:
        ground_truth = scratch.stash(
            labels.groupBy("doc_id").agg(expr("max(int(int(toxic) != 0)) AS known"))
        )
        known_labels, votes, hits = _build_training_examples(
            scratch.stash(_sample_texts(texts, ground_truth, max_examples, scratch)),
            voters,
        )
        mined_voters = _mine_lexicons(known_labels, votes, hits)
        voters = (*voters, *mined_voters)
        doc_votes = map_batches(
            texts, _vote, "doc_id bigint, votes bigint", voters=voters
        )
        vote_counts = (
            _with_known_labels(doc_votes, ground_truth)
            .groupBy("votes", "known")
            .count()
            .toArrow()
        )
    vote_counts = vote_counts.sort_by([("votes", "ascending"), ("known", "ascending")])
    label_model = fit_label_model(
        unpack_votes(vote_counts["votes"].to_numpy(), len(voters)),
        vote_counts["count"].to_numpy(),
        vote_counts["known"].to_numpy(),
        np.array([voter.label for voter in voters]),
    )
    votes = np.column_stack([votes, *(voter.fires(hits) for voter in mined_voters)])
    return ToxicityModel(
        voters,
        label_model,
        _fit_classifier(label_model.posterior(votes, known_labels), votes, hits),
    )


def _with_known_labels(df: DataFrame, ground_truth: DataFrame) -> DataFrame:
    return df.join(ground_truth, "doc_id", "left").fillna({"known": UNKNOWN_LABEL})


def _sample_texts(
    texts: DataFrame,
    ground_truth: DataFrame,
    sample_size: int,
    scratch: storage.ScratchSpace,
) -> DataFrame:
    """Sample and deduplicate texts. Ids are sampled first and broadcast, so only sampled texts are shuffled."""
    ids = scratch.stash(
        _with_known_labels(texts.select("doc_id").dropna().distinct(), ground_truth)
    )
    labelled = bounded_sample(
        ids.filter(col("known") != UNKNOWN_LABEL), sample_size, "doc_id"
    )
    unlabelled = bounded_sample(
        ids.filter(col("known") == UNKNOWN_LABEL), sample_size, "doc_id"
    )
    sampled = texts.join(broadcast(labelled.union(unlabelled)), "doc_id")
    deduplicated_by_id = sampled.groupBy("doc_id", "known").agg(
        expr("min(text) AS text")
    )
    return deduplicated_by_id.groupBy("text").agg(
        expr("min(doc_id) AS doc_id"), expr("max(known) AS known")
    )


def _build_training_examples(
    sample: DataFrame, voters: Sequence[Voter]
) -> tuple[np.ndarray, np.ndarray, TermHits]:
    """Return the sample's known labels, votes, and hits for the terms most associated with suspected toxicity."""
    schema = "term bigint, suspects bigint, in_suspects double, in_all double, squares double"
    term_stats = (
        map_batches(sample, _term_sums, schema, voters=voters).groupBy("term").sum()
    )
    base_rate = term_stats.agg(
        try_divide(F.sum("sum(in_suspects)"), F.sum("sum(in_all)"))
    ).scalar()
    association = (col("sum(in_suspects)") - base_rate * col("sum(in_all)")) / sqrt(
        col("sum(squares)") + 1
    )
    ranked = term_stats.filter(col("sum(suspects)") >= MIN_SUSPECT_DOCS).select(
        F.round(-association, 6).alias("rank"), "term"
    )
    candidates = (
        ranked.orderBy("rank", "term")
        .limit(CANDIDATE_TERMS)
        .toArrow()["term"]
        .to_numpy()
        .view(np.uint64)
    )

    panel = VoterEnsemble(voters, candidates)
    schema = "doc_id bigint, known int, votes bigint, n_words bigint, terms array<int>, counts array<int>"
    features = (
        map_batches(sample, _describe, schema, panel=panel).toArrow().sort_by("doc_id")
    )
    doc_indices = arrays.segment_ids(pc.list_value_length(features["terms"]).to_numpy())
    term_indices, counts = (
        pc.list_flatten(features[name]).to_numpy() for name in ("terms", "counts")
    )
    hits = TermHits(
        panel.terms, features["n_words"].to_numpy(), doc_indices, term_indices, counts
    )
    return (
        features["known"].to_numpy(),
        unpack_votes(features["votes"].to_numpy(), len(voters)),
        hits,
    )


def _mine_lexicons(
    known_labels: np.ndarray, votes: np.ndarray, hits: TermHits
) -> list[Voter]:
    """Build lexicon voters from terms that predict ground-truth labels the existing voters miss.

    One lexicon holds all such terms and the others hold subsets. A term may also occur in non-toxic
    text, so each lexicon uses the match rate threshold that minimises errors on the labelled examples.
    """
    classifier = _fit_classifier(known_labels, votes, hits)
    toxic_terms = classifier.terms[classifier.term_weights >= MIN_MINED_WEIGHT].tolist()
    lexicons = []
    term_groups = [
        toxic_terms,
        *(
            toxic_terms[start :: MINED_LEXICONS - 1]
            for start in range(MINED_LEXICONS - 1)
        ),
    ]
    for number, terms in enumerate(
        dict.fromkeys(map(tuple, filter(None, term_groups))), 1
    ):
        rates, rate_indices = np.unique(
            np.append(hits.rate(terms)[known_labels != UNKNOWN_LABEL], 0),
            return_inverse=True,
        )
        errors = np.cumsum(
            np.bincount(
                rate_indices[:-1],
                2 * known_labels[known_labels != UNKNOWN_LABEL] - 1,
                len(rates),
            )
        )
        best_split = errors[:-1].argmin()
        lexicons.append(
            Voter(
                f"mined_{number}",
                terms=terms,
                min_rate=float(rates[best_split : best_split + 2].mean()),
            )
        )
    return lexicons


def _fit_classifier(
    targets: np.ndarray, votes: np.ndarray, hits: TermHits
) -> LinearClassifier:
    """Fit a logistic regression on the votes, adding significant terms by forward selection.

    If every term had a weight, noise from thousands of terms would dominate a long document's score.
    Examples whose target is UNKNOWN_LABEL are excluded.
    """
    # Add a non-toxic pseudo-example with no active features to determine the bias when there is no other data.
    design = np.column_stack(
        [np.ones(len(targets) + 1), np.vstack([votes, np.zeros(votes.shape[1])])]
    )
    targets = np.append(targets, 0.0)
    weights = np.zeros(design.shape[1])
    n_dense = design.shape[1]
    has_target = targets != UNKNOWN_LABEL
    strength = hits.strength()
    selected = []
    while True:
        weights = _minimise_log_loss(design[has_target], targets[has_target], weights)
        probs = _sigmoid(design @ weights)
        residuals = (targets - probs) * has_target
        variances = probs * (1 - probs) * has_target
        gradient = np.bincount(
            hits.term, residuals[hits.doc] * strength, len(hits.terms)
        )
        score_stats = gradient**2 / (
            np.bincount(hits.term, variances[hits.doc] * strength**2, len(hits.terms))
            + 0.1
        )
        score_stats[selected] = 0
        # By chance alone, the largest score test statistic among n candidates is about 2 * log(n).
        if len(selected) == MAX_TERMS or score_stats.max(initial=0) <= 2 * np.log(
            CANDIDATE_TERMS
        ):
            return LinearClassifier(
                weights[0],
                weights[1:n_dense],
                hits.terms.to_numpy()[selected],
                weights[n_dense:],
            )
        selected.append(score_stats.argmax())
        is_new_term = hits.term == selected[-1]
        design = np.column_stack(
            [
                design,
                np.bincount(hits.doc[is_new_term], strength[is_new_term], len(design)),
            ]
        )
        weights = np.append(weights, 0.0)


def _minimise_log_loss(
    design: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Minimise L2-regularised log loss from the given weights, using Newton's method with step halving."""

    def loss(candidate: np.ndarray) -> float:
        logits = design @ candidate
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + L2_PENALTY / 2 * candidate @ candidate
        )

    while True:
        probs = _sigmoid(design @ weights)
        previous_loss = loss(weights)
        hessian = (design.T * (probs * (1 - probs))) @ design + L2_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, design.T @ (targets - probs) - L2_PENALTY * weights
        )
        while loss(weights + step) > previous_loss:
            step /= 2
        weights = weights + step
        if previous_loss - loss(weights) < 1e-6:
            return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _vote(
    batches: Iterator[pa.RecordBatch], voters: Sequence[Voter]
) -> Iterator[pa.RecordBatch]:
    panel = VoterEnsemble(voters)
    for batch in slabs(batches, 4 * SLAB_BYTES):
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "votes": panel.read(batch["text"])[0]}
        )


def _term_sums(
    batches: Iterator[pa.RecordBatch], voters: Sequence[Voter]
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums of each term's strength, over all texts and over suspect texts.

    A text is suspect if it is labelled toxic or, when unlabelled, if the majority vote is toxic.
    """
    panel = VoterEnsemble(voters)
    signs = np.array([2 * voter.label - 1 for voter in voters])
    for batch in slabs(batches, 4 * SLAB_BYTES):
        known_labels = batch["known"].to_numpy()
        hits = count_terms(batch["text"])
        is_voted_toxic = (
            unpack_votes(panel.read(batch["text"])[0], len(voters)) @ signs > 0
        )
        is_suspect = np.where(
            known_labels == UNKNOWN_LABEL, is_voted_toxic, known_labels
        )[hits.doc]
        strength = hits.strength()
        yield pa.record_batch(
            {
                "term": hits.terms.to_numpy().view(np.int64),
                "suspects": np.bincount(hits.term, is_suspect).astype(np.int64),
                "in_suspects": np.bincount(hits.term, is_suspect * strength).astype(
                    float
                ),
                "in_all": np.bincount(hits.term, strength).astype(float),
                "squares": np.bincount(hits.term, strength**2).astype(float),
            }
        )


def _describe(
    batches: Iterator[pa.RecordBatch], panel: VoterEnsemble
) -> Iterator[pa.RecordBatch]:
    for batch in slabs(batches):
        votes, hits = panel.read(batch["text"])
        offsets = np.searchsorted(hits.doc, np.arange(len(batch) + 1))
        terms, counts = (
            arrays.to_list_array(values.astype(np.int32), offsets)
            for values in (hits.term, hits.count)
        )
        features = {
            "votes": votes,
            "n_words": hits.n_words,
            "terms": terms,
            "counts": counts,
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "known": batch["known"], **features}
        )


def _score(
    batches: Iterator[pa.RecordBatch],
    voters: Sequence[Voter],
    classifier: LinearClassifier,
) -> Iterator[pa.RecordBatch]:
    panel = VoterEnsemble(voters, classifier.terms)
    term_weights = np.pad(
        classifier.term_weights, (0, len(panel.terms) - len(classifier.terms))
    )
    for batch in slabs(batches, 4 * SLAB_BYTES):
        votes, hits = panel.read(batch["text"])
        term_logits = np.bincount(
            hits.doc, term_weights[hits.term] * hits.strength(), len(batch)
        )
        logits = (
            classifier.bias
            + unpack_votes(votes, len(voters)) @ classifier.vote_weights
            + term_logits
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "score": _sigmoid(logits)})
