"""Document scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

    P_n(w | h) = weight * count(h w) / count(h) + (1 - weight) * P_n-1(w | h without its first word)

The base case is a uniform distribution over the vocabulary plus one unknown word. Each weight depends
on the n-gram order and on the bucket of count(h), defined as its bit length. Weights are fitted one
order at a time by expectation-maximisation on leave-one-out counts: each tuning document is predicted
from the corpus counts minus its own.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from quarterbook import storage
from quarterbook.llm import arrays, gram_counts
from quarterbook.llm.corpus import uniform
from quarterbook.llm.gram_counts import (
    BLOCK_TOKENS,
    COUNTED,
    TUNING,
    UNCOUNTED,
    TokenBlock,
)
from quarterbook.operators.rows import union_all

N_BUCKETS = 64
EM_STEPS = 200
# A weight depends only on the ratios between the two estimates it interpolates. Held-out tokens are
# aggregated into a fine-grained histogram of that ratio, whose size is bounded for any corpus.
STEPS_PER_DOUBLING = 32
ZERO_STEP = -64 * STEPS_PER_DOUBLING


@dataclass(frozen=True)
class InterpolationParams:
    """Training corpus statistics and the per-bucket interpolation weights of each order fitted so far."""

    n_docs: int
    n_tokens: int
    n_words: int
    weights: tuple[np.ndarray, ...] = ()

    def score(self, block: TokenBlock, counts: list[np.ndarray]) -> pa.Table:
        contexts = _get_context_counts(
            block, counts, np.full(len(block.tokens), self.n_tokens), self.n_docs
        )
        unigram_probs = (counts[0] + 1) / (self.n_tokens + self.n_words + 1)
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "held_out": np.full(len(block.lengths), block.role == UNCOUNTED),
                "n_tokens": block.lengths,
                "n_known": np.add.reduceat(counts[0] > 0, block.starts, dtype=np.int64),
                "base_score": np.add.reduceat(np.log10(unigram_probs), block.starts),
                "score": np.add.reduceat(
                    np.log10(self._probabilities(counts, contexts)), block.starts
                ),
            }
        )

    def held_out_ratios(self, block: TokenBlock, counts: list[np.ndarray]) -> pa.Table:
        """Count tokens by bucket and by the ratio of the next order's leave-one-out estimate to the current model's."""
        salt = arrays.mix64(arrays.segment_ids(block.lengths).view(np.uint64))
        loo_counts = []
        for order, count in enumerate(counts, 1):
            codes, _ = pd.factorize(block.grams(order) ^ salt)
            loo_counts.append(count - np.bincount(codes)[codes])
        contexts = _get_context_counts(
            block,
            loo_counts,
            np.repeat(self.n_tokens - block.lengths, block.lengths),
            self.n_docs - 1,
        )
        seen = contexts[-1] > 0
        ratios = (
            loo_counts[-1][seen]
            / contexts[-1][seen]
            / self._probabilities(loo_counts, contexts)[seen]
        )
        log_ratios = np.log2(
            ratios,
            out=np.full(len(ratios), ZERO_STEP / STEPS_PER_DOUBLING),
            where=ratios > 0,
        )
        steps = np.rint(log_ratios * STEPS_PER_DOUBLING).astype(np.int64)
        bins, n = np.unique(
            steps * N_BUCKETS + _bucketise_counts(contexts[-1][seen]),
            return_counts=True,
        )
        return pa.table({"bucket": bins % N_BUCKETS, "step": bins // N_BUCKETS, "n": n})

    def _probabilities(
        self, counts: list[np.ndarray], contexts: list[np.ndarray]
    ) -> np.ndarray:
        probs = np.full(len(counts[0]), 1 / (self.n_words + 1))
        for weights, count, context_count in zip(self.weights, counts, contexts):
            probs += weights[_bucketise_counts(context_count)] * (
                count / np.maximum(context_count, 1) - probs
            )
        return probs


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    tuning_share: float = 0.1,
    block_tokens: int = BLOCK_TOKENS,
) -> tuple[DataFrame, InterpolationParams]:
    """Train a model on all rows that are not ``held_out``, and score every row with it.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. All training
    documents contribute counts, and a ``tuning_share`` fraction, sampled by id, also tunes the weights.
    Each output row has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), and
    the text's log10 probability under add-one unigrams (``base_score``) and under the model (``score``).

    A null or empty text is just the end token, and long texts are not truncated. Each input row is counted
    and scored separately, including duplicates and rows with null ids. A null ``held_out`` is treated as false.
    Other columns are ignored. Without training rows every score is 0, and empty input gives an empty result.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    role = (
        when(held_out, UNCOUNTED)
        .when(uniform("doc_id") < tuning_share, TUNING)
        .otherwise(COUNTED)
    )
    texts = docs.select(expr("bigint(doc_id) AS doc_id"), role.alias("role"), "text")
    with storage.scratch(docs.sparkSession) as work:
        blocks = work.stash(gram_counts.build_token_blocks(texts, block_tokens))
        exprs = [
            f"if(role = {UNCOUNTED}, 0, n_docs)",
            f"if(role = {UNCOUNTED}, 0, n_tokens)",
            "n_words",
            "n_tokens",
        ]
        n_docs, n_tokens, max_words, max_ngrams = blocks.selectExpr(
            *(f"coalesce(sum({x}), 0)" for x in exprs)
        ).first()
        ngram_counts = [
            work.stash(
                gram_counts.count_corpus_ngrams(
                    blocks, n, max_words if n == 1 else max_ngrams
                )
            )
            for n in range(1, order + 1)
        ]
        model = InterpolationParams(
            n_docs, n_tokens, ngram_counts[0].agg(F.sum("n_distinct")).first()[0] or 0
        )

        tuning_blocks = blocks.filter(col("role") == TUNING)
        tuning_counts = work.stash(
            union_all(ngram_counts).join(
                work.stash(tuning_blocks.select("block")), "block"
            )
        )
        for n in range(1, order + 1):
            counts_up_to_n, schema = (
                tuning_counts.filter(col("order") <= n),
                "bucket bigint, step bigint, n bigint",
            )
            ratios = gram_counts.map_blocks_with_counts(
                tuning_blocks, counts_up_to_n, model.held_out_ratios, schema
            )
            histogram = (
                ratios.groupBy("bucket", "step").agg(expr("sum(n) AS n")).toArrow()
            )
            model = replace(
                model, weights=(*model.weights, _fit_interpolation_weights(histogram))
            )

        schema = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"
        scores = gram_counts.map_blocks_with_counts(
            blocks, union_all(ngram_counts), model.score, schema
        )
        return storage.stash(scores), model


def _get_context_counts(
    block: TokenBlock, counts: list[np.ndarray], n_tokens: np.ndarray, n_docs: int
) -> list[np.ndarray]:
    """Return each token's context count per order, which is the count of the preceding (n-1)-gram."""
    return [n_tokens, *(block.previous(count, n_docs) for count in counts[:-1])]


def _bucketise_counts(context_counts: np.ndarray) -> np.ndarray:
    return np.frexp(context_counts)[1]


def _fit_interpolation_weights(histogram: pa.Table) -> np.ndarray:
    """Fit each bucket's weight by EM. A pseudo-count of one per estimate keeps it strictly between 0 and 1.

    Buckets without held-out tokens are interpolated from their neighbours, and unseen contexts get zero weight.
    """
    histogram = histogram.sort_by([("bucket", "ascending"), ("step", "ascending")])
    bucket, step, n = (histogram[name].to_numpy() for name in ("bucket", "step", "n"))
    ratio = np.exp2(step / STEPS_PER_DOUBLING)
    totals = np.bincount(bucket, n, N_BUCKETS)
    weights = np.full(N_BUCKETS, 0.5)
    for _ in range(EM_STEPS):
        weighted = weights[bucket] * ratio
        weights = (
            np.bincount(
                bucket, n * weighted / (weighted + 1 - weights[bucket]), N_BUCKETS
            )
            + 1
        ) / (totals + 2)
    if len(bucket):
        weights = np.interp(
            np.arange(N_BUCKETS), np.flatnonzero(totals), weights[totals > 0]
        )
    weights[0] = 0
    return weights
