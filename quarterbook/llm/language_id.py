"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all training documents. The weights are fitted on a bounded
sample by FTRL-Proximal with an elastic-net penalty (McMahan et al., 2013). Probabilities are
calibrated by temperature scaling on examples held out from that sample.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    isnotnull,
    lit,
    map_from_arrays,
    struct,
)

from quarterbook.llm import arrays
from quarterbook.llm.corpus import uniform
from quarterbook.llm.tasks import map_batches, slabs

UNDETERMINED = "und"
MAX_GRAM = 3
FEATURE_BITS = 18
N_FEATURES = 1 << FEATURE_BITS

# Train for enough epochs to make about this many updates; every fifth example is held out for calibration.
N_UPDATES = 10_000
CALIBRATION_STRIDE = 5
EXAMPLES_PER_TASK = 250


class FtrlParams(NamedTuple):
    """Learning-rate schedule (``alpha``, ``beta``) and elastic-net penalties (``l1``, ``l2``)."""

    alpha: float = 1.0
    beta: float = 0.02
    l1: float = 0.01
    l2: float = 0.01


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted classifier. ``weights`` has a row per language and a column per hashed n-gram, and is mostly zero."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and its probability ``score`` for each row, using only its full text.

        Texts that are null or have no letters get ``und`` and 0, as do all texts if the model is
        untrained. Ties go to the language that sorts first. Duplicate rows and null ids pass through,
        other columns are ignored, and empty input gives an empty result.
        """
        rows = docs.selectExpr("bigint(doc_id) AS carried", "text")
        return self._predicted(rows, keep_text=False).withColumnRenamed(
            "carried", "doc_id"
        )

    def keep_recognised(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return the rows whose predicted language scores at least ``min_score``, unchanged.

        Rows that ``predict`` labels ``und`` are dropped. An untrained model cannot score texts, so it
        drops only those with no letters.
        """
        if not self.languages:
            return docs.filter(col("text").rlike(r"\p{L}"))
        rows = docs.select(
            struct("*").withField("text", lit("")).alias("carried"), "text"
        )
        is_recognised = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
        recognised = self._predicted(rows, keep_text=True).filter(is_recognised)
        return recognised.select(
            col("carried").withField("text", col("text")).alias("doc")
        ).select("doc.*")

    def _predicted(self, rows: DataFrame, keep_text: bool) -> DataFrame:
        passthrough_cols = rows.columns if keep_text else ["carried"]
        schema = rows.selectExpr(
            *passthrough_cols, "string(NULL) AS lang_pred", "double(NULL) AS score"
        ).schema
        return map_batches(rows, _predict, schema, model=self, kept=passthrough_cols)


def train_language_identifier(
    docs: DataFrame,
    max_examples: int = 6_000,
    max_languages: int = 128,
    ftrl: FtrlParams = FtrlParams(),
    seed: int = 0,
) -> LanguageIdentifier:
    """Train a classifier on the rows with a non-null ``lang`` and at least one letter in ``text``.

    The weights and temperature are fitted on a hash-based sample of at most ``max_examples`` full
    documents, with rare languages oversampled. The model covers the ``max_languages`` most frequent
    languages. Only the sample and bounded aggregates are collected to the driver.
    """
    labelled = docs.select("doc_id", "lang", "text").filter(
        isnotnull("lang") & col("text").rlike(r"\p{L}")
    )
    counts = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .limit(max_languages)
        .collect()
    )
    languages = tuple(sorted(counts))
    if not languages:
        return LanguageIdentifier(
            (),
            np.ones(N_FEATURES, np.float32),
            np.zeros((0, N_FEATURES), np.float32),
            1.0,
        )
    labelled = labelled.filter(col("lang").isin(*languages))
    idf = _inverse_document_frequencies(labelled, sum(counts.values()))

    sample = _stratified_sample(labelled, counts, max_examples, idf)
    labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()
    examples = list(zip(sample["features"].to_numpy(), sample["values"].to_numpy()))
    by_label = np.lexsort((sample["draw"].to_numpy(), labels))
    is_holdout = (
        arrays.concat_ranges(1, arrays.find_runs(labels[by_label])[1])
        % CALIBRATION_STRIDE
        == 0
    )
    train_indices = by_label[~is_holdout]
    holdout_indices = by_label[is_holdout]

    rng = np.random.default_rng(seed)
    n_epochs = min(math.ceil(N_UPDATES / max(len(train_indices), 1)), 20)
    order = np.concatenate([rng.permutation(train_indices) for _ in range(n_epochs)])
    weights = _train_ftrl(
        ((*examples[i], labels[i]) for i in order), len(languages), ftrl
    )
    logits = np.array(
        [weights[:, examples[i][0]] @ examples[i][1] for i in holdout_indices]
    )
    return LanguageIdentifier(
        languages, idf, weights, _fit_temperature(logits, labels[holdout_indices])
    )


class _NgramCounts(NamedTuple):
    """Each text's distinct hashed n-grams with their counts. Every text has at least one."""

    features: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray
    has_letter: np.ndarray

    def tf_idf(self, idf: np.ndarray) -> np.ndarray:
        """Return TF-IDF values with sublinear term frequency, L2-normalised per text."""
        values = (1 + np.log(self.counts, dtype=np.float32)) * idf.take(self.features)
        norms = np.sqrt(np.add.reduceat(values * values, self.offsets[:-1]))
        return values / np.repeat(norms, np.diff(self.offsets))


# Every alphabet begins with these code points. The first is padding for positions past the end of a text.
_ASCII_ALPHABET = np.array([0, ord(" "), *range(ord("a"), ord("z") + 1)], np.uint32)
_SPACE_INDEX = 1


def _encode_characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode texts, returning a flat array of alphabet indices, the text offsets and the alphabet's code points.

    The texts are lowercased, with one space before, between and after their words. Only
    non-ASCII characters are decoded.
    """
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    data, offsets = arrays.from_binary_array(
        pc.binary_join_element_wise(space, texts.fill_null(""), space, empty), "u1"
    )
    non_ascii_indices = np.flatnonzero(data > 0x7F)
    non_ascii_bytes = data.take(non_ascii_indices)
    try:
        lowercased = pc.utf8_lower(non_ascii_bytes.tobytes().decode()).as_py()
    except UnicodeDecodeError:
        raw = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        return _encode_characters(
            pa.array([text.decode(errors="replace") for text in raw])
        )
    non_ascii_chars = pa.array(
        np.frombuffer(lowercased.encode("utf-32-le"), "<u4")
    ).dictionary_encode()
    alphabet = np.append(_ASCII_ALPHABET, non_ascii_chars.dictionary.to_numpy())

    letter = (data | 0x20) - ord("a")
    symbols = ((letter + 1) * (letter < 26).view("u1") + _SPACE_INDEX).astype(
        np.min_scalar_type(len(alphabet))
    )
    is_lead_byte = non_ascii_bytes >= 0xC0
    symbols[non_ascii_indices[is_lead_byte]] = non_ascii_chars.indices.to_numpy() + len(
        _ASCII_ALPHABET
    )
    in_word = symbols != _SPACE_INDEX
    keep_mask = np.append(True, in_word[1:] | in_word[:-1] | (data[:-1] > 0x7F))
    keep_mask[non_ascii_indices], keep_mask[offsets[:-1]] = is_lead_byte, True
    return (
        symbols[keep_mask],
        offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets),
        alphabet,
    )


def _count_ngrams(texts: pa.Array) -> _NgramCounts:
    """Count n-grams in the lowercased texts, treating ASCII digits, punctuation and whitespace as word separators.

    A single sort, with one key per character, counts the longest n-grams for all texts. Shorter n-grams
    are prefixes of these, so their counts are derived by summing. Only distinct n-grams are hashed.
    """
    symbols, offsets, alphabet = _encode_characters(texts)
    bits = (len(alphabet) - 1).bit_length()
    key_bits = (len(texts) - 1).bit_length() + MAX_GRAM * bits
    if key_bits > 64:
        features, counts, offsets, has_letter = zip(
            *(_count_ngrams(texts[i : i + 1]) for i in range(len(texts)))
        )
        offsets = arrays.lengths_to_offsets(
            [text_offsets[-1] for text_offsets in offsets]
        )
        return _NgramCounts(
            np.concatenate(features),
            np.concatenate(counts),
            offsets,
            np.concatenate(has_letter),
        )

    keys = np.repeat(
        np.arange(len(texts), dtype=np.uint32 if key_bits <= 32 else np.uint64),
        np.diff(offsets),
    )
    for shift in range(MAX_GRAM):
        keys <<= bits
        keys[: len(symbols[shift:])] |= symbols[shift:]
    for size in range(1, MAX_GRAM):
        tail_indices = np.maximum(offsets[1:] - size, 0)
        padding_bits = (MAX_GRAM - size) * bits
        keys[tail_indices] = keys[tail_indices] >> padding_bits << padding_bits
    keys = np.sort(keys)

    starts, packed = None, []
    for size in range(MAX_GRAM, 0, -1):
        run_starts = np.flatnonzero(arrays.is_run_start(keys))
        ngrams = keys.take(run_starts)
        starts = run_starts if starts is None else starts.take(run_starts)
        packed.append(
            _hash_ngrams(
                ngrams, np.diff(starts, append=len(symbols)), size, bits, alphabet
            )
        )
        keys = ngrams >> bits
    has_letter = np.zeros(len(texts), bool)
    has_letter[keys[np.char.isalpha(alphabet.view("U1"))[ngrams & (1 << bits) - 1]]] = (
        True
    )
    return _NgramCounts(
        *_sum_by_feature(np.concatenate(packed), len(texts)), has_letter
    )


def _hash_ngrams(
    ngrams: np.ndarray, counts: np.ndarray, size: int, bits: int, alphabet: np.ndarray
) -> np.ndarray:
    """Hash n-grams and pack (text index, feature, count) into 64 bits, dropping any that run past their text."""
    hashes = np.zeros(len(ngrams), np.uint32)
    for position in reversed(range(size)):
        symbols = (ngrams >> position * bits & (1 << bits) - 1).astype(np.intp)
        hashes += alphabet.take(symbols)
        hashes *= np.uint32(arrays.GOLDEN_GAMMA >> np.uint64(32))
        hashes ^= hashes >> 15
    packed = np.empty((len(ngrams), 2), "<u4")
    packed[:, 0], packed[:, 1] = (
        counts,
        ngrams >> size * bits << FEATURE_BITS | hashes >> (32 - FEATURE_BITS),
    )
    return packed.view("<u8").ravel()[symbols != 0]


def _sum_by_feature(
    packed: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return features, counts and per-text offsets, summing the counts of hash collisions within a text."""
    counts, keys = np.sort(packed).view("<u4").reshape(-1, 2).T.copy()
    is_first = arrays.is_run_start(keys)
    collisions = np.flatnonzero(~is_first)
    keys, totals = keys[is_first], counts[is_first]
    np.add.at(totals, collisions - np.arange(len(collisions)) - 1, counts[collisions])
    boundary_keys = np.arange(n_texts + 1, dtype=np.uint32) << FEATURE_BITS
    return (
        (keys & N_FEATURES - 1).astype(np.intp),
        totals,
        np.searchsorted(keys, boundary_keys),
    )


def _inverse_document_frequencies(docs: DataFrame, n_docs: int) -> np.ndarray:
    partial_counts = map_batches(
        docs.select("text"), _document_frequencies, "feature bigint, n bigint"
    )
    totals = partial_counts.groupBy("feature").agg(expr("sum(n) AS n")).toArrow()
    frequencies = np.bincount(
        totals["feature"].to_numpy(), totals["n"].to_numpy(), N_FEATURES
    )
    return (1 + np.log((1 + n_docs) / (1 + frequencies))).astype(np.float32)


def _document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    frequencies = np.zeros(N_FEATURES, np.int64)
    for batch in slabs(batches):
        np.add.at(frequencies, _count_ngrams(batch["text"]).features, 1)
    seen_features = np.flatnonzero(frequencies)
    yield pa.record_batch({"feature": seen_features, "n": frequencies[seen_features]})


def _stratified_sample(
    labelled: DataFrame, counts: dict[str, int], size: int, idf: np.ndarray
) -> pa.Table:
    """Sample and vectorise documents, allocating 80% of the sample by language frequency and 20% evenly."""
    rates = [
        size * (0.8 / sum(counts.values()) + 0.2 / len(counts) / count)
        for count in counts.values()
    ]
    draw = (
        uniform("doc_id", "text")
        / map_from_arrays(lit(list(counts)), lit(rates))[col("lang")]
    )
    sampled = labelled.select(draw.alias("draw"), "lang", "text").filter("draw < 1")
    schema = "draw double, lang string, features array<int>, values array<float>"
    repartitioned = (
        sampled.orderBy("draw", "lang")
        .limit(size)
        .repartition(math.ceil(size / EXAMPLES_PER_TASK))
    )
    return map_batches(repartitioned, _vectorise, schema, idf=idf).toArrow()


def _vectorise(
    batches: Iterator[pa.RecordBatch], idf: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in slabs(batches):
        ngrams = _count_ngrams(batch["text"])
        features = arrays.to_list_array(
            ngrams.features.astype(np.int32), ngrams.offsets
        )
        values = arrays.to_list_array(ngrams.tf_idf(idf), ngrams.offsets)
        yield batch.drop_columns("text").append_column(
            "features", features
        ).append_column("values", values)


def _train_ftrl(
    examples: Iterator[tuple[np.ndarray, np.ndarray, int]],
    n_classes: int,
    ftrl: FtrlParams,
) -> np.ndarray:
    """Run one FTRL update per example. A weight is exactly zero while its accumulated gradient is within ``l1``."""

    def compute_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        return (np.clip(z, -ftrl.l1, ftrl.l1) - z) / (
            (ftrl.beta + sqrt_n) / ftrl.alpha + ftrl.l2
        )

    all_z, all_sqrt_n = np.zeros((2, N_FEATURES, n_classes), np.float32)
    for features, values, label in examples:
        z, sqrt_n = all_z.take(features, axis=0), all_sqrt_n.take(features, axis=0)
        weights = compute_weights(z, sqrt_n)
        errors = _softmax(values @ weights)
        errors[label] -= 1
        gradient = np.outer(values, errors)
        new_sqrt_n = np.sqrt(sqrt_n * sqrt_n + gradient * gradient)
        all_z[features], all_sqrt_n[features] = (
            z + gradient - (new_sqrt_n - sqrt_n) / ftrl.alpha * weights,
            new_sqrt_n,
        )
    return np.ascontiguousarray(compute_weights(all_z, all_sqrt_n).T)


def _fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss. As in Platt scaling, label smoothing keeps it away from zero."""
    if not len(labels):
        return 1.0
    n_examples, n_classes = logits.shape
    targets = (n_examples * np.eye(n_classes)[labels] + 1) / (n_examples + n_classes)
    temperatures = np.geomspace(0.05, 20, 200)
    losses = [
        -np.sum(targets * np.log(_softmax(logits.astype(np.float64) / t) + 1e-300))
        for t in temperatures
    ]
    return float(temperatures[np.argmin(losses)])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _predict(
    batches: Iterator[pa.RecordBatch], model: LanguageIdentifier, kept: list[str]
) -> Iterator[pa.RecordBatch]:
    labels = pa.array([*model.languages, UNDETERMINED])
    for batch in slabs(batches):
        preds = np.full(len(batch), len(model.languages))
        scores = np.zeros(len(batch))
        if model.languages:
            ngrams = _count_ngrams(batch["text"])
            values, has_letter = ngrams.tf_idf(model.idf), ngrams.has_letter
            logits = [
                np.add.reduceat(row.take(ngrams.features) * values, ngrams.offsets[:-1])
                for row in model.weights
            ]
            probs = _softmax(np.array(logits, np.float64).T / model.temperature)[
                has_letter
            ]
            preds[has_letter], scores[has_letter] = probs.argmax(axis=1), probs.max(
                axis=1
            )
        yield batch.select(kept).append_column(
            "lang_pred", labels.take(preds)
        ).append_column("score", pa.array(scores))
