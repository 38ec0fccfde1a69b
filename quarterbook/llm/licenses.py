"""Licence detection by k-gram matching and diagonal voting.

Every rolling word k-gram of every document is joined to its positions in the templates. Each hit
votes for a diagonal: its position in the document minus its position in the template. An exact copy
of a template puts all its votes on one diagonal, and inserted or deleted words shift later votes to a
neighbouring one. Bands of neighbouring diagonals with enough votes are then verified word by word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, count_if, expr, lag, posexplode

from quarterbook.llm import arrays
from quarterbook.llm.license_templates import TEMPLATES, LicenseTemplate
from quarterbook.llm.tasks import map_batches, slabs
from quarterbook.llm.words import ALPHANUMERIC, WordSpans, hash_ngrams, split_words

# The templates are broadcast, so their size is limited. The full texts of all common licences fit.
MAX_TEMPLATE_WORDS = 1_000_000

_MATCH_TYPE = pa.struct(
    {
        "template": pa.int32(),
        "label": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "score": pa.float64(),
    }
)
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, "
    "matches array<struct<template: int, label: string, start: bigint, end: bigint, score: double>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    k: int = 3,
    max_drift: int = 12,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words`` and template ``matches``, in text order.

    Words are runs of ASCII letters, digits and non-ASCII characters; A-Z match case-insensitively. A
    match has the index and label of its template, zero-based ``start`` and ``end`` word offsets, and a
    ``score``: the fraction of the template's words found in order. Every occurrence of an exact phrase
    is a match, including overlapping ones. ``max_drift`` is the maximum number of words inserted or
    deleted at one position.

    Each input row produces one output row, including duplicates and rows with a null id. Null or empty
    text has no words and no matches, long text is not truncated, and columns other than ``doc_id`` and
    ``text`` are ignored. Empty input returns an empty result.
    """
    words = split_words(
        pa.array([template.text for template in templates], pa.string()), ALPHANUMERIC
    )
    if len(words.starts) > MAX_TEMPLATE_WORDS or (words.counts < k).any():
        raise ValueError(
            f"templates need {k} words each, and at most {MAX_TEMPLATE_WORDS} together"
        )
    template_index = _build_template_index(templates, words, k, max_drift)
    # Hash collisions on the join key only add candidates, since each row is verified against its own text.
    texts = docs.selectExpr(
        "xxhash64(doc_id, text) AS key", "bigint(doc_id) AS doc_id", "text"
    )

    ngrams = map_batches(
        texts.drop("doc_id"), _roll_grams, "key bigint, grams array<bigint>", k=k
    )
    votes = ngrams.select("key", posexplode("grams").alias("at", "gram")).join(
        broadcast(docs.sparkSession.createDataFrame(template_index)), "gram"
    )
    schema = "key bigint, doc_id bigint, text string, n_words bigint"
    with_counts = map_batches(
        texts,
        _count_words,
        schema,
        k=k,
        template_grams=template_index["gram"].to_numpy(),
    )
    template_words = [
        words.spelled(slice(start, stop))
        for start, stop in zip(words.offsets, words.offsets[1:])
    ]
    candidates = with_counts.join(
        _find_candidate_bands(votes).hint("merge"), "key", "left"
    )
    return map_batches(
        candidates,
        _verify,
        _RESULT_SCHEMA,
        templates=tuple(templates),
        spelled=template_words,
    )


def _build_template_index(
    templates: Sequence[LicenseTemplate], words: WordSpans, k: int, max_drift: int
) -> pa.Table:
    """Build a lookup table with one row per template k-gram. Each allowed word edit costs at most k votes."""
    ngrams, offsets = hash_ngrams(words.hashes(), words.offsets, k)
    ngram_counts = np.diff(offsets)
    template_ids = arrays.segment_ids(ngram_counts)
    max_edits = np.array(
        [n - math.ceil(n * tmpl.min_score) for n, tmpl in zip(words.counts, templates)],
        np.int64,
    )
    return pa.table(
        {
            "gram": ngrams.view(np.int64),
            "template": template_ids,
            "position": arrays.concat_ranges(0, ngram_counts),
            "drift": np.minimum(max_edits, max_drift)[template_ids],
            "min_votes": np.maximum(ngram_counts - k * max_edits, 1)[template_ids],
        }
    )


def _roll_grams(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in slabs(batches):
        words = split_words(batch["text"], ALPHANUMERIC)
        ngrams, offsets = hash_ngrams(words.hashes(), words.offsets, k)
        yield pa.record_batch(
            {
                "key": batch["key"],
                "grams": arrays.to_list_array(ngrams.view(np.int64), offsets),
            }
        )


def _find_candidate_bands(votes: DataFrame) -> DataFrame:
    """Return the ``bands`` of neighbouring diagonals with enough votes, for each document that has any."""
    group_cols = ["key", "template", "drift", "min_votes"]
    diagonals = votes.groupBy(*group_cols, expr("at - position AS diagonal")).agg(
        expr("count(*) AS votes")
    )
    window_spec = Window.partitionBy("key").orderBy("template", "diagonal")
    starts_new_band = col("diagonal") - lag("diagonal").over(window_spec) > col("drift")
    return (
        diagonals.withColumn("is_apart", starts_new_band)
        .withColumn("band", count_if("is_apart").over(window_spec))
        .groupBy(*group_cols, "band")
        .agg(
            expr("min(diagonal) AS low"),
            expr("max(diagonal) AS high"),
            expr("sum(votes) AS votes"),
        )
        .filter("votes >= min_votes")
        .groupBy("key")
        .agg(expr("sort_array(collect_list(struct(low, high, template))) AS bands"))
    )


def _count_words(
    batches: Iterator[pa.RecordBatch], k: int, template_grams: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Count each document's words. Text with no votes is set to null to avoid shuffling it."""
    ngram_index = pd.Index(np.unique(template_grams))
    for batch in slabs(batches):
        words = split_words(batch["text"], ALPHANUMERIC)
        ngrams, offsets = hash_ngrams(words.hashes(), words.offsets, k)
        has_votes = (
            np.diff(
                arrays.lengths_to_offsets(
                    ngram_index.get_indexer(ngrams.view(np.int64)) >= 0
                )[offsets]
            )
            > 0
        )
        text = batch["text"].take(pa.array(np.arange(len(batch)), mask=~has_votes))
        yield pa.record_batch(
            {
                "key": batch["key"],
                "doc_id": batch["doc_id"],
                "text": text,
                "n_words": words.counts,
            }
        )


def _verify(
    batches: Iterator[pa.RecordBatch],
    templates: Sequence[LicenseTemplate],
    spelled: Sequence[list[bytes]],
) -> Iterator[pa.RecordBatch]:
    for batch in slabs(batches):
        words = split_words(batch["text"], ALPHANUMERIC)
        matches = [
            _match_templates(words, row_idx, bands, templates, spelled) if bands else []
            for row_idx, bands in enumerate(batch["bands"].to_pylist())
        ]
        yield batch.select(["doc_id", "n_words"]).append_column(
            "matches", pa.array(matches, pa.list_(_MATCH_TYPE))
        )


def _match_templates(
    words: WordSpans,
    row_idx: int,
    bands: list[dict],
    templates: Sequence[LicenseTemplate],
    spelled: Sequence[list[bytes]],
) -> list[tuple]:
    doc_start, doc_end = words.offsets[row_idx : row_idx + 2].tolist()
    matches, last_match_end = [], {}
    for band in bands:
        template_id = band["template"]
        template = templates[template_id]
        pattern = spelled[template_id]
        start = max(band["low"], 0)
        end = min(band["high"] + len(pattern), doc_end - doc_start)
        score = _lcs_length(
            pattern, words.spelled(slice(doc_start + start, doc_start + end))
        ) / len(pattern)
        # Deduplicate matches: a long insertion splits one notice into two bands whose spans mostly overlap.
        is_new = template.min_score == 1 or (start + end) / 2 >= last_match_end.get(
            template_id, 0
        )
        if score >= template.min_score and is_new:
            matches.append((template_id, template.label, start, end, score))
            last_match_end[template_id] = end
    return matches


def _lcs_length(pattern: list[bytes], candidate: list[bytes]) -> int:
    """Return the longest common subsequence length, using a bit-parallel DP row stored in one integer."""
    if pattern == candidate:
        return len(pattern)
    position_masks: dict[bytes, int] = {}
    for position, word in enumerate(pattern):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    dp_row = full_mask = (1 << len(pattern)) - 1
    for word in candidate:
        match_bits = dp_row & position_masks.get(word, 0)
        dp_row = ((dp_row + match_bits) | (dp_row - match_bits)) & full_mask
    return len(pattern) - dp_row.bit_count()
