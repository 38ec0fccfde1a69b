"""Substring deduplication using a depth-limited radix sort of the corpus's suffixes.

An MSD radix sort orders suffixes by their first ``window`` tokens only. Groups that are still tied
at that depth are exactly the repeated windows. A token is either a byte or a word.

Shuffling every suffix with its window would inflate the corpus by a factor of ``window``. Instead,
suffixes are first bucketed by anchor: a minimizer hash that is the same for equal windows and rarely
changes between adjacent suffixes. Adjacent suffixes are therefore shuffled as a single run of tokens,
and a run that is alone in its bucket skips the shuffle. Anchors are used only for partitioning;
repeats are always detected by comparing tokens.

Skewed buckets are salted across several tasks. Each task marks its local repeats and emits one copy
of every distinct window for the next pass, where longer anchors split the bucket further.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, lit, size, when

from quarterbook import storage
from quarterbook.llm import arrays
from quarterbook.llm.corpus import with_unique_key
from quarterbook.llm.suffix_sort import (
    find_duplicate_windows,
    compute_window_minimizers,
)
from quarterbook.llm.tasks import map_batches, slabs, rebatch_by_group
from quarterbook.llm.words import CASED, split_words
from quarterbook.operators.bloom import split_by_bloom_filter
from quarterbook.operators.joins import salted_join
from quarterbook.operators.rows import union_all

# Together, these limit the number of suffixes a task sorts at once.
BUCKET_RUNS = 512
RUN_WINDOWS = 512

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

TokenUnit = Literal["bytes", "words"]


@dataclass(frozen=True)
class _TokenReader:
    """Reads a ``text`` column as ``dtype`` tokens, either by reinterpreting its bytes or by hashing each word."""

    dtype: np.dtype
    from_words: bool = False

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self.from_words:
            return arrays.from_binary_array(texts, self.dtype)
        words = split_words(texts, CASED)
        return words.hashes().astype(self.dtype), words.offsets


_TOKEN_READERS = {
    "bytes": _TokenReader(np.dtype("u1")),
    "words": _TokenReader(np.dtype("<u4"), from_words=True),
}


def find_repeats(
    docs: DataFrame,
    window: int = 400,
    unit: TokenUnit = "bytes",
    bucket_runs: int = BUCKET_RUNS,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, repeated UTF-8 byte ``spans`` and remaining bytes (``kept``).

    A byte is repeated if it lies in a substring of ``window`` bytes that also occurs at another
    position in any document, including the same one. Occurrences may overlap, and all are marked,
    including the first. Spans are maximal, sorted, half-open ranges from ``start`` to ``end``.
    ``bucket_runs`` does not affect the result.

    With ``unit="words"``, the window is measured in words separated by any ASCII whitespace, and a
    span extends from the first to the last byte of a repeated word sequence. Words are compared by
    32-bit hash, so windows that differ in only one word collide about once in four billion times.

    Each input row is treated as a separate document and produces one output row, so duplicate rows
    count as repeats of each other and null ids need no special handling. Null text is treated as
    empty, text is never truncated, and other columns are ignored. Empty input gives an empty result.
    """
    stripped_df = _strip_repeated_spans(
        with_unique_key(docs.select("doc_id", "text")),
        window,
        unit,
        bucket_runs,
        whole_characters=False,
    )
    return stripped_df.select("doc.doc_id", "n_bytes", "spans", "kept")


def remove_repeats(
    docs: DataFrame,
    window: int = 400,
    unit: TokenUnit = "bytes",
    bucket_runs: int = BUCKET_RUNS,
) -> DataFrame:
    """Remove the spans reported by ``find_repeats`` from each document, preserving all columns.

    A character split by a span boundary is removed entirely, and ``n_chars`` is recomputed if present.
    Documents left blank by the removal are dropped. Rows without repeats are returned unchanged.
    """
    stripped_df = _strip_repeated_spans(
        with_unique_key(docs), window, unit, bucket_runs, whole_characters=True
    )
    text = when(~col("is_null"), col("kept").cast("string"))
    is_unchanged = size("spans") == 0
    doc = col("doc").withField("text", text)
    if "n_chars" in docs.columns:
        char_count = F.length(text).cast(docs.schema["n_chars"].dataType)
        doc = doc.withField(
            "n_chars", when(is_unchanged, col("doc.n_chars")).otherwise(char_count)
        )
    return (
        stripped_df.filter(is_unchanged | text.rlike(r"\S"))
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def _strip_repeated_spans(
    keyed_df: DataFrame,
    window: int,
    unit: TokenUnit,
    bucket_runs: int,
    whole_characters: bool,
) -> DataFrame:
    if unit not in _TOKEN_READERS:
        raise ValueError(f"unit must be one of {sorted(_TOKEN_READERS)}")
    if window < 1 or bucket_runs < 4:
        raise ValueError(
            "window must be positive, and a bucket must hold at least 4 runs"
        )
    texts_df = keyed_df.select(
        "key",
        col("doc").withField("text", lit("")).alias("doc"),
        expr("doc.text IS NULL AS is_null"),
        expr("binary(coalesce(doc.text, '')) AS text"),
    )
    spans_df = _find_repeated_spans(texts_df, _TOKEN_READERS[unit], window, bucket_runs)
    candidates_df, unmatched_df = split_by_bloom_filter(texts_df, spans_df)
    annotated_df = union_all(
        [candidates_df.join(spans_df, "key", "left"), unmatched_df]
    ).drop("key")
    added_columns = [
        "0L AS n_bytes",
        f"cast(NULL AS {_SPANS_TYPE}) AS spans",
        "text AS kept",
    ]
    schema = annotated_df.selectExpr("doc", "is_null", *added_columns).schema
    return map_batches(
        annotated_df, _cut_spans, schema, unit=unit, whole_characters=whole_characters
    )


def _find_repeated_spans(
    texts_df: DataFrame, tokens: _TokenReader, window: int, bucket_runs: int
) -> DataFrame:
    """Return the repeated token ``spans`` for each ``key`` that has any. Spans are unsorted and may overlap."""
    pending_df = texts_df.selectExpr("key", "0L AS start", "text")
    slack = window * 2 // 3
    span_dfs = []
    with storage.scratch(texts_df.sparkSession) as scratch:
        while not span_dfs or pending_df.count():
            with storage.scratch(texts_df.sparkSession) as pass_scratch:
                bucketed_df = _bucket_runs_by_anchor(
                    pending_df, tokens, window, slack, bucket_runs, pass_scratch
                )
                schema = "key bigint, start bigint, end bigint, text binary"
                result_df = scratch.stash(
                    map_batches(
                        bucketed_df,
                        _sort_buckets,
                        schema,
                        dtype=tokens.dtype,
                        window=window,
                    )
                )
            span_dfs.append(result_df.filter("text IS NULL"))
            pending_df, tokens, slack = (
                result_df.filter("text IS NOT NULL").drop("end"),
                _TokenReader(tokens.dtype),
                slack // 20,
            )
        return storage.stash(
            union_all(span_dfs)
            .groupBy("key")
            .agg(expr("collect_list(struct(start, end)) AS spans"))
        )


def _bucket_runs_by_anchor(
    texts_df: DataFrame,
    tokens: _TokenReader,
    window: int,
    slack: int,
    bucket_runs: int,
    scratch: storage.ScratchSpace,
) -> DataFrame:
    """Return runs with a shared anchor, partitioned and sorted by ``bucket``, with tokens packed into ``text``.

    Each row of ``texts_df`` is a fragment of document ``key`` beginning at token offset ``start``.
    """
    schema = "key bigint, start bigint, at int, n_windows int, anchor bigint, may_recur boolean"
    runs_df = scratch.stash(
        map_batches(
            texts_df, _cut_runs, schema, tokens=tokens, window=window, slack=slack
        )
    )
    shared_anchors_df = (
        runs_df.groupBy("anchor")
        .agg(expr("count(*) AS n_runs"), expr("any(may_recur) AS may_recur"))
        .filter("n_runs > 1 OR may_recur")
        .selectExpr("anchor", f"ceil(n_runs / {bucket_runs}) AS n_buckets")
    )
    bucket_expr = (
        "xxhash64(anchor, pmod(xxhash64(key, start + at), n_buckets)) AS bucket"
    )
    candidate_runs_df = scratch.stash(
        salted_join(
            runs_df.drop("may_recur"), scratch.stash(shared_anchors_df), ["anchor"]
        )
        .groupBy("key", "start")
        .agg(
            expr(
                f"collect_list(struct(at, n_windows, {bucket_expr}, n_buckets > 1 AS is_dealt)) AS runs"
            )
        )
    )
    token_bytes = tokens.dtype.itemsize
    run_text_expr = f"substring(text, at * {token_bytes} + 1, (n_windows + {window - 1}) * {token_bytes}) AS text"
    candidates_df, _ = split_by_bloom_filter(texts_df, candidate_runs_df)
    if tokens.from_words:
        candidates_df = map_batches(
            candidates_df,
            _pack_tokens,
            "key bigint, start bigint, text binary",
            tokens=tokens,
        )
    return (
        candidates_df.join(candidate_runs_df, ["key", "start"])
        .select("key", "start", "text", inline("runs"))
        .selectExpr("bucket", "is_dealt", "key", "start + at AS start", run_text_expr)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )


def _pack_tokens(
    batches: Iterator[pa.RecordBatch], tokens: _TokenReader
) -> Iterator[pa.RecordBatch]:
    for batch in slabs(batches):
        yield batch.drop_columns("text").append_column(
            "text", arrays.to_binary_array(*tokens.read(batch["text"]))
        )


def _cut_runs(
    batches: Iterator[pa.RecordBatch], tokens: _TokenReader, window: int, slack: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of adjacent windows with the same anchor. ``may_recur`` flags possible repeats within a run."""
    for batch in slabs(batches):
        data, offsets = tokens.read(batch["text"])
        if len(data) < window:
            continue
        anchors, recurring_anchors = compute_window_minimizers(data, window, slack)
        stops = np.maximum(offsets[1:] - window + 1, offsets[:-1])
        boundaries = np.unique(
            np.concatenate([arrays.find_runs(anchors)[0], offsets, stops])
        )
        row_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        n_chunks = np.where(
            boundaries[:-1] < stops[row_idx], -(-np.diff(boundaries) // RUN_WINDOWS), 0
        )
        run_idx = arrays.segment_ids(n_chunks)
        starts = boundaries[run_idx] + RUN_WINDOWS * arrays.concat_ranges(0, n_chunks)
        row_idx = row_idx[run_idx]
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_idx),
                "start": batch["start"].take(row_idx),
                "at": (starts - offsets[row_idx]).astype(np.int32),
                "n_windows": np.minimum(
                    boundaries[run_idx + 1] - starts, RUN_WINDOWS
                ).astype(np.int32),
                "anchor": anchors[starts].view(np.int64),
                "may_recur": pc.is_in(anchors[starts], pa.array(recurring_anchors)),
            }
        )


def _sort_buckets(
    batches: Iterator[pa.RecordBatch], dtype: np.dtype, window: int
) -> Iterator[pa.RecordBatch]:
    """Emit repeated spans (null ``text``) and, for salted buckets, fragments for the next pass (non-null ``text``)."""
    for batch in rebatch_by_group(slabs(batches), "bucket"):
        bucket_ids = np.cumsum(arrays.is_run_start(batch["bucket"].to_numpy()))
        data, offsets = arrays.from_binary_array(batch["text"], dtype)
        # Sort identical runs only once, and skip the sort if there is no other run they could match.
        text_codes = batch["text"].dictionary_encode().indices.to_numpy()
        _, unique_rows, inverse, counts = np.unique(
            bucket_ids << 32 | text_codes, True, True, True
        )
        n_windows = np.diff(offsets)[unique_rows] - window + 1
        n_to_sort = np.where(
            np.isin(bucket_ids[unique_rows], bucket_ids[unique_rows[counts == 1]]),
            n_windows,
            0,
        )
        run_idx = arrays.segment_ids(n_to_sort)
        positions = arrays.concat_ranges(0, n_to_sort)
        order, is_group_start = find_duplicate_windows(
            data,
            offsets[unique_rows][run_idx] + positions,
            bucket_ids[unique_rows][run_idx],
            window,
        )
        is_repeated = np.zeros(len(positions), bool)
        is_first = np.ones(len(positions), bool)
        is_repeated[order], is_first[order] = True, is_group_start

        duplicate_rows = np.flatnonzero(counts[inverse] > 1)
        yield _build_span_batch(
            batch, duplicate_rows, 0, n_windows[inverse[duplicate_rows]] + window - 1
        )
        range_runs, range_starts, range_lengths = _find_marked_ranges(
            is_repeated & (counts == 1)[run_idx], run_idx, positions
        )
        yield _build_span_batch(
            batch, unique_rows[range_runs], range_starts, range_lengths + window - 1
        )

        is_salted = batch["is_dealt"].to_numpy(zero_copy_only=False)[unique_rows]
        if is_salted.any():
            unsorted_runs = np.flatnonzero(is_salted & (n_to_sort == 0))
            yield _build_span_batch(
                batch,
                unique_rows[unsorted_runs],
                0,
                n_windows[unsorted_runs] + window - 1,
                text_as=dtype,
            )
            range_runs, range_starts, range_lengths = _find_marked_ranges(
                is_first & is_salted[run_idx], run_idx, positions
            )
            yield _build_span_batch(
                batch,
                unique_rows[range_runs],
                range_starts,
                range_lengths + window - 1,
                text_as=dtype,
            )


def _find_marked_ranges(
    mask: np.ndarray, run_idx: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the run index, start position and window count of each contiguous range selected by ``mask``."""
    starts, lengths = arrays.find_runs(mask, run_idx)
    starts, lengths = starts[mask[starts]], lengths[mask[starts]]
    return run_idx[starts], positions[starts], lengths


def _build_span_batch(
    batch: pa.RecordBatch,
    row_idx: np.ndarray,
    start_in_run: np.ndarray | int,
    length: np.ndarray,
    text_as: np.dtype | None = None,
) -> pa.RecordBatch:
    start = batch["start"].to_numpy()[row_idx] + start_in_run
    text = pa.nulls(len(row_idx), pa.binary())
    if text_as is not None:
        data, offsets = arrays.from_binary_array(batch["text"], text_as)
        text = arrays.to_binary_array(
            data[arrays.concat_ranges(offsets[row_idx] + start_in_run, length)],
            arrays.lengths_to_offsets(length),
        )
    return pa.record_batch(
        {
            "key": batch["key"].take(row_idx),
            "start": start,
            "end": start + length,
            "text": text,
        }
    )


def _cut_spans(
    batches: Iterator[pa.RecordBatch], unit: TokenUnit, whole_characters: bool
) -> Iterator[pa.RecordBatch]:
    for batch in slabs(batches):
        n_bytes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        starts, ends, offsets = _merge_spans(batch["spans"], n_bytes)
        if unit == "words":
            starts, ends = _word_spans_to_byte_spans(
                batch["text"], starts, ends, np.diff(offsets)
            )
        texts = batch["text"].to_pylist()
        for row_idx in np.flatnonzero(np.diff(offsets)):
            span_slice = slice(offsets[row_idx], offsets[row_idx + 1])
            parts = [
                texts[row_idx][start:stop]
                for start, stop in zip(
                    [0, *ends[span_slice]], [*starts[span_slice], None]
                )
            ]
            texts[row_idx] = b"".join(
                part.decode(errors="ignore").encode() if whole_characters else part
                for part in parts
            )
        spans = arrays.to_list_array(
            pa.StructArray.from_arrays([starts, ends], ["start", "end"]), offsets
        )
        added_columns = {
            "n_bytes": n_bytes,
            "spans": spans,
            "kept": pa.array(texts, pa.binary()),
        }
        yield pa.record_batch(
            {"doc": batch["doc"], "is_null": batch["is_null"], **added_columns}
        )


def _word_spans_to_byte_spans(
    texts: pa.Array, starts: np.ndarray, ends: np.ndarray, n_spans: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts.filter(n_spans > 0), CASED)
    row_idx = arrays.segment_ids(n_spans[n_spans > 0])
    word_offsets = words.offsets[row_idx]
    byte_offsets = words.origins[row_idx]
    return (
        words.starts[word_offsets + starts] - byte_offsets,
        words.ends[word_offsets + ends - 1] - byte_offsets,
    )


def _merge_spans(
    spans: pa.ListArray, n_bytes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans. Return their starts, their ends and each row's offset into both."""
    row_idx = arrays.segment_ids(pc.list_value_length(spans).fill_null(0).to_numpy())
    flat_spans = spans.flatten()
    shift = arrays.lengths_to_offsets(n_bytes + 1)[row_idx]
    starts, ends = (
        np.sort(flat_spans.field(name).to_numpy() + shift) for name in ("start", "end")
    )
    is_span_start = np.ones(len(row_idx), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    offsets = np.searchsorted(row_idx[is_span_start], np.arange(len(spans) + 1))
    return (
        (starts - shift)[is_span_start],
        (ends - shift)[np.roll(is_span_start, -1)],
        offsets,
    )
