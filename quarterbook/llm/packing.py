"""Mixture-controlled packing of documents into training sequences, using deficit round-robin.

Every source is a queue of tokens. In each cycle a queue is credited its quantum, emits as many whole
tokens as its credit covers, and carries the remainder over as its deficit. The emitted tokens form one
stream, which is split into windows, so every window contains the sources in their target proportions.

After c cycles a queue has accrued c quanta, which determines both its emitted token count and its
deficit. Each task can therefore resume the round-robin at its own documents' offsets, and the result
is identical to that of a single scheduler running sequentially over all windows and partitions.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, floor, lit

from quarterbook import storage
from quarterbook.llm import arrays
from quarterbook.llm.corpus import uniform
from quarterbook.llm.tasks import map_batches, slabs
from quarterbook.llm.tokens import TokenEncoder, shared_encoder
from quarterbook.operators.joins import equi_join
from quarterbook.operators.ordering import number_rows
from quarterbook.operators.sizing import get_shuffle_partitions

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Credit uses fixed-point integer arithmetic so that deficits never accumulate rounding error.
CREDIT_PER_TOKEN = 1 << 16
DOCUMENTS_PER_RANGE = 1_000_000
TEXT_SLAB_BYTES = 2 * 1024 * 1024

_PIECES_SCHEMA = (
    "doc_id bigint, copy_no bigint, source string, doc_tokens bigint, "
    "start bigint, length bigint, sequence_id bigint, offset bigint, ids binary"
)


@dataclass(frozen=True)
class RoundRobinSchedule:
    """Deficit round-robin schedule for queues of ``totals`` tokens that accrue ``quanta`` of credit per cycle."""

    totals: np.ndarray
    quanta: np.ndarray

    def cycle_of(self, queue: np.ndarray, queue_pos: np.ndarray) -> np.ndarray:
        """Return the one-based cycle in which a queue emits the token at ``queue_pos``."""
        return -(-(queue_pos + 1) * CREDIT_PER_TOKEN // self.quanta[queue])

    def sent(self, queue: np.ndarray | int, cycles: np.ndarray) -> np.ndarray:
        """Return the number of tokens emitted after ``cycles`` cycles. The division remainder is the deficit."""
        credit = (
            np.minimum(cycles, self.cycle_of(queue, self.totals[queue] - 1))
            * self.quanta[queue]
        )
        return np.minimum(credit // CREDIT_PER_TOKEN, self.totals[queue])

    def turns(
        self, queue: np.ndarray, start: np.ndarray, length: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split queue spans at turn boundaries, returning span index, queue position, length and stream position."""
        first_cycle = self.cycle_of(queue, start)
        last_cycle = self.cycle_of(queue, start + length - 1)
        n_turns = np.minimum(last_cycle - first_cycle + 1, length)
        span_idx = arrays.segment_ids(n_turns)
        step = arrays.concat_ranges(0, n_turns)
        queue, start, end = queue[span_idx], start[span_idx], (start + length)[span_idx]
        # A queue whose quantum is less than one token skips some cycles.
        cycle = np.maximum(
            first_cycle[span_idx] + step, self.cycle_of(queue, start + step)
        )
        queue_pos = np.maximum(self.sent(queue, cycle - 1), start)
        stream_pos = queue_pos - self.sent(queue, cycle - 1)
        for other_queue in range(len(self.totals)):
            stream_pos += self.sent(other_queue, cycle - (other_queue >= queue))
        return (
            span_idx,
            queue_pos,
            np.minimum(self.sent(queue, cycle), end) - queue_pos,
            stream_pos,
        )


def pack_documents(
    docs: DataFrame,
    window: int = 2048,
    proportions: Mapping[str | None, float] | None = None,
    tokenizer_path: str | None = None,
    end_id: int = 1,
    id_bytes: int = 4,
    windows_per_cycle: int = 1,
    max_queues: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Tokenise every document, append ``end_id``, and assign each token to exactly one piece.

    Returns one row per piece: ``doc_id``, ``copy_no``, ``source``, ``doc_tokens``, its ``start`` and
    ``length`` in the document, its ``sequence_id`` and ``offset`` in that sequence, and its ``ids`` as
    little-endian unsigned integers of ``id_bytes`` bytes. Every sequence except the last has exactly
    ``window`` tokens.

    ``proportions`` must give every source a positive weight. The default is its share of all tokens,
    so that all queues drain together; otherwise the remaining queues fill in for an exhausted one. With
    a higher ``windows_per_cycle``, pieces are longer and the proportions hold over that many windows.
    With more than ``max_queues`` sources, the smallest share the last queue. ``tokenizer_path`` points
    to a ``tokenizers`` file, by default in the TOKENIZER_DIR directory.

    Null or empty text encodes to just ``end_id``, long text spans multiple sequences, and null is
    treated as its own source. Rows with duplicate ids, including null, are all packed and distinguished
    by ``copy_no``. Other columns are ignored, and empty input returns no pieces. Each queue is ordered
    pseudo-randomly by a hash of the id.
    """
    definition = Path(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    storage_dtype = np.min_scalar_type(max(TokenEncoder(definition).n_ids - 1, end_id))
    if storage_dtype.itemsize > id_bytes:
        raise ValueError(f"the ids do not fit {id_bytes} bytes")
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "string(source) AS source", "text"
    )
    schema = "doc_id bigint, source string, doc_tokens bigint, ids binary"
    encoded = map_batches(
        texts,
        _tokenise,
        schema,
        definition=definition,
        end_id=end_id,
        stored_as=storage_dtype,
    )
    encoded = storage.stash(
        encoded.selectExpr(
            "*", "monotonically_increasing_id() AS key", "xxhash64(ids) AS content"
        )
    )

    with storage.scratch(docs.sparkSession) as scratch:
        doc_sizes = number_rows(
            encoded.drop("ids"), "copy_no", ["source", "content", "key"], ["doc_id"]
        )
        queued_docs, schedule, n_docs = _assign_queues(
            scratch.stash(doc_sizes),
            proportions,
            window * windows_per_cycle,
            max_queues,
        )
        queue_offsets = storage.stash(_compute_queue_offsets(queued_docs, n_docs, seed))
    with_offsets = encoded.join(queue_offsets, "key").drop("key", "content")
    dtypes = {"stored_as": storage_dtype, "given_as": np.dtype(f"<u{id_bytes}")}
    return map_batches(
        with_offsets,
        _cut_pieces,
        _PIECES_SCHEMA,
        schedule=schedule,
        window=window,
        **dtypes,
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id``, with ``n_tokens``, ``doc_ids``, ``pieces`` and ``ids``.

    The ids are padded to ``window`` with ``pad_id``, unless the token count is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        expr("sum(length) AS n_tokens"),
        expr(
            "sort_array(collect_list(struct(offset, doc_id, copy_no, start, length))) AS pieces"
        ),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
    )
    id_bytes = "int(octet_length(ids) div n_tokens)"
    pad_expr = f"rpad(ids, {window} * {id_bytes}, substring(X'{pad_id.to_bytes(8, 'little').hex()}', 1, {id_bytes}))"
    ids_expr = f"if(bit_count(n_tokens) = 1, ids, {pad_expr}) AS ids"
    return sequences.selectExpr(
        "sequence_id", "n_tokens", "pieces.doc_id AS doc_ids", "pieces", ids_expr
    )


def _tokenise(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int, stored_as: np.dtype
) -> Iterator[pa.RecordBatch]:
    for batch in slabs(batches, TEXT_SLAB_BYTES):
        ids, offsets = shared_encoder(definition).encode(batch["text"])
        ids = np.insert(ids.astype(stored_as), offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        with_counts = batch.drop_columns("text").append_column(
            "doc_tokens", pa.array(np.diff(offsets))
        )
        yield with_counts.append_column("ids", arrays.to_binary_array(ids, offsets))


def _assign_queues(
    doc_sizes: DataFrame,
    proportions: Mapping[str | None, float] | None,
    tokens_per_cycle: int,
    max_queues: int,
) -> tuple[DataFrame, RoundRobinSchedule, int]:
    """Return the documents with a ``queue`` column, the schedule for those queues, and the document count."""
    n_docs, n_tokens = doc_sizes.selectExpr(
        "count(*)", "coalesce(sum(doc_tokens), 0)"
    ).first()
    sources = doc_sizes.groupBy("source").agg(expr("sum(doc_tokens) AS total"))
    top_sources = sources.orderBy(desc("total"), "source").limit(max_queues).collect()
    names = [row.source for row in top_sources]
    totals = np.array([row.total for row in top_sources], np.int64)
    overflow_tokens = n_tokens - totals.sum()
    totals[-1:] += overflow_tokens
    weights = (
        totals
        if proportions is None
        else np.array([proportions.get(name, 0) for name in names], float)
    )
    if proportions is not None and (overflow_tokens or (weights <= 0).any()):
        raise ValueError(
            f"proportions need a positive weight for every source, of at most {max_queues}"
        )
    quanta = np.maximum(
        np.rint(weights / (weights.sum() or 1) * tokens_per_cycle * CREDIT_PER_TOKEN), 1
    ).astype(np.int64)
    queue_lookup = pa.table(
        {"source": pa.array(names, pa.string()), "queue": np.arange(len(names))}
    )
    queued_docs = equi_join(
        doc_sizes,
        broadcast(doc_sizes.sparkSession.createDataFrame(queue_lookup)),
        ["source"],
        "left",
        True,
    )
    return (
        queued_docs.fillna({"queue": len(names) - 1}),
        RoundRobinSchedule(totals, quanta),
        n_docs,
    )


def _compute_queue_offsets(queued_docs: DataFrame, n_docs: int, seed: int) -> DataFrame:
    """Compute each document's token offset in its queue, with a bucketed prefix sum so no task gets a whole queue."""
    n_buckets = max(
        4 * get_shuffle_partitions(queued_docs.sparkSession),
        math.ceil(n_docs / DOCUMENTS_PER_RANGE),
    )
    sort_key = uniform(lit(seed), "doc_id", "copy_no")
    bucketed = queued_docs.withColumns(
        {"draw": sort_key, "stretch": floor(sort_key * n_buckets)}
    )
    bucket_offset = F.sum("total").over(
        Window.partitionBy("queue").orderBy("stretch")
    ) - col("total")
    buckets = (
        bucketed.groupBy("queue", "stretch")
        .agg(expr("sum(doc_tokens) AS total"))
        .withColumn("ahead", bucket_offset)
    )
    running_total = F.sum("doc_tokens").over(
        Window.partitionBy("queue", "stretch").orderBy("draw", "doc_id", "copy_no")
    )
    queue_pos = col("ahead") + running_total - col("doc_tokens")
    return bucketed.join(buckets, ["queue", "stretch"]).select(
        "key", "copy_no", "queue", queue_pos.alias("position")
    )


def _cut_pieces(
    batches: Iterator[pa.RecordBatch],
    schedule: RoundRobinSchedule,
    window: int,
    stored_as: np.dtype,
    given_as: np.dtype,
) -> Iterator[pa.RecordBatch]:
    for batch in slabs(batches, TEXT_SLAB_BYTES, "ids"):
        queue, doc_start, n_tokens = (
            batch[name].to_numpy() for name in ("queue", "position", "doc_tokens")
        )
        doc_idx, queue_pos, length, stream_pos = schedule.turns(
            queue, doc_start, n_tokens
        )
        # Merge a document's turns that are contiguous in the stream, then split them at window boundaries.
        run_starts, _ = arrays.find_runs(doc_idx, stream_pos - queue_pos)
        doc_idx, queue_pos, stream_pos = (
            doc_idx[run_starts],
            queue_pos[run_starts],
            stream_pos[run_starts],
        )
        length = np.add.reduceat(length, run_starts)
        n_windows = (stream_pos + length - 1) // window - stream_pos // window + 1
        run_idx, sequence_id = arrays.segment_ids(n_windows), arrays.concat_ranges(
            stream_pos // window, n_windows
        )
        piece_starts = np.maximum(stream_pos[run_idx], sequence_id * window)
        piece_lengths = (
            np.minimum((stream_pos + length)[run_idx], (sequence_id + 1) * window)
            - piece_starts
        )
        ids = arrays.from_binary_array(batch["ids"], stored_as)[0].astype(given_as)
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(doc_idx[run_idx])
                    for name in ("doc_id", "copy_no", "source", "doc_tokens")
                },
                "start": (queue_pos - doc_start[doc_idx] - stream_pos)[run_idx]
                + piece_starts,
                "length": piece_lengths,
                "sequence_id": sequence_id,
                "offset": piece_starts % window,
                "ids": arrays.to_binary_array(
                    ids, arrays.lengths_to_offsets(piece_lengths)
                ),
            }
        )
