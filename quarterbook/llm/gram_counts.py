"""Compute corpus-wide n-gram counts at every token position without exploding to one row per token.

Documents are stored in blocks of about a million tokens. Each block emits one partial count per
distinct n-gram to the reducer (``owner``) for that hash range. The reducer sums the counts and returns
the totals in input order, so its output needs no n-gram keys. However frequent an n-gram is, it is
shuffled at most once per block, and no n-gram is pruned.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, monotonically_increasing_id

from quarterbook.llm import arrays
from quarterbook.llm.tasks import map_batches, slabs
from quarterbook.llm.words import UNCASED, split_words

BLOCK_TOKENS = 1_000_000
GRAMS_PER_PARTITION = 1_500_000

# Document roles. Documents are scored regardless of role, and each block holds a single role.
UNCOUNTED, COUNTED, TUNING = range(3)

# Sentinel hashes for the start-of-document and end-of-document tokens.
_START, _END = 1, 2
_COUNT_OVERFLOW = 255


@dataclass(frozen=True)
class TokenBlock:
    """A block of documents as hashed ``tokens``: each document's lower-cased words followed by an end token."""

    doc_ids: pa.Array
    role: int
    lengths: np.ndarray
    tokens: np.ndarray

    @classmethod
    def read(cls, batch: pa.Table | pa.RecordBatch, row_index: int = 0) -> TokenBlock:
        lengths = batch["lengths"][row_index].values.to_numpy()
        byte_planes = pa.decompress(
            batch["codes"][row_index].as_buffer(), 4 * int(lengths.sum()), "zstd"
        )
        codes = (
            np.ascontiguousarray(np.frombuffer(byte_planes, np.uint8).reshape(4, -1).T)
            .view("<u4")
            .ravel()
        )
        tokens = np.frombuffer(batch["vocabulary"][row_index].as_py(), np.uint64)[codes]
        return cls(
            batch["doc_ids"][row_index].values,
            batch["role"][row_index].as_py(),
            lengths,
            tokens,
        )

    def stored(self) -> pa.RecordBatch:
        """Serialise the block. Tokens are dictionary-encoded and split into byte planes for better compression."""
        codes, vocabulary = pd.factorize(self.tokens)
        byte_planes = codes.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
        list_offsets = np.array([0, len(self.lengths)])
        return pa.record_batch(
            {
                "role": [self.role],
                "n_docs": [len(self.lengths)],
                "n_tokens": [len(codes)],
                "n_words": [len(vocabulary)],
                "doc_ids": arrays.to_list_array(self.doc_ids, list_offsets),
                "lengths": arrays.to_list_array(self.lengths, list_offsets),
                "vocabulary": [vocabulary.tobytes()],
                "codes": [pa.compress(byte_planes, "zstd", asbytes=True)],
            }
        )

    @property
    def starts(self) -> np.ndarray:
        return arrays.lengths_to_offsets(self.lengths)[:-1]

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` for the first token of each document."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted

    def grams(self, order: int) -> np.ndarray:
        """Hash the n-gram of length ``order`` ending at each token, left-padding documents with start tokens."""
        ngrams = self.tokens
        for _ in range(order - 1):
            ngrams = arrays.mix64(self.previous(ngrams, _START)) + self.tokens
        return ngrams


def build_token_blocks(docs: DataFrame, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Encode (``doc_id``, ``role``, ``text``) rows as token blocks. Persist the result to keep block IDs stable."""
    schema = (
        "role bigint, n_docs bigint, n_tokens bigint, n_words bigint, "
        "doc_ids array<bigint>, lengths array<bigint>, vocabulary binary, codes binary"
    )
    blocks = map_batches(docs, _encode, schema, block_tokens=block_tokens)
    return blocks.withColumn("block", monotonically_increasing_id())


def count_corpus_ngrams(blocks: DataFrame, order: int, max_ngrams: int) -> DataFrame:
    """Return corpus-wide counts for each block's n-grams of the given order.

    ``max_ngrams`` is an upper bound on the number of n-grams the blocks emit.
    ``n_distinct`` sums to the number of distinct n-grams in the counted documents.
    """
    n_owners = max(
        math.ceil(max_ngrams / GRAMS_PER_PARTITION),
        blocks.sparkSession.sparkContext.defaultParallelism,
    )
    schema = "block bigint, owner int, grams binary, counts binary, large binary"
    partial_counts = map_batches(blocks, _ask, schema, order=order, n_owners=n_owners)
    schema = "block bigint, owner int, counts binary, large binary, n_distinct bigint"
    return map_batches(
        partial_counts.repartitionById(n_owners, "owner"), _answer, schema
    ).withColumn("order", lit(order))


def map_blocks_with_counts(
    blocks: DataFrame,
    ngram_counts: DataFrame,
    func: Callable[[TokenBlock, list[np.ndarray]], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block and its per-token corpus counts, one array per order in ``ngram_counts``."""

    def apply_with_counts(encoded_block: pa.Table, block_counts: pa.Table) -> pa.Table:
        block, counts = TokenBlock.read(encoded_block), []
        for order in range(1, pc.max(block_counts["order"]).as_py() + 1):
            counts_by_hash = _unpack_counts(
                block_counts.filter(pc.equal(block_counts["order"], order)).sort_by(
                    "owner"
                )
            )
            _, inverse_indices = np.unique(block.grams(order), return_inverse=True)
            counts.append(counts_by_hash[inverse_indices])
        return func(block, counts)

    # A block ID holds its row index in the low 33 bits and its source partition ID above them. Hash partitioning
    # so few, large rows would cause skew, so assign them to partitions round-robin instead.
    n_blocks, n_source_partitions = blocks.selectExpr(
        "greatest(count(*), 1)", "nvl(max(shiftright(block, 33)), 0) + 1"
    ).first()
    partition_id = expr(
        f"int((shiftright(block, 33) + block % {2**33} * {n_source_partitions}) % {n_blocks})"
    )
    repartitioned = (
        df.withColumn("task", partition_id).repartitionById(n_blocks, "task")
        for df in (blocks, ngram_counts)
    )
    left, right = (df.groupBy("task", "block") for df in repartitioned)
    return left.cogroup(right).applyInArrow(apply_with_counts, schema)


def _encode(
    batches: Iterator[pa.RecordBatch], block_tokens: int
) -> Iterator[pa.RecordBatch]:
    def flush_block(role: int) -> pa.RecordBatch:
        doc_ids, lengths, tokens = zip(*buffers.pop(role))
        return TokenBlock(
            pa.concat_arrays(doc_ids),
            role,
            np.concatenate(lengths),
            np.concatenate(tokens),
        ).stored()

    buffers: dict[int, list[tuple]] = {}
    for batch in slabs(batches):
        words = split_words(batch["text"], UNCASED)
        roles = batch["role"].to_numpy()
        tokens, lengths = (
            np.insert(words.hashes(), words.offsets[1:], _END),
            words.counts + 1,
        )
        for role in np.unique(roles).tolist():
            role_mask, chunks = roles == role, buffers.setdefault(role, [])
            chunks.append(
                (
                    batch["doc_id"].filter(role_mask),
                    lengths[role_mask],
                    tokens[np.repeat(role_mask, lengths)],
                )
            )
            if sum(len(chunk_tokens) for _, _, chunk_tokens in chunks) >= block_tokens:
                yield flush_block(role)
    yield from map(flush_block, list(buffers))


def _ask(
    batches: Iterator[pa.RecordBatch], order: int, n_owners: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, block_id in enumerate(batch["block"].to_pylist()):
            block = TokenBlock.read(batch, row_index)
            ngrams = np.sort(block.grams(order))
            starts, counts = arrays.find_runs(ngrams)
            ngrams = ngrams[starts]
            counts = counts * (block.role != UNCOUNTED)
            partition_ids = (
                (ngrams >> np.uint64(32)) * np.uint64(n_owners) >> np.uint64(32)
            ).astype(np.int32)
            partition_starts, partition_sizes = arrays.find_runs(partition_ids)
            yield pa.record_batch(
                {
                    "block": np.full(len(partition_starts), block_id),
                    "owner": partition_ids[partition_starts],
                    "grams": arrays.to_binary_array(
                        ngrams, arrays.lengths_to_offsets(partition_sizes)
                    ),
                    **_pack_counts(counts, arrays.lengths_to_offsets(partition_sizes)),
                }
            )


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum one reducer's partial counts in memory. The number of reducers is chosen to bound memory per task."""
    if not (input_batches := list(batches)):
        return
    partial_counts = pa.Table.from_batches(input_batches)
    ngrams, offsets = arrays.from_binary_array(partial_counts["grams"], np.uint64)
    codes, _ = pd.factorize(ngrams)
    totals = np.bincount(codes, _unpack_counts(partial_counts)).astype(np.int64)
    n_distinct = np.zeros(len(partial_counts), np.int64)
    n_distinct[0] = np.count_nonzero(totals)
    key_columns = {
        name: partial_counts[name].combine_chunks() for name in ("block", "owner")
    }
    yield pa.record_batch(
        {
            **key_columns,
            **_pack_counts(totals[codes], offsets),
            "n_distinct": n_distinct,
        }
    )


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Pack counts into one byte each, storing the few that overflow in the separate ``large`` column."""
    overflow_indices = np.flatnonzero(counts >= _COUNT_OVERFLOW)
    return {
        "counts": arrays.to_binary_array(
            np.minimum(counts, _COUNT_OVERFLOW).astype(np.uint8), offsets
        ),
        "large": arrays.to_binary_array(
            counts[overflow_indices], np.searchsorted(overflow_indices, offsets)
        ),
    }


def _unpack_counts(packed: pa.Table) -> np.ndarray:
    counts = arrays.from_binary_array(packed["counts"], np.uint8)[0].astype(np.int64)
    counts[counts == _COUNT_OVERFLOW] = arrays.from_binary_array(
        packed["large"], np.int64
    )[0]
    return counts
