"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005) over the word shingles of documents.

In each tree a document has a label of MinHash digits. The sorted labels form a flattened prefix trie:
a node is a run of labels with a common prefix. Two documents with Jaccard similarity s share a
prefix of d digits with probability s^d, so shortening the matched prefix increases recall.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quarterbook.llm import arrays
from quarterbook.llm.tasks import map_batches, slabs
from quarterbook.llm.words import UNCASED, hash_ngrams, split_words

# Extra candidates are cheap for nodes up to this size, so their prefix is shortened further.
SPARSE_NODE_SIZE = 16
EXTRA_LEVELS = 2


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct ``n``-word shingle hashes, and the per-text offsets into them.

    A text with fewer than ``n`` words, including an empty one, is padded to a single shingle.
    """
    words = split_words(texts, UNCASED)
    pad_counts = np.maximum(n - words.counts, 0)
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], pad_counts), 0)
    shingles, offsets = hash_ngrams(
        padded, arrays.lengths_to_offsets(words.counts + pad_counts), n
    )
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:stop].sort()
    is_first = arrays.is_run_start(shingles)
    is_first[offsets[:-1]] = True
    return shingles[is_first], arrays.lengths_to_offsets(is_first)[offsets]


@dataclass(frozen=True)
class LshForest:
    """Similarity settings and forest parameters for finding pairs at ``threshold`` with ``target_recall``."""

    shingle_words: int = 5
    threshold: float = 0.8
    target_recall: float = 0.9999
    trees: int = 32
    max_depth: int = 8
    seed: int = 0

    def sign(self, texts: DataFrame) -> DataFrame:
        """Replace ``text`` with its shingle set's 128-bit ``digest``, ``size``, ``labels`` and ``probe_depth``.

        The probe is a subset of the shingles that just meets the similarity threshold against the full
        set. Its depth, the longest prefix shared with the full set in any tree, is used to measure recall.
        """
        signature_ddl = "digest binary, size bigint, labels binary, probe_depth bigint"
        return map_batches(
            texts,
            _sign,
            f"{texts.drop('text').schema.toDDL()}, {signature_ddl}",
            forest=self,
        )

    def matched_depth(self, signatures: DataFrame) -> int:
        """Return the longest prefix length at which both expected and measured recall meet the target."""
        depth_counts = dict(signatures.groupBy("probe_depth").count().collect())
        for depth in range(self.max_depth, 0, -1):
            expected_recall = 1 - (1 - self.threshold**depth) ** self.trees
            misses = sum(
                count
                for probe_depth, count in depth_counts.items()
                if probe_depth < depth
            )
            allowed_misses = (1 - self.target_recall) * sum(depth_counts.values())
            # Misses are rare events, so allow three standard deviations of Poisson noise above the mean.
            if (
                expected_recall >= self.target_recall
                and misses <= allowed_misses + 3 * allowed_misses**0.5
            ):
                return depth
        raise ValueError(
            f"{self.trees} trees cannot reach a recall of {self.target_recall} at {self.threshold}"
        )

    def nodes(self, signatures: DataFrame, depth: int) -> DataFrame:
        """Return ``key`` and ``node`` for every tree in which a document may share its node with another.

        The tries are range-partitioned evenly, so a skewed node can span several partitions.
        """
        label_expr = f"substring(labels, tree * {2 * (self.max_depth + 1)} + 1, {2 * (depth + 1)}) AS label"
        tree_ids = expr(f"explode(sequence(0, {self.trees - 1}))")
        entries = signatures.withColumn("tree", tree_ids).selectExpr(
            "tree", label_expr, "key"
        )
        # Range partitioning needs more comparisons per row as the partition count grows. Labels start with the
        # tree id, so leading with it keeps the same order and resolves most comparisons without copying a label.
        tries = (
            entries.repartitionByRange("tree", "label", "key")
            .drop("tree")
            .sortWithinPartitions("label")
        )
        return map_batches(tries, _climb, "key bigint, node bigint", depth=depth)


def _sign(
    batches: Iterator[pa.RecordBatch], forest: LshForest
) -> Iterator[pa.RecordBatch]:
    shape = (forest.trees, forest.max_depth)
    multipliers = (
        np.random.default_rng(forest.seed).integers(
            2**32, size=np.prod(shape), dtype=np.uint32
        )
        | 1
    )
    for batch in slabs(batches):
        shingles, offsets = shingle_sets(batch["text"], forest.shingle_words)
        starts, sizes = offsets[:-1], np.diff(offsets)
        digest = np.column_stack(
            [
                np.add.reduceat(shingles, starts),
                np.add.reduceat(arrays.mix64(shingles), starts),
            ]
        )

        probe_sizes = np.ceil(sizes * forest.threshold).astype(np.int64)
        splits = np.column_stack(
            [starts, starts + np.minimum(probe_sizes, sizes - 1)]
        ).ravel()
        hashes, permuted = shingles.astype(np.uint32) | 1, np.empty(
            len(shingles), np.uint32
        )
        minhashes = np.array(
            [
                np.minimum.reduceat(np.multiply(hashes, m, out=permuted), splits)
                for m in multipliers
            ]
        )
        probe_min = minhashes.T[::2].reshape(-1, *shape)
        rest_min = minhashes.T[1::2].reshape(-1, *shape)
        probe_depth = (
            np.logical_and.accumulate(probe_min <= rest_min, axis=2)
            .sum(axis=2)
            .max(axis=1)
        )

        # Prefix each label with its tree id so that all trees can be sorted as one table.
        labels = np.empty((len(batch), forest.trees, forest.max_depth + 1), ">u2")
        labels[:, :, 0], labels[:, :, 1:] = (
            np.arange(forest.trees),
            np.minimum(probe_min, rest_min) >> 1,
        )
        row_offsets = np.arange(len(batch) + 1)
        signature_cols = {
            "digest": arrays.to_binary_array(digest.ravel(), 2 * row_offsets),
            "size": sizes,
            "labels": arrays.to_binary_array(
                labels.ravel(), labels[0].size * row_offsets
            ),
            "probe_depth": np.where(probe_sizes < sizes, probe_depth, forest.max_depth),
        }
        yield pa.record_batch(
            {name: batch[name] for name in batch.column_names if name != "text"}
            | signature_cols
        )


def _climb(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[pa.RecordBatch]:
    """Assign each entry to its node at ``depth``, or to an ancestor if that ancestor is sparse.

    The first and last nodes of a batch may continue in another batch, so they are kept unchanged.
    """
    for batch in batches:
        digits = (
            arrays.from_binary_array(batch["label"], ">u2")[0]
            .reshape(len(batch), -1)
            .astype(np.uint64)
        )
        prefix_hashes = [arrays.mix64(digits[:, 0] + arrays.GOLDEN_GAMMA)]
        for level in range(1, depth + 1):
            prefix_hashes.append(arrays.mix64(prefix_hashes[-1] + digits[:, level]))
        node_ids = prefix_hashes[depth].copy()
        keep_mask = np.zeros(len(batch), bool)
        for level in range(depth, max(depth - EXTRA_LEVELS, 1) - 1, -1):
            _, node_sizes = arrays.find_runs(prefix_hashes[level])
            node_mask = (node_sizes > 1) & (
                (node_sizes <= SPARSE_NODE_SIZE) | (level == depth)
            )
            node_mask[[0, -1]] = level == depth
            row_mask = np.repeat(node_mask, node_sizes)
            node_ids[row_mask], keep_mask[row_mask] = (
                prefix_hashes[level][row_mask],
                True,
            )
        yield batch.drop_columns("label").append_column(
            "node", pa.array(node_ids.view(np.int64))
        ).filter(keep_mask)
