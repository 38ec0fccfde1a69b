"""Approximate nearest neighbour search with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised with its own codebook, and the pair of centroids is the vector's
cell. A query visits cells in order of the summed distance of the two halves, generated lazily from
a heap, and the entries of those cells are reranked on their original vectors. Similarity is the
inner product, so a half's distance to a centroid is their negated inner product.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from quarterbook import storage
from quarterbook.llm import arrays
from quarterbook.llm.corpus import bounded_sample
from quarterbook.llm.tasks import map_batches
from quarterbook.llm.top_k import (
    QUERY_BLOCK_BYTES,
    TopKBuffer,
    as_matrix,
    exact_top_k,
    search_shards,
)

ENTRIES_PER_CELL = 64
# Each query has a bitmask with one bit per cell, which takes 32 KiB at this size.
MAX_CENTROIDS = 512
K_MEANS_STEPS = 12


@dataclass(frozen=True)
class Codebooks:
    """The centroids for each half of a vector. Centroids i and j map to cell ``i * len(second) + j``."""

    first: np.ndarray
    second: np.ndarray

    @property
    def n_cells(self) -> int:
        return len(self.first) * len(self.second)

    def halves(self, vectors: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
        return np.hsplit(as_matrix(vectors, 2 * self.first.shape[1]), 2)

    def cells_of(self, vectors: pa.Array) -> np.ndarray:
        first, second = self.halves(vectors)
        return _nearest_centroid(first, self.first) * len(
            self.second
        ) + _nearest_centroid(second, self.second)

    def traverse(
        self, first_half: np.ndarray, second_half: np.ndarray
    ) -> Iterator[int]:
        """Yield all cells, nearest to the query first. The heap holds only the search frontier."""
        row_dists = -(self.first @ first_half)
        col_dists = -(self.second @ second_half)
        rows = np.argsort(row_dists, kind="stable").tolist()
        cols = np.argsort(col_dists, kind="stable").tolist()
        row_dists = row_dists[rows].tolist()
        col_dists = col_dists[cols].tolist()
        n_cols = len(cols)
        frontier = [(row_dists[0] + col_dists[0], 0, 0)]
        while frontier:
            _, i, j = heapq.heappop(frontier)
            yield rows[i] * n_cols + cols[j]
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(frontier, (row_dists[i + 1] + col_dists[0], i + 1, 0))
            if j + 1 < n_cols:
                heapq.heappush(frontier, (row_dists[i] + col_dists[j + 1], i, j + 1))


@dataclass(frozen=True)
class MultiIndex:
    """``entries`` holds every vector with its ``cell``, sorted by cell; ``cell_sizes`` holds the count per cell."""

    codebooks: Codebooks
    entries: DataFrame
    cell_sizes: np.ndarray

    def tune(
        self, queries: DataFrame, k: int, target_recall: float, sample_size: int = 256
    ) -> tuple[int, float]:
        """Return the minimum number of non-empty cells to probe for ``target_recall``, and the measured recall.

        Recall is measured against a brute-force search of all entries, for at most ``sample_size`` queries.
        """
        sample = bounded_sample(
            queries.select("vec_id", "vector"), sample_size, "vec_id"
        ).toArrow()
        ground_truth = exact_top_k(
            queries.sparkSession.createDataFrame(sample), self.entries, k
        )
        neighbour_cells = (
            self.entries.join(broadcast(ground_truth), "vec_id")
            .select("query_id", "cell")
            .toArrow()
        )
        if not len(neighbour_cells):
            return 1, 1.0
        query_ids = neighbour_cells["query_id"].to_numpy()
        cells = neighbour_cells["cell"].to_numpy()
        min_probes = []
        for query_id, *halves in zip(
            sample["vec_id"].to_pylist(), *self.codebooks.halves(sample["vector"])
        ):
            order = np.fromiter(self.codebooks.traverse(*halves), np.int64)
            min_probes.append(
                np.cumsum(self.cell_sizes[order] > 0)[
                    np.argsort(order)[cells[query_ids == query_id]]
                ]
            )
        min_probes = np.concatenate(min_probes)
        # Add a margin of two standard errors so that the target also holds for queries outside the sample.
        adjusted_target = target_recall + 2 * math.sqrt(
            target_recall * (1 - target_recall) / len(min_probes)
        )
        probes = int(np.quantile(min_probes, min(adjusted_target, 1), method="higher"))
        return probes, float(np.mean(min_probes <= probes))

    def search(
        self,
        queries: DataFrame,
        k: int,
        probes: int,
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Return each query's top ``k`` from its nearest ``probes`` non-empty cells, or more if they hold too few."""
        routed_queries = map_batches(
            queries.select("vec_id", "vector"),
            _route,
            "vec_id bigint, vector array<double>, cells binary",
            codebooks=self.codebooks,
            cell_sizes=self.cell_sizes.tolist(),
            probes=probes,
            min_entries=k + 1,
        )
        return search_shards(
            routed_queries,
            self.entries,
            k,
            _search_probed_cells,
            block_bytes,
            self.codebooks.n_cells // 8 + 1,
        )


def approximate_top_k(
    queries: DataFrame, vectors: DataFrame, k: int, target_recall: float = 0.95
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id``, ``score`` and ``measured_recall``.

    Scores are exact. Inputs, ties, self-matches, and small or empty tables are handled as in ``exact_top_k``.
    """
    index = build_index(vectors)
    probes, recall = index.tune(queries, k, target_recall)
    return index.search(queries, k, probes).withColumn("measured_recall", lit(recall))


def build_index(
    vectors: DataFrame, sample_rows: int = 20_000, seed: int = 0
) -> MultiIndex:
    """Index every vector, using codebooks fitted on a sample of at most ``sample_rows`` vectors."""
    vectors = vectors.select("vec_id", "vector")
    n_vectors, dim = vectors.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 0)"
    ).first()
    sample = bounded_sample(vectors, sample_rows, "vec_id", n_vectors).toArrow()[
        "vector"
    ]
    n_centroids = min(math.ceil(math.sqrt(n_vectors / ENTRIES_PER_CELL)), MAX_CENTROIDS)
    halves = np.hsplit(as_matrix(sample, max(dim + dim % 2, 2)), 2)
    codebooks = Codebooks(
        *(_k_means(half, n_centroids, np.random.default_rng(seed)) for half in halves)
    )
    with storage.scratch(vectors.sparkSession) as scratch:
        schema = "vec_id bigint, vector array<double>, cell bigint"
        with_cells = scratch.stash(
            map_batches(vectors, _assign, schema, codebooks=codebooks)
        )
        # Include the id in the partition key so that a cell skewed by duplicates is spread over several tasks.
        entries = storage.stash(
            with_cells.repartitionByRange("cell", "vec_id").sortWithinPartitions(
                "cell", "vec_id"
            )
        )
    counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(codebooks.n_cells, np.int64)
    cell_sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
    return MultiIndex(codebooks, entries, cell_sizes)


def _k_means(
    points: np.ndarray, n_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    points = (
        np.unique(points, axis=0) if len(points) else np.zeros((1, points.shape[1]))
    )
    centroids = rng.permutation(points)[: max(n_centroids, 1)]
    for _ in range(K_MEANS_STEPS):
        membership = (
            _nearest_centroid(points, centroids) == np.arange(len(centroids))[:, None]
        )
        counts = membership.sum(axis=1, keepdims=True)
        centroids = np.where(
            counts, membership @ points / np.maximum(counts, 1), centroids
        )
    return centroids


def _nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(
        points @ centroids.T - np.square(centroids).sum(axis=1) / 2, axis=1
    )


def _assign(
    batches: Iterator[pa.RecordBatch], codebooks: Codebooks
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column("cell", pa.array(codebooks.cells_of(batch["vector"])))


def _route(
    batches: Iterator[pa.RecordBatch],
    codebooks: Codebooks,
    cell_sizes: list[int],
    probes: int,
    min_entries: int,
) -> Iterator[pa.RecordBatch]:
    """Add a ``cells`` column holding a bitmask of the cells to probe for each query."""
    for batch in batches:
        masks = []
        for halves in zip(*codebooks.halves(batch["vector"])):
            visited, n_entries = [], 0
            for cell in filter(cell_sizes.__getitem__, codebooks.traverse(*halves)):
                visited.append(cell)
                n_entries += cell_sizes[cell]
                if len(visited) >= probes and n_entries >= min_entries:
                    break
            mask = np.zeros(codebooks.n_cells, bool)
            mask[visited] = True
            masks.append(np.packbits(mask, bitorder="little").tobytes())
        yield batch.append_column("cells", pa.array(masks, pa.binary()))


def _search_probed_cells(
    lists: TopKBuffer, block: pa.Table, batch: pa.RecordBatch
) -> None:
    masks = arrays.from_binary_array(block["cells"].chunk(0), np.uint8)[0].reshape(
        len(block), -1
    )
    ids = batch["vec_id"].to_numpy()
    cells = batch["cell"].to_numpy()
    vectors = as_matrix(batch["vector"], lists.width)
    for start, length in zip(*arrays.find_runs(cells)):
        byte_idx, bit_idx = divmod(int(cells[start]), 8)
        cell_slice = slice(start, start + length)
        lists.offer(
            np.flatnonzero(masks[:, byte_idx] >> bit_idx & 1),
            ids[cell_slice],
            vectors[cell_slice],
        )
