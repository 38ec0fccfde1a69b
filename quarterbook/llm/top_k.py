"""Exact top-k search by inner product.

Queries are broadcast in size-bounded blocks to avoid shuffling the vectors. Each task multiplies a
block by its shard in tiles, keeping only the candidates that can still reach a query's top k.
Per-shard results are merged by tree aggregation, which limits the lists merged per query at each step.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, posexplode, spark_partition_id

from quarterbook import storage
from quarterbook.llm import arrays
from quarterbook.llm.corpus import is_unique_key
from quarterbook.llm.tasks import map_batches
from quarterbook.operators.ordering import number_rows
from quarterbook.operators.rows import union_all

QUERY_BLOCK_BYTES = 64 * 1024 * 1024
TILE_SCORES = 512 * 1024
TILE_VECTORS = 2048
MERGE_FAN_IN = 64

_MAX_SCORE = 2**63 - 1
# Task memory per top-k entry of each query: query index, id and score, plus headroom for pending candidates.
_BYTES_PER_PLACE = 3 * 24


def select_valid_vectors(embeddings: DataFrame, column: str = "embedding") -> DataFrame:
    """Select ``vec_id`` and a double-precision ``vector`` from the rows that are valid for search.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. The rest are
    deduplicated by id, keeping the lexicographically smallest vector.
    """
    vectors_df = embeddings.select(
        expr("bigint(vec_id) AS vec_id"),
        col(column).cast("array<double>").alias("vector"),
    )
    valid_df = vectors_df.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf'))"
    )
    return (
        valid_df
        if is_unique_key(embeddings, "vec_id")
        else valid_df.groupBy("vec_id").agg(expr("min(vector) AS vector"))
    )


def exact_top_k(
    queries: DataFrame, vectors: DataFrame, k: int, block_bytes: int = QUERY_BLOCK_BYTES
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs must match the output of ``select_valid_vectors``, which handles nulls and duplicates;
    other columns are ignored. A query never matches its own id, and ties are broken by ascending id.
    Doubles are summed from left to right. Bigint arrays produce exact integer scores, clamped to the
    64-bit range. Shorter vectors are zero-padded. If there are fewer than ``k`` candidates, all are
    returned, so an empty input produces no rows.
    """
    queries = queries.select("vec_id", "vector")
    vectors = vectors.select("vec_id", "vector")
    return search_shards(queries, vectors, k, _search_all_vectors, block_bytes)


def search_shards(
    queries: DataFrame,
    shards: DataFrame,
    k: int,
    offer: Callable[[TopKBuffer, pa.Table, pa.RecordBatch], None],
    block_bytes: int,
    extra_query_bytes: int = 0,
) -> DataFrame:
    """Rank the candidates that ``offer`` adds from each shard batch, one query block at a time."""
    spark = queries.sparkSession
    element_type = shards.schema["vector"].dataType.elementType.simpleString()
    schema = f"query_id bigint, top array<struct<cost: {element_type}, vec_id: bigint>>"
    results = []
    with storage.scratch(spark) as scratch:
        n_shards = shards.rdd.getNumPartitions()
        for block in _split_query_blocks(
            scratch.stash(queries),
            block_bytes,
            extra_query_bytes + k * _BYTES_PER_PLACE,
        ):
            broadcast_block = spark.sparkContext.broadcast(
                block.toArrow().combine_chunks()
            )
            shard_top_k_df = map_batches(
                shards, _shard_lists, schema, block=broadcast_block, k=k, offer=offer
            )
            results.append(
                storage.stash(
                    _explode_ranked_hits(_merge_top_k(shard_top_k_df, n_shards, k))
                )
            )
            broadcast_block.destroy()
    return union_all(results)


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to ``width`` (default: the longest vector's length)."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    max_length = int(lengths.max(initial=0))
    matrix = np.zeros((len(lengths), max(max_length, width or 1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


class TopKBuffer:
    """Tracks the running top ``k`` candidates for each query in a block.

    Rounding error in a matrix product varies by position, so the product is used only to shortlist
    candidates, with a margin for that error. The shortlist is rescored exactly so equal vectors tie.
    """

    def __init__(self, block: pa.Table, k: int):
        self.ids = block["vec_id"].to_numpy()
        self.queries = as_matrix(block["vector"])
        self.k = k
        self.width = self.queries.shape[1]
        self._floats = self.queries.astype(np.float64, copy=False)
        self._error = (
            np.linalg.norm(self._floats, axis=1)
            * 4
            * (self.width + 2)
            * np.finfo(np.float64).eps
        )
        self._floor = np.full(len(self.ids), -np.inf)
        self._found = [
            (
                np.zeros(0, np.int64),
                np.zeros(0, np.int64),
                np.zeros(0, self.queries.dtype),
            )
        ]
        self._n_pending = 0

    def offer(
        self, query_rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Score ``vectors`` against the queries at the row indices in ``query_rows``."""
        for start in range(0, len(ids), TILE_VECTORS):
            tile = slice(start, start + TILE_VECTORS)
            queries_per_tile = TILE_SCORES // max(len(ids[tile]), self.width)
            for query_start in range(0, len(query_rows), queries_per_tile):
                self._offer_tile(
                    query_rows[query_start : query_start + queries_per_tile],
                    ids[tile],
                    vectors[tile],
                )

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Prune to the top k and return query rows, vector ids and scores, sorted by query, then descending score."""
        rows, ids, scores = map(np.concatenate, zip(*self._found))
        order = np.lexsort((ids, -scores, rows))
        ranks = arrays.concat_ranges(0, arrays.find_runs(rows[order])[1])
        top_idx = order[ranks < self.k]
        kth_idx = order[ranks == self.k - 1]
        self._floor[rows[kth_idx]] = scores[kth_idx]
        self._found, self._n_pending = [
            (rows[top_idx], ids[top_idx], scores[top_idx])
        ], 0
        return self._found[0]

    def _offer_tile(
        self, query_rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        float_vectors = vectors.astype(np.float64, copy=False)
        approx_scores = self._floats[query_rows] @ float_vectors.T
        if vectors.dtype.kind == "i":
            np.clip(approx_scores, -_MAX_SCORE, _MAX_SCORE, out=approx_scores)
        is_self_match = self.ids[query_rows, None] == ids
        approx_scores[is_self_match] = -np.inf
        thresholds = self._floor[query_rows]
        if len(ids) > self.k:
            thresholds = np.maximum(
                thresholds, np.partition(approx_scores, -self.k, axis=1)[:, -self.k]
            )
        thresholds -= (
            self._error[query_rows] * np.linalg.norm(float_vectors, axis=1).max()
        )
        rows, columns = np.nonzero(
            (approx_scores >= thresholds[:, None]) & ~is_self_match
        )
        chunk_size = TILE_SCORES // self.width
        for start in range(0, len(rows), chunk_size):
            query_idx = query_rows[rows[start : start + chunk_size]]
            vector_idx = columns[start : start + chunk_size]
            self._found.append(
                (
                    query_idx,
                    ids[vector_idx],
                    _inner_products(self.queries[query_idx], vectors[vector_idx]),
                )
            )
        self._n_pending += len(rows)
        if self._n_pending > self.k * len(self.ids):
            self.best()


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    if left.dtype.kind == "f":
        return np.cumsum(left * right, axis=1)[:, -1].copy()
    if np.abs(left.astype(np.float64) * right).sum(axis=1).max() < 2**62:
        return (left * right).sum(axis=1)
    return np.clip(
        (left.astype(object) * right.astype(object)).sum(axis=1),
        -_MAX_SCORE,
        _MAX_SCORE,
    ).astype(np.int64)


def _split_query_blocks(
    queries: DataFrame, block_bytes: int, overhead_bytes: int
) -> list[DataFrame]:
    n_queries, width = queries.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 0)"
    ).first()
    block_size = max(block_bytes // (8 * width + overhead_bytes), 1)
    if n_queries <= block_size:
        return [queries]
    numbered_df = number_rows(queries, "number", ["vec_id"])
    return [
        numbered_df.filter(col("number").between(offset + 1, offset + block_size))
        for offset in range(0, n_queries, block_size)
    ]


def _search_all_vectors(
    lists: TopKBuffer, block: pa.Table, batch: pa.RecordBatch
) -> None:
    lists.offer(
        np.arange(len(block)),
        batch["vec_id"].to_numpy(),
        as_matrix(batch["vector"], lists.width),
    )


def _shard_lists(
    batches: Iterator[pa.RecordBatch], block: Broadcast, k: int, offer: Callable
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query with the shard's top k as (cost, id) pairs, where cost is the negated score."""
    buffer = TopKBuffer(block.value, k)
    for batch in batches:
        if len(buffer.ids):
            offer(buffer, block.value, batch)
    rows, ids, scores = buffer.best()
    starts, lengths = arrays.find_runs(rows)
    top_hits = arrays.to_list_array(
        pa.StructArray.from_arrays([-scores, ids], ["cost", "vec_id"]),
        arrays.lengths_to_offsets(lengths),
    )
    yield pa.record_batch({"query_id": buffer.ids[rows[starts]], "top": top_hits})


def _merge_top_k(lists: DataFrame, n_shards: int, k: int) -> DataFrame:
    merged_df = lists.withColumn("branch", spark_partition_id())
    while True:
        n_shards = math.ceil(n_shards / MERGE_FAN_IN)
        merged_df = merged_df.groupBy(
            "query_id", expr(f"branch % {max(n_shards, 1)} AS branch")
        ).agg(expr(f"slice(sort_array(flatten(collect_list(top))), 1, {k}) AS top"))
        if n_shards <= 1:
            return merged_df


def _explode_ranked_hits(lists: DataFrame) -> DataFrame:
    hits_df = lists.select("query_id", posexplode("top").alias("place", "hit"))
    return hits_df.selectExpr(
        "query_id", "place + 1 AS rank", "hit.vec_id", "-hit.cost AS score"
    )
