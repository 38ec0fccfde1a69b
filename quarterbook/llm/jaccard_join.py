"""Similarity self-join of documents on the Jaccard similarity of their word shingles.

Documents with the same shingle set are exact duplicates, represented by the one with the smallest
key. An LSH forest generates candidates among the representatives, which are then verified against
their exact shingle sets.

Candidate pairs are never materialised. Documents that collide in the forest are grouped into
blocks of bounded size, and each pair of blocks sharing a node forms a tile, which one task verifies
with a matrix product. This spreads a large group of near-duplicates over many tiles. Links within
the group's dense core follow from the triangle inequality, so they need no tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr

from quarterbook import storage
from quarterbook.llm import arrays
from quarterbook.llm.corpus import with_unique_key
from quarterbook.llm.dense_cores import find_cores
from quarterbook.llm.lsh_forest import LshForest, shingle_sets
from quarterbook.llm.tasks import map_batches, slabs, rebatch_by_group
from quarterbook.operators.bloom import split_by_bloom_filter
from quarterbook.operators.graph import connected_components
from quarterbook.operators.joins import lookup_join, salted_join
from quarterbook.operators.sizing import get_shuffle_partitions

# Soft limits on the number of shingles and documents per block.
BLOCK_SHINGLES = 512 * 1024
BLOCK_DOCUMENTS = 1024
# Blocks may be split down to this size to give otherwise idle partitions a tile.
SMALL_BLOCK_DOCUMENTS = 48
# Minimum group size for dense core detection. Below this, it costs more than it saves.
CROWD_DOCUMENTS = 128
MATRIX_CELLS = 2 * 1024 * 1024


def cluster_near_duplicates(
    docs: DataFrame, forest: LshForest = LshForest()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``class_id``, ``n_links`` and ``is_first`` per document.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least the
    threshold. Words are split on ASCII whitespace, and A-Z match case-insensitively. ``n_links`` counts
    the other documents linked to this one, including exact duplicates. Each connected component is a
    cluster: ``class_id`` is its smallest ``doc_id``, and ``is_first`` flags that row. Links have no false
    positives, and a pair exactly at the threshold is found with at least the forest's target recall.

    A text shorter than a shingle is linked only to texts with the same words, so null, empty and
    blank texts form one cluster. Long texts are not truncated. Each input row produces one output row,
    and repeated rows count as exact duplicates. If ids are duplicated or null, ``class_id`` is the first
    row's position in id order instead. Other columns are ignored, and empty input gives an empty result.
    """
    return _assign_clusters(
        with_unique_key(docs.select("doc_id", "text")), forest
    ).drop("key")


def drop_near_duplicates(docs: DataFrame, forest: LshForest = LshForest()) -> DataFrame:
    """Keep the first row of each cluster (see ``cluster_near_duplicates``), with all columns unchanged."""
    rows = with_unique_key(docs)
    duplicate_keys = _assign_clusters(rows, forest).filter("NOT is_first").select("key")
    possible_duplicates, non_duplicates = split_by_bloom_filter(rows, duplicate_keys)
    return non_duplicates.unionByName(
        possible_duplicates.join(duplicate_keys, "key", "left_anti")
    ).select("doc.*")


def find_similar_pairs(docs: DataFrame, forest: LshForest = LshForest()) -> DataFrame:
    """Return linked pairs of representatives (``left_id`` < ``right_id``) with their exact ``similarity``.

    Ids follow the same rules as ``class_id`` in ``cluster_near_duplicates``. The output is quadratic in
    the size of a near-duplicate group, so prefer clustering when groups may be large.
    """
    rows = with_unique_key(docs.select("doc_id", "text"))
    with storage.scratch(docs.sparkSession) as work:
        distinct = work.stash(
            _select_representatives(forest.sign(rows.select("key", "doc.text")))
        )
        tiles = _tiles(
            rows,
            _find_candidates(distinct, forest, work).selectExpr(
                "*", "bigint(NULL) AS core"
            ),
            work,
        )
        schema = "left_id bigint, right_id bigint, similarity double"
        return storage.stash(map_batches(tiles, _pairs, schema, forest=forest))


def _assign_clusters(rows: DataFrame, forest: LshForest) -> DataFrame:
    with storage.scratch(rows.sparkSession) as work:
        signatures = work.stash(
            forest.sign(rows.select("key", "doc.doc_id", "doc.text"))
        )
        distinct = work.stash(_select_representatives(signatures))
        candidates = _with_cores(
            rows, _find_candidates(distinct, forest, work), forest, work
        )
        schema = "key bigint, n_links bigint, root bigint"
        verified = map_batches(
            _tiles(rows, candidates, work), _links, schema, forest=forest
        )
        links = work.stash(
            verified.unionByName(
                _build_core_links(candidates.filter("core IS NOT NULL"))
            )
        )
        components = connected_components(
            links.filter("key > root").selectExpr("key AS high", "root AS low")
        )
        clusters = (
            distinct.join(
                links.groupBy("key").agg(expr("sum(n_links) AS n_links")), "key", "left"
            )
            .join(components.withColumnRenamed("node", "key"), "key", "left")
            .selectExpr(
                "digest",
                "coalesce(root, key) AS class_id",
                "copies - 1 + coalesce(n_links, 0) AS n_links",
            )
        )
        members = salted_join(
            signatures.select("key", "doc_id", "digest"), clusters, ["digest"]
        )
        return storage.stash(
            members.selectExpr(
                "key", "doc_id", "class_id", "n_links", "key = class_id AS is_first"
            )
        )


def _select_representatives(signatures: DataFrame) -> DataFrame:
    duplicate_groups = signatures.groupBy("digest", "size", "labels", "probe_depth")
    return duplicate_groups.agg(expr("min(key) AS key"), expr("count(*) AS copies"))


def _find_candidates(
    distinct: DataFrame, forest: LshForest, work: storage.ScratchSpace
) -> DataFrame:
    """Return the representatives that collide in the forest, with their shared ``nodes`` and ``home`` group.

    Near-duplicates collide in many trees. Identifying a node by a hash of its members deduplicates
    these collisions.

    Each document points to the smallest key in any of its nodes, and ``home`` is two hops along these
    pointers. The second hop picks up documents that never collide with the first document of their group.
    With a separate home they would form an extra block, and the group's texts would be replicated to its tile.
    """
    entries = work.stash(forest.nodes(distinct, forest.matched_depth(distinct)))
    nodes = entries.groupBy("node").agg(
        expr("min(key) AS first"),
        expr("count(*) AS n"),
        expr("bit_xor(xxhash64(key)) AS members"),
    )
    collisions = work.stash(
        salted_join(entries, nodes.filter("n > 1"), ["node"])
        .groupBy("key")
        .agg(expr("min(first) AS first"), expr("collect_set(members) AS nodes"))
        .join(distinct.select("key", "size", "copies"), "key")
    )
    home_lookup = collisions.selectExpr("first AS home", "key AS first")
    return work.stash(salted_join(collisions, home_lookup, ["first"]).drop("first"))


def _with_cores(
    rows: DataFrame,
    candidates: DataFrame,
    forest: LshForest,
    work: storage.ScratchSpace,
) -> DataFrame:
    """Add a ``core`` column with each candidate's dense core, or null if it has none."""
    large_groups = work.stash(
        candidates.groupBy("home").count().filter(col("count") >= CROWD_DOCUMENTS)
    )
    if large_groups.isEmpty():
        return candidates.selectExpr("*", "bigint(NULL) AS core")
    members = _with_text(
        rows,
        lookup_join(
            candidates.select("key", "home"), large_groups, ["home"], "left_semi"
        ),
        work,
    )
    return work.stash(
        candidates.join(
            work.stash(find_cores(work.stash(members), forest, work)), "key", "left"
        )
    )


def _build_core_links(members: DataFrame) -> DataFrame:
    cores = members.groupBy("core").agg(
        expr("sum(copies) AS n_docs"), expr("min(key) AS root")
    )
    return lookup_join(members, cores, ["core"]).selectExpr(
        "key", "n_docs - copies AS n_links", "root"
    )


def _tiles(
    rows: DataFrame, candidates: DataFrame, work: storage.ScratchSpace
) -> DataFrame:
    """Replicate each candidate's text to every ``tile`` where it has a pair to verify, sorted by tile.

    ``side`` is -1 or 1 for the two blocks of a tile, or 0 when a block is compared with itself.
    """
    entries = _with_blocks(candidates, work).select(
        "key", "copies", "block", "core", explode("nodes").alias("node")
    )
    partner_blocks = (
        entries.groupBy("node")
        .agg(expr("collect_set(struct(block, core)) AS present"))
        .selectExpr("*", "explode(array_distinct(present.core)) AS core")
        .selectExpr(
            "node",
            "core",
            "filter(present, other -> nvl(other.core != core, true)).block AS partners",
        )
    )
    assignments = (
        salted_join(
            entries,
            partner_blocks.filter("size(partners) > 0"),
            ["node", "core"],
            null_safe=True,
        )
        .groupBy("key", "copies", "block")
        .agg(expr("array_distinct(flatten(collect_list(partners))) AS partners"))
    )
    tile_expr = "xxhash64(least(block, partner), greatest(block, partner)) AS tile"
    return (
        _with_text(rows, assignments, work)
        .withColumn("partner", explode("partners"))
        .selectExpr(
            tile_expr,
            "int(block > partner) - int(block < partner) AS side",
            "key",
            "copies",
            "text",
        )
        .repartition("tile")
        .sortWithinPartitions("tile", "side")
    )


def _with_blocks(candidates: DataFrame, work: storage.ScratchSpace) -> DataFrame:
    """Add a ``block`` column. Each ``home`` group gets a core block and a non-core block, split if too large.

    Each extra block replicates every text in the group to one more tile, so a group's share of the
    partitions is limited to its share of the candidates.
    """
    min_blocks = f"ceil(sum(greatest(size, {BLOCK_SHINGLES // BLOCK_DOCUMENTS})) / {BLOCK_SHINGLES})"
    group_share = f"count(*) / {max(candidates.count(), 1)}"
    blocks_for_share = f"floor(sqrt({group_share} * {4 * get_shuffle_partitions(candidates.sparkSession)}))"
    parallel_blocks = (
        f"least(ceil(count(*) / {SMALL_BLOCK_DOCUMENTS}), {blocks_for_share})"
    )
    groups = candidates.groupBy("home", "core").agg(
        expr(f"greatest({min_blocks}, {parallel_blocks}) AS n_blocks")
    )
    joined = lookup_join(
        candidates,
        work.stash(groups.filter("n_blocks > 1")),
        ["home", "core"],
        "left",
        True,
    )
    return joined.selectExpr(
        "*",
        "xxhash64(home, core IS NULL, pmod(xxhash64(key), nvl(n_blocks, 1))) AS block",
    )


def _with_text(
    rows: DataFrame, selected: DataFrame, work: storage.ScratchSpace
) -> DataFrame:
    selected = work.stash(selected)
    return split_by_bloom_filter(rows.select("key", "doc.text"), selected)[0].join(
        selected, "key"
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], forest: LshForest
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of complete tiles, with the two row indices and the similarity of each verified link."""
    for batch in rebatch_by_group(slabs(batches), "tile"):
        shingles, offsets = shingle_sets(batch["text"], forest.shingle_words)
        sides = batch["side"].to_numpy()
        sizes = np.diff(offsets)
        links = []
        for start, length in zip(*arrays.find_runs(batch["tile"].to_numpy())):
            stop = start + length
            left = np.flatnonzero(sides[start:stop] <= 0)
            right = np.flatnonzero(sides[start:stop] >= 0)
            n_shared = _count_shared_shingles(
                shingles[offsets[start] : offsets[stop]], sizes[start:stop], left, right
            )
            left, right = left + start, right + start
            similarity = n_shared / (sizes[left, None] + sizes[right] - n_shared)
            i, j = np.nonzero(
                (similarity >= forest.threshold) & (left[:, None] < right)
            )
            links.append((left[i], right[j], similarity[i, j]))
        yield batch, *map(np.concatenate, zip(*links))


def _count_shared_shingles(
    shingles: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each shingle set in ``left`` with every other set in ``right``."""
    codes, _ = pd.factorize(shingles)
    is_shared = np.bincount(codes) > 1
    shared_mask = is_shared[codes]
    row = arrays.segment_ids(sizes)[shared_mask]
    column = (np.cumsum(is_shared) - 1)[codes[shared_mask]]
    counts = np.zeros((len(left), len(right)))
    n_columns = int(is_shared.sum())
    step = MATRIX_CELLS // len(sizes)
    for start in range(0, n_columns, step):
        in_chunk = (column >= start) & (column < start + step)
        incidence = np.zeros((len(sizes), min(step, n_columns - start)), np.float32)
        incidence[row[in_chunk], column[in_chunk] - start] = 1
        counts += incidence[left] @ incidence[right].T
    return counts


def _pairs(
    batches: Iterator[pa.RecordBatch], forest: LshForest
) -> Iterator[pa.RecordBatch]:
    for batch, left, right, similarity in _verify_candidates(batches, forest):
        left_ids, right_ids = np.sort(
            batch["key"].to_numpy()[np.array([left, right])], axis=0
        )
        yield pa.record_batch(
            {"left_id": left_ids, "right_id": right_ids, "similarity": similarity}
        )


def _links(
    batches: Iterator[pa.RecordBatch], forest: LshForest
) -> Iterator[pa.RecordBatch]:
    """Yield each linked document's link count per tile, with its batch-local component's smallest key as ``root``."""
    for batch, left, right, _ in _verify_candidates(batches, forest):
        copies = batch["copies"].to_numpy()
        n_links = np.zeros(len(batch), np.int64)
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        keys, node_ids = np.unique(batch["key"].to_numpy(), return_inverse=True)
        roots = keys[
            _connected_components(len(keys), node_ids[left], node_ids[right])[node_ids]
        ]
        yield pa.record_batch(
            {"key": batch["key"], "n_links": n_links, "root": roots}
        ).filter(n_links > 0)


def _connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    root = np.arange(n_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    return root
