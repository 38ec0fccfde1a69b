"""Find the dense core of a large near-duplicate group without pairwise comparisons.

Jaccard distance satisfies the triangle inequality. Documents within half the distance threshold of
a common centre are therefore all near-duplicates of each other, and finding them takes one comparison each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from quarterbook import storage
from quarterbook.llm.lsh_forest import LshForest, shingle_sets
from quarterbook.llm.tasks import map_batches, slabs
from quarterbook.operators.joins import lookup_join
from quarterbook.operators.rows import top_k

# Members sampled to build a centre by majority vote. Any centre is correct; a good one gives a larger core.
CENTRE_SAMPLE_SIZE = 9


def find_cores(
    members: DataFrame, forest: LshForest, scratch: storage.ScratchSpace
) -> DataFrame:
    """Return the ``key`` of each document in its group's core, with the group's ``home`` as the ``core`` ID.

    ``members`` must be persisted and have the columns ``key``, ``home`` and ``text``.
    """
    sampled_members = top_k(
        members, [xxhash64("key"), "key"], CENTRE_SAMPLE_SIZE, ["home"]
    )
    sampled_texts = sampled_members.groupBy("home").agg(
        expr("collect_list(text) AS texts")
    )
    centres = scratch.stash(
        map_batches(
            sampled_texts, _centres, "home bigint, centre binary", forest=forest
        )
    )
    return map_batches(
        lookup_join(members, centres, ["home"]),
        _near_centre,
        "key bigint, core bigint",
        forest=forest,
    )


def _centres(
    batches: Iterator[pa.RecordBatch], forest: LshForest
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        centres = []
        for texts in batch["texts"]:
            shingles, doc_freqs = np.unique(
                shingle_sets(texts.values, forest.shingle_words)[0], return_counts=True
            )
            centres.append(shingles[2 * doc_freqs > len(texts)].tobytes())
        yield pa.record_batch(
            {"home": batch["home"], "centre": pa.array(centres, pa.binary())}
        )


def _near_centre(
    batches: Iterator[pa.RecordBatch], forest: LshForest
) -> Iterator[pa.RecordBatch]:
    for batch in slabs(batches):
        shingles, offsets = shingle_sets(batch["text"], forest.shingle_words)
        is_near = []
        for doc_shingles, centre_bytes in zip(
            np.split(shingles, offsets[1:-1]), batch["centre"].to_pylist()
        ):
            centre = np.frombuffer(centre_bytes, np.uint64)
            n_shared = len(np.intersect1d(doc_shingles, centre, assume_unique=True))
            is_near.append(
                n_shared / (len(doc_shingles) + len(centre) - n_shared)
                > (1 + forest.threshold) / 2
            )
        yield pa.record_batch({"key": batch["key"], "core": batch["home"]}).filter(
            is_near
        )
