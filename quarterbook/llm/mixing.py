"""Mixing sources to target weights by systematic sampling.

Within a source, the documents' expected copy counts form a cumulative sum in a fixed order. One
random offset per source shifts that sum, and a document is sampled once for every integer that its
interval crosses. Its copy count is therefore the expected count, rounded up or down. Documents are
ordered by size, so a source deviates from its target by no more than its longest document.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    floor,
    least,
    lit,
    try_divide,
    when,
    xxhash64,
)

from quarterbook import storage
from quarterbook.llm.corpus import with_unique_key, uniform
from quarterbook.llm.tasks import map_batches, slabs
from quarterbook.llm.words import CASED, split_words
from quarterbook.operators.bloom import lookup_small_int
from quarterbook.operators.joins import lookup_join
from quarterbook.operators.ordering import number_rows

SourceWeights = Mapping[str | None, float] | Sequence[float]


def plan_mixture(
    docs: DataFrame,
    weights: SourceWeights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document in the mixture.

    ``weights`` either maps sources to weights, with 0 for unlisted sources, or is a sequence cycled
    over the sources in code-point order, nulls last. The word budget, ``share`` times the total word
    count, is split between the sources by weight. Each target is capped at ``max_epochs`` times the
    source's size, and the excess is redistributed to the other sources.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` in words split on ASCII whitespace,
    the source's ``source_size`` and ``target``, and ``copies``. Null is treated as its own source. Null
    or empty text has size 0, and a source with no words is not sampled. Long text is not truncated.
    Duplicate rows and rows with a null id count as separate documents, ties on size are broken by a
    hash of the id, other columns are ignored, and empty input returns an empty plan.
    """
    return _build_mixture_plan(
        with_unique_key(docs.select("doc_id", "source", "text")),
        weights,
        share,
        max_epochs,
        seed,
    ).drop("key")


def mix_sources(
    docs: DataFrame,
    weights: SourceWeights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row by its copy count from ``plan_mixture``, preserving all columns."""
    keyed_docs = with_unique_key(docs)
    with_copies = lookup_small_int(
        keyed_docs,
        _build_mixture_plan(keyed_docs, weights, share, max_epochs, seed),
        "copies",
        max_epochs,
    )
    return (
        with_copies.filter("copies > 0")
        .select("doc", expr("explode(sequence(1, copies))"))
        .select("doc.*")
    )


def _build_mixture_plan(
    keyed_docs: DataFrame,
    weights: SourceWeights,
    share: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    texts = keyed_docs.selectExpr(
        "key",
        "bigint(doc.doc_id) AS doc_id",
        "string(doc.source) AS source",
        "doc.text",
    )
    with storage.scratch(keyed_docs.sparkSession) as scratch:
        doc_sizes = scratch.stash(
            map_batches(
                texts,
                _count_words,
                "key bigint, doc_id bigint, source string, size bigint",
            )
        )
        sources = scratch.stash(
            doc_sizes.groupBy("source").agg(expr("sum(size) AS source_size"))
        )
        targets = _compute_capped_targets(
            _with_source_weights(sources, weights), share, max_epochs
        )
        ranked = number_rows(
            doc_sizes, "place", ["size", xxhash64(lit(seed), "key"), "key"], ["source"]
        )
        # All documents in a source have the same expected copy count, so a document's prefix sum is
        # its row number times that count. Decimals keep the sum exact regardless of source size.
        expected_copies = expr(
            "cast(coalesce(try_divide(target, source_size), 0) AS decimal(20, 14))"
        )
        offset = uniform(lit(seed), "source").cast("decimal(15, 14)")
        prefix_sum = col("place").cast("decimal(15, 0)") * expected_copies + offset
        copies = (floor(prefix_sum) - floor(prefix_sum - expected_copies)).cast(
            "bigint"
        )
        plan = lookup_join(ranked, targets, ["source"], null_safe=True).withColumn(
            "copies", copies
        )
        return storage.stash(
            plan.select(
                "key", "doc_id", "source", "size", "source_size", "target", "copies"
            )
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slabs(batches):
        yield batch.drop_columns("text").append_column(
            "size", pa.array(split_words(batch["text"], CASED).counts)
        )


def _with_source_weights(sources: DataFrame, weights: SourceWeights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("weights must be given, and none may be negative")
    if isinstance(weights, Mapping):
        weight_lookup = sources.sparkSession.createDataFrame(
            list(zip(weights, values)), "source string, weight double"
        )
        return lookup_join(
            sources, weight_lookup, ["source"], "left", null_safe=True
        ).fillna({"weight": 0.0})
    ranked = number_rows(sources, "number", [asc_nulls_last("source")])
    return ranked.withColumn(
        "weight", lit(values)[expr(f"int((number - 1) % {len(values)})")]
    )


def _compute_capped_targets(
    sources: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Allocate targets by water-filling: raise words per unit weight until uncapped sources use the remaining budget."""
    cap = col("source_size") * max_epochs
    level = 0.0
    while True:
        is_capped = cap <= col("weight") * level
        remaining_budget = F.sum("source_size") * share - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.select(
                "source",
                "source_size",
                least(cap, col("weight") * level).alias("target"),
            )
        level = next_level
