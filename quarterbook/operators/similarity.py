"""Find all pairs of names within edit distance 2 without a cross join.

If a name is split into three segments, two edits leave at least one intact, so a similar name contains
it at nearly the same position (the partition filter of Li, Deng, Wang and Feng, "Pass-Join", 2011).
Names are bucketed by segment. Company names often share long phrases, which skews bucket sizes.
Oversized buckets are not compared directly: the shared segment is removed and the remainder is
bucketed again until every bucket is small. This introduces no false negatives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quarterbook.operators.joins import lookup_join
from quarterbook.operators.rows import union_all
from quarterbook.storage import materialize, stash

MAX_EDITS = 2
NUM_SEGMENTS = MAX_EDITS + 1

# Buckets with more indexed names than this are split further before comparison.
MAX_NAMES_PER_BUCKET = 32


def find_similar_pairs(
    names: DataFrame, max_bucket_size: int = MAX_NAMES_PER_BUCKET
) -> DataFrame:
    """Return distinct pairs of ``name`` values at edit distance 1 or 2, with ``name_a < name_b``."""
    # Each name gets one index entry (``is_stored``) and one probe entry per allowed length difference (``gap``).
    stack_args_sql = ", ".join(
        ["true, 0", *(f"false, {length_diff}" for length_diff in range(MAX_EDITS + 1))]
    )
    entries = (
        names.select("name")
        .distinct()
        .selectExpr(
            "name", f"stack({MAX_EDITS + 2}, {stack_args_sql}) AS (is_stored, gap)"
        )
        .selectExpr("*", "name AS rest", "bigint(length(name) - gap) AS bucket")
        .filter("bucket >= 0")
    )
    pair_dfs = []
    while True:
        entries = stash(_split_buckets(entries))
        # Names whose remainders are too short to split differ by at most two edits, so they are true matches.
        oversized_buckets = materialize(
            entries.filter("is_stored")
            .groupBy("bucket")
            .agg(
                expr(
                    f"count(*) > {max_bucket_size:d} AND max(length(rest)) >= {NUM_SEGMENTS} AS is_crowded"
                )
            )
            .filter("is_crowded")
        )
        pair_dfs.append(
            _compare_within_buckets(
                lookup_join(entries, oversized_buckets, ["bucket"], "left_anti")
            )
        )
        if oversized_buckets.isEmpty():
            return union_all(pair_dfs).distinct()
        entries = lookup_join(entries, oversized_buckets, ["bucket"], "left_semi")


def _split_buckets(entries: DataFrame) -> DataFrame:
    """Assign each entry to one bucket per segment of ``rest``, and remove that segment from ``rest``.

    Segment boundaries come from the indexed name. If p is the first intact segment with at most p edits
    before it, its shift in a probe is at most p and is within 2 - p of the length difference.
    """
    segment_shifts_sql = ", ".join(
        f"struct({segment} AS part, {shift} AS shift)"
        for segment in range(NUM_SEGMENTS)
        for shift in range(-segment, segment + 1)
    )
    return (
        entries.selectExpr(
            "*", "length(rest) - gap AS size", f"inline(array({segment_shifts_sql}))"
        )
        .filter(f"if(is_stored, shift = 0, abs(gap - shift) <= {MAX_EDITS} - part)")
        .selectExpr(
            "*",
            f"int(size * part div {NUM_SEGMENTS}) + shift AS start",
            f"int(size * (part + 1) div {NUM_SEGMENTS}) + shift AS stop",
        )
        .filter("start >= 0 AND stop <= size + gap")
        .selectExpr(
            "name",
            "is_stored",
            "gap",
            "left(rest, start) || substring(rest, stop + 1) AS rest",
            "xxhash64(bucket, part, substring(rest, start + 1, stop - start)) AS bucket",
        )
        .distinct()
    )


def _compare_within_buckets(entries: DataFrame) -> DataFrame:
    indexed_names = entries.filter("is_stored").selectExpr("bucket", "name AS other")
    return (
        lookup_join(
            entries.filter("NOT is_stored").select("bucket", "name", "gap"),
            indexed_names,
            ["bucket"],
        )
        .filter("gap > 0 OR name < other")
        .selectExpr(
            "least(name, other) AS name_a",
            "greatest(name, other) AS name_b",
            f"levenshtein(name, other, {MAX_EDITS}) AS distance",
        )
        .filter("distance > 0")
    )
