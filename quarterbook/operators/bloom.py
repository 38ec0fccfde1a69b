"""Bounded-size Bloom filters that avoid shuffling rows whose join key cannot match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

# Keys per 64-bit word of the Bloom filter. The word count is capped so the filter is safe to broadcast.
KEYS_PER_FILTER_WORD = 5
MAX_FILTER_WORDS = 2 * 1024 * 1024


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches on ``key`` in the materialized ``lookup``.

    Only possible matches need to be shuffled for an exact join. Membership is tested with a bounded-size
    broadcast Bloom filter; exceeding its capacity only raises the false positive rate.
    """
    probed = _with_bloom_word(df, lookup, "0")
    might_match = expr(_might_contain_sql("0"))
    return probed.filter(might_match).select(*df.columns), probed.filter(
        ~might_match
    ).select(*df.columns)


def lookup_small_int(
    df: DataFrame, lookup: DataFrame, name: str, max_value: int
) -> DataFrame:
    """Add the integer column ``name``, ranging from 0 to ``max_value``, from a lookup table.

    ``lookup`` must be materialized and have a row for every ``key``. A Bloom filter of (key, value)
    pairs narrows most rows to a single value. Only ambiguous rows are shuffled for an exact join.
    """
    candidates_sql = f"filter(sequence(0L, {max_value}L), n -> {_might_contain_sql('n')}) AS _possible"
    probed = _with_bloom_word(df, lookup, name).selectExpr(*df.columns, candidates_sql)
    resolved = probed.filter("size(_possible) = 1").selectExpr(
        *df.columns, f"_possible[0] AS {name}"
    )
    ambiguous = probed.filter("size(_possible) > 1").drop("_possible")
    return resolved.unionByName(ambiguous.join(lookup.select("key", name), "key"))


def _with_bloom_word(df: DataFrame, members: DataFrame, value_sql: str) -> DataFrame:
    """Build a Bloom filter from ``members`` and add the word that each row's key hashes to as ``_bits``."""
    n_words = min(members.count() // KEYS_PER_FILTER_WORD + 1, MAX_FILTER_WORDS)
    word_index = expr(f"pmod(xxhash64(key), {n_words})")
    bloom = members.groupBy(word_index.alias("_word")).agg(
        expr(f"bit_or({_bit_mask_sql(value_sql)}) AS _bits")
    )
    return df.join(broadcast(bloom), word_index == col("_word"), "left")


def _bit_mask_sql(value_sql: str) -> str:
    return " | ".join(
        f"shiftleft(1L, hash(key, bigint({value_sql}), {seed}) & 63)"
        for seed in range(3)
    )


def _might_contain_sql(value_sql: str) -> str:
    return f"(({_bit_mask_sql(value_sql)}) & ~nvl(_bits, 0L)) = 0"
