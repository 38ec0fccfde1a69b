"""Task-local steps of repeat detection: computing window minimizers and sorting suffixes."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from quarterbook.llm import arrays

CHUNK_TOKENS = 32 * 1024
DIGIT_BYTES = 64


def compute_window_minimizers(
    data: np.ndarray, window: int, slack: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor of every sliding window, and the anchors that may occur more than once in ``data``.

    A window's anchor is its minimizer: the minimum hash over its k-grams of ``window - slack`` tokens.
    Equal windows have equal anchors, and adjacent windows usually share one.
    """
    kgram_size = window - slack
    powers, inverse_powers = _rolling_hash_powers(CHUNK_TOKENS + window)
    anchors = np.empty(len(data) - window + 1, np.uint64)
    hashes = np.empty(len(data) - kgram_size + 1, np.uint64)
    for start in range(0, len(anchors), CHUNK_TOKENS):
        chunk = data[start : start + CHUNK_TOKENS + window - 1]
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * powers[: len(chunk)], out=prefix_sums[1:])
        min_hashes = (
            prefix_sums[kgram_size:] - prefix_sums[:-kgram_size]
        ) * inverse_powers[: len(prefix_sums) - kgram_size]
        hashes[start : start + len(min_hashes)] = min_hashes
        covered = 0
        while covered < slack:
            step = min(covered + 1, slack - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        anchors[start : start + len(min_hashes)] = min_hashes
    candidate_hashes = np.sort(hashes[hashes <= anchors.max()])
    return anchors, candidate_hashes[~arrays.is_run_start(candidate_hashes)]


def find_duplicate_windows(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Radix sort the suffixes at ``starts`` within their ``buckets``, comparing only the first ``depth`` tokens.

    Each pass splits the buckets on the next most significant digit. A suffix in a singleton bucket
    is already in its final position and is dropped. Return the remaining suffixes in sorted order, as
    indices into ``starts``, and a mask marking the start of each group of equal windows.
    """
    data, starts, depth = (
        data.view(np.uint8),
        starts * data.itemsize,
        depth * data.itemsize,
    )
    # The first digit is narrow enough to pack into a 64-bit key with the bucket id.
    sorted_bytes = 4 if depth >= 4 else 1
    keys = (
        buckets.astype(np.uint64) << np.uint64(32)
        | arrays.sliding_view(data, f">u{sorted_bytes}")[starts]
    )
    order = np.argsort(keys)
    order, is_group_start = _drop_singleton_groups(
        order, arrays.is_run_start(keys[order])
    )
    digit_width = min(DIGIT_BYTES, depth)
    digit_view = arrays.sliding_view(data, f"S{digit_width}")
    while sorted_bytes < depth and len(order):
        # The last digit may overlap bytes that are already known to be equal.
        sorted_bytes = min(sorted_bytes + digit_width, depth)
        digits = digit_view[starts[order] + (sorted_bytes - digit_width)]
        group_ids = np.cumsum(is_group_start, dtype=np.uint32)
        needs_split = np.zeros(len(order) + 1, bool)
        needs_split[group_ids[arrays.is_run_start(digits) & ~is_group_start]] = True
        unsorted_idx = np.flatnonzero(needs_split[group_ids])
        keys = np.rec.fromarrays(
            [group_ids[unsorted_idx].astype(">u4"), digits[unsorted_idx]]
        ).view(f"S{digit_width + 4}", np.ndarray)
        key_order = np.argsort(keys, kind="stable")
        order[unsorted_idx], is_group_start[unsorted_idx] = order[
            unsorted_idx[key_order]
        ], arrays.is_run_start(keys[key_order])
        order, is_group_start = _drop_singleton_groups(order, is_group_start)
    return order, is_group_start


def _drop_singleton_groups(
    order: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
    return order[is_tied], is_group_start[is_tied]


@lru_cache(maxsize=4)
def _rolling_hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return powers of the hash base (from exponent 2) and of its inverse modulo 2^64 (from exponent 1)."""
    bases = np.array(
        [[arrays.GOLDEN_GAMMA], [pow(int(arrays.GOLDEN_GAMMA), -1, 2**64)]], np.uint64
    )
    powers, inverse_powers = np.cumprod(np.repeat(bases, count, axis=1), axis=1)
    return powers * arrays.GOLDEN_GAMMA, inverse_powers
