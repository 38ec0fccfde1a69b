"""Vectorised word tokenisation, and hashing of words and word n-grams.

Hashes are 64-bit. Operators ignore hash collisions unless documented otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from quarterbook.llm import arrays

_SPACE = ord(" ")

# Translation tables that map each byte to itself, to its lower case, or to a space if it is a delimiter.
# Non-ASCII bytes are always treated as part of a word.
CASED = bytes(_SPACE if bytes([byte]).isspace() else byte for byte in range(256))
UNCASED = CASED.lower()
ALPHANUMERIC = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else _SPACE for byte in range(256)
).lower()

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in a batch of texts. Word i is ``data[starts[i]:ends[i]]``.

    Text t begins at ``data[origins[t]]`` and contains words ``offsets[t]`` to ``offsets[t + 1]`` (exclusive).
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spelled(self, indices: np.ndarray | slice) -> list[bytes]:
        return [
            self.data[start:end]
            for start, end in zip(
                self.starts[indices].tolist(), self.ends[indices].tolist()
            )
        ]

    def hashes(self) -> np.ndarray:
        """Return one hash per word, computed over all its bytes in 8-byte chunks."""
        chunks = arrays.sliding_view(self.data, "<u8")
        lengths = self.ends - self.starts
        hashes = _hash_eight_bytes(chunks[self.starts], lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_chunks)
        chunk_starts = self.starts[word_indices] + 8 * arrays.concat_ranges(
            1, n_extra_chunks
        )
        np.add.at(
            hashes,
            word_indices,
            _hash_eight_bytes(
                chunks[chunk_starts], self.ends[word_indices] - chunk_starts
            ),
        )
        return hashes


def split_words(texts: pa.Array, translation_table: bytes) -> WordSpans:
    """Split each text into words. A null text is treated as empty."""
    raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    data = b" ".join([b"", *raw, b" " * 7]).translate(translation_table)
    in_word = np.frombuffer(data, np.uint8) != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    ends = boundaries[1::2] + 1
    text_starts = arrays.lengths_to_offsets([len(text) + 1 for text in raw]) + 1
    return WordSpans(
        data, starts, ends, np.searchsorted(starts, text_starts), text_starts
    )


def hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the word n-grams within each text, and each text's offsets into those hashes."""
    n_windows = max(len(hashes) - n + 1, 0)
    rolling_hashes = hashes[:n_windows].copy()
    for shift in range(1, n):
        rolling_hashes *= arrays.GOLDEN_GAMMA
        rolling_hashes += hashes[shift : shift + n_windows]
    counts = np.maximum(np.diff(offsets) - n + 1, 0)
    return arrays.mix64(
        rolling_hashes[arrays.concat_ranges(offsets[:-1], counts)]
    ), arrays.lengths_to_offsets(counts)


def _hash_eight_bytes(chunks: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
    return arrays.mix64(
        (chunks & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)])
        + bytes_left.view(np.uint64) * arrays.GOLDEN_GAMMA
    )
