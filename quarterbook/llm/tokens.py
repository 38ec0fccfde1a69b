"""Tokenization with a ``tokenizers`` vocabulary, cached so each worker encodes a distinct word only once."""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from quarterbook.llm import arrays
from quarterbook.llm.words import CASED, split_words

# The word cache is cleared once it exceeds this many token ids (about 100 MB).
MAX_REMEMBERED_IDS = 8_000_000
WORDS_PER_CALL = 256

_PROBE = " One  two,\tthree's\n\n4.5 (six) \r\n? ! é "


class TokenEncoder:
    """Wraps a tokenizer to encode text without special tokens or truncation.

    If the tokenizer discards whitespace, a word's token ids do not depend on its position, so they
    are cached by word hash. Otherwise, each text is passed to the tokenizer in full.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.n_ids = self._tokenizer.get_vocab_size()
        self._is_wordwise = self._ids(_PROBE) == list(
            chain.from_iterable(map(self._ids, _PROBE.split()))
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them. Null texts produce no tokens."""
        if not self._is_wordwise:
            encoded = [self._ids(text or "") for text in texts.to_pylist()]
            return np.fromiter(
                chain.from_iterable(encoded), np.uint32
            ), arrays.lengths_to_offsets(list(map(len, encoded)))
        if len(self._pool) > MAX_REMEMBERED_IDS:
            self._forget()
        words = split_words(texts, CASED)
        codes, hashes = pd.factorize(words.hashes(), sort=True)
        is_cache_miss = np.searchsorted(self._hashes, hashes) == np.searchsorted(
            self._hashes, hashes, "right"
        )
        unique_word_idx = np.empty(len(hashes), np.int64)
        unique_word_idx[codes] = np.arange(len(codes))
        self._remember(
            hashes[is_cache_miss],
            [
                word.decode(errors="replace")
                for word in words.spelled(unique_word_idx[is_cache_miss])
            ],
        )
        cache_idx = np.searchsorted(self._hashes, hashes)
        starts = self._starts[cache_idx][codes]
        lengths = self._lengths[cache_idx][codes]
        return (
            self._pool[arrays.concat_ranges(starts, lengths)],
            arrays.lengths_to_offsets(lengths)[words.offsets],
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self._hashes, self._pool = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self._starts, self._lengths = np.zeros(0, np.int32), np.zeros(0, np.int32)

    def _remember(self, hashes: np.ndarray, words: list[str]) -> None:
        id_chunks = [self._pool]
        lengths = np.zeros(len(words), np.int32)
        for start in range(0, len(words), WORDS_PER_CALL):
            word_batch = words[start : start + WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            id_chunks.append(np.array(encoding.ids, np.uint32))
            lengths[start : start + len(word_batch)] = np.bincount(
                np.array(encoding.word_ids, int), minlength=len(word_batch)
            )
        insert_idx = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, insert_idx, hashes)
        self._starts = np.insert(
            self._starts,
            insert_idx,
            len(self._pool) + arrays.lengths_to_offsets(lengths)[:-1],
        )
        self._lengths = np.insert(self._lengths, insert_idx, lengths)
        self._pool = np.concatenate(id_chunks)


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> TokenEncoder:
    """Return the process-wide encoder, whose word cache is reused across tasks."""
    return TokenEncoder(definition)
