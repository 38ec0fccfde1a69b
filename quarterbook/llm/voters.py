"""Term counting and voters: cheap, noisy toxicity labelling functions that either vote on a text or abstain.

A term is a whole word or a stem: a prefix of a few bytes that matches all inflections of a word.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from quarterbook.llm.words import ALPHANUMERIC, split_words

STEM_BYTES = range(3, 11)


class TermHits(NamedTuple):
    """Sparse document-term counts: text ``doc[i]`` has ``count[i]`` words matching the term hash ``terms[term[i]]``."""

    terms: pd.Index
    n_words: np.ndarray
    doc: np.ndarray
    term: np.ndarray
    count: np.ndarray

    def strength(self) -> np.ndarray:
        """Return BM25-style saturated term frequencies: about 0.5 when the term makes up 1% of the words."""
        return self.count / (self.count + 0.5 + self.n_words[self.doc] / 100)

    def rate(self, terms: Sequence[int]) -> np.ndarray:
        """Return each text's number of matches for ``terms``, divided by its word count."""
        is_requested = self.terms.isin(np.array(terms, np.uint64))
        return np.bincount(
            self.doc, self.count * is_requested[self.term], len(self.n_words)
        ) / np.maximum(self.n_words, 1)


def count_terms(texts: pa.Array, terms: pd.Index | None = None) -> TermHits:
    """Count occurrences of ``terms`` (by default, every term in the texts). Hits are ordered by text."""
    words = split_words(texts, ALPHANUMERIC)
    codes, hashes = pd.factorize(words.hashes())
    unique_word_indices = np.empty(len(hashes), np.int64)
    unique_word_indices[codes] = np.arange(len(codes))
    starts = words.starts[unique_word_indices]
    ends = words.ends[unique_word_indices]
    term_hashes = np.zeros((1 + len(STEM_BYTES), len(hashes)), np.uint64)
    term_hashes[0] = hashes
    for stem_hashes, stem_length in zip(term_hashes[1:], STEM_BYTES):
        has_stem = ends - starts >= stem_length
        stem_hashes[has_stem] = ~replace(
            words, starts=starts[has_stem], ends=starts[has_stem] + stem_length
        ).hashes()
    terms = (
        pd.Index(pd.unique(term_hashes[term_hashes != 0])) if terms is None else terms
    )
    term_lookup = np.full(term_hashes.shape, -1)
    term_lookup[term_hashes != 0] = terms.get_indexer(term_hashes[term_hashes != 0])
    matched_words = np.flatnonzero((term_lookup >= 0).any(axis=0)[codes])
    term_indices = term_lookup[:, codes[matched_words]]
    doc_indices = np.searchsorted(words.offsets, matched_words, "right") - 1
    packed_pairs, counts = np.unique(
        (doc_indices << 32 | term_indices)[term_indices >= 0], return_counts=True
    )
    return TermHits(
        terms, words.counts, packed_pairs >> 32, packed_pairs % 2**32, counts
    )


@dataclass(frozen=True)
class Voter:
    """Votes for ``label`` if a text matches the RE2 ``pattern``, or its per-word rate of ``terms`` exceeds ``min_rate``."""

    name: str
    label: int = 1
    terms: tuple[int, ...] = ()
    min_rate: float = 0.0
    pattern: str | None = None

    def fires(self, hits: TermHits, texts: pa.Array | None = None) -> np.ndarray:
        if self.pattern:
            return (
                pc.match_substring_regex(texts, self.pattern)
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
        return hits.rate(self.terms) > self.min_rate


def make_lexicon_voter(name: str, terms: str, label: int = 1) -> Voter:
    """Build a voter from space-separated terms. A trailing asterisk marks a stem."""
    hashes = split_words(pa.array([terms]), ALPHANUMERIC).hashes()
    is_stem = [term.endswith("*") for term in terms.split()]
    return Voter(name, label, tuple(np.where(is_stem, ~hashes, hashes).tolist()))


# Common abusive terms in English, and indicators of a hostile or civil tone.
DEFAULT_VOTERS = (
    make_lexicon_voter(
        "name_calling",
        "bastard* buffoon* clown clowns coward* creep cretin* dimwit* fool fools halfwit* idiot* imbecil* jerk jerks "
        "loser losers moron morons nitwit* scumbag*",
    ),
    make_lexicon_voter(
        "belittling",
        "brainless clueless despicable disgusting dumb hideous ignorant moronic pathetic repulsive spineless "
        "stupid* ugly worthless",
    ),
    make_lexicon_voter(
        "dehumanising",
        "cockroaches degenerates filth* garbage lowlife* parasites scum subhuman* trash vermin",
    ),
    make_lexicon_voter(
        "profanity", "asshole* bitch* bullshit crap damn dickhead* fuck* piss shit"
    ),
    Voter(
        "accusation",
        pattern=r"(?i)\byou(?:'re| are) (?:such an?|nothing but|so full of|a (?:complete|total))\b",
    ),
    Voter(
        "dismissal",
        pattern=r"(?i)\b(?:shut up|go to hell|get lost|screw you|nobody likes you|i hate you)\b",
    ),
    Voter(
        "threat",
        pattern=r"(?i)\b(?:(?:kill|hurt) (?:you|yourself)|drop dead|(?:hope you|deserves? to) die)\b",
    ),
    Voter(
        "masked_word",
        pattern=r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|id[1!]ot|idi0t|m0r[o0]n|stup[1!]d)",
    ),
    Voter("shouting", pattern=r"[A-Z]{3,}!* [A-Z]{3,}!!"),
    make_lexicon_voter(
        "courtesy",
        "appreciat* congratul* grateful kindly please regards sincerely thank thanks welcome",
        0,
    ),
    Voter(
        "formal",
        0,
        pattern=r"(?i)\b(?:according to|for example|for instance|in conclusion|in summary)\b",
    ),
)


class VoterEnsemble:
    """Applies several voters, counting their terms and any ``extra_terms`` in a single pass over the words."""

    def __init__(self, voters: Sequence[Voter], extra_terms: Sequence[int] = ()):
        all_terms = [*extra_terms, *(term for voter in voters for term in voter.terms)]
        self.voters = voters
        self.terms = pd.Index(pd.unique(np.array(all_terms, np.uint64)))

    def read(self, texts: pa.Array) -> tuple[np.ndarray, TermHits]:
        """Return a vote bitmask per text (bit i is set if voter i fires) and the hits, with extra terms indexed first."""
        hits = count_terms(texts, self.terms)
        return (
            sum(
                voter.fires(hits, texts).astype(np.int64) << bit
                for bit, voter in enumerate(self.voters)
            ),
            hits,
        )


def unpack_votes(votes: np.ndarray, n_voters: int) -> np.ndarray:
    """Unpack vote bitmasks into a binary matrix with one column per voter."""
    return votes[:, None] >> np.arange(n_voters) & 1
