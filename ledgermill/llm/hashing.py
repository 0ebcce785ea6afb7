"""Stable 64-bit word hashes, computed one batch of texts at a time."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_PUNCTUATION = r"[^\pL\pM\pN\s]+"


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_words(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64)


@dataclass(frozen=True)
class Terms:
    """Lower-cased word and punctuation tokens of a batch of texts, in order. ``rows`` is each token's text index."""

    rows: np.ndarray
    _terms: pa.DictionaryArray

    @classmethod
    def of(cls, texts: pa.Array) -> "Terms":
        term_lists = pc.utf8_split_whitespace(
            pc.replace_substring_regex(pc.utf8_lower(texts), _PUNCTUATION, r" \0 ")
        )
        terms = term_lists.flatten()
        is_non_empty = pc.not_equal(terms, "")
        return cls(
            pc.list_parent_indices(term_lists).filter(is_non_empty).to_numpy(),
            terms.filter(is_non_empty).dictionary_encode(),
        )

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return the hash of each term, or of its first ``prefix_length`` characters."""
        vocabulary = self._terms.dictionary
        if prefix_length:
            vocabulary = pc.utf8_slice_codeunits(vocabulary, 0, prefix_length)
        return hash_words(
            vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        )[self._terms.indices.to_numpy()]
