"""Build shingle sets and hash-partition them into segments for set similarity joins (Deng et al., PVLDB 2015).

If two sets have a Jaccard similarity of at least t, their symmetric difference is at most ``(1 - t) / (1 + t)`` times
the sum of their sizes. This bound is the *slack*. Hashing spreads the differences across segments, so by the pigeonhole
principle some segments are equal or one deletion apart. The size band of a pair's smaller set determines the segment count.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from ledgermill.llm.batches import sizes_to_offsets
from ledgermill.llm.hashing import GOLDEN_GAMMA, hash_words, mix64

_BAND_GROWTH_FACTOR = 1.5
# Allocate more segments than the slack requires, so that segments shared by many sets can be skipped.
_SEGMENT_HEADROOM_FACTOR = 1.2


@dataclass(frozen=True)
class ShingleSets:
    """Sorted sets of 64-bit shingle hashes, concatenated into one flat array."""

    shingles: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, words_per_shingle: int) -> "ShingleSets":
        """Build sets from UTF-8 encoded ``texts``. A text shorter than one shingle yields one shingle of all its words."""
        tokenized = [text.lower().split() for text in texts.to_pylist()]
        for words in tokenized:
            if words:
                words.extend([b""] * (words_per_shingle - len(words)))
        word_hashes = hash_words(
            chain(chain.from_iterable(tokenized), [b""] * words_per_shingle)
        )
        window_hashes = word_hashes[:-words_per_shingle]
        for offset in range(1, words_per_shingle):
            window_hashes = (
                window_hashes * GOLDEN_GAMMA
                + word_hashes[offset : offset - words_per_shingle]
            )
        window_hashes = mix64(window_hashes)

        bounds = pairwise(sizes_to_offsets(list(map(len, tokenized))).tolist())
        sorted_hashes = [
            np.sort(window_hashes[start : max(start, end - words_per_shingle + 1)])
            for start, end in bounds
        ]
        shingles = np.concatenate(sorted_hashes)
        row_ids = np.repeat(np.arange(len(tokenized)), list(map(len, sorted_hashes)))
        is_first = np.ones(len(shingles), bool)
        is_first[1:] = (shingles[1:] != shingles[:-1]) | (row_ids[1:] != row_ids[:-1])
        return cls(
            shingles[is_first], np.bincount(row_ids[is_first], minlength=len(tokenized))
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "ShingleSets":
        return cls(
            lists.flatten().to_numpy().view(np.uint64),
            pc.list_value_length(lists).to_numpy().astype(np.int64),
        )

    def digests(self) -> np.ndarray:
        """Return a 128-bit digest identifying each set, as two 64-bit integers."""
        digests = (
            xxh3_128_digest(self.shingles[start:end])
            for start, end in pairwise(sizes_to_offsets(self.sizes))
        )
        return np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)


@dataclass(frozen=True)
class Segments:
    """Parallel arrays with the set's ``row``, segment ``number`` and ``signature`` of each segment or deletion variant."""

    row: np.ndarray
    number: np.ndarray
    signature: np.ndarray
    is_whole: np.ndarray
    is_empty: np.ndarray


@dataclass(frozen=True)
class SizeBands:
    """Size bands for a similarity threshold of ``percent``.

    Each set is segmented for its own band, and also for the next lower band if that could contain a similar set.
    """

    percent: int

    @cached_property
    def _tops(self) -> np.ndarray:
        upper_bounds = [0, 4]
        while upper_bounds[-1] < 2**31:
            upper_bounds.append(
                int(upper_bounds[-1] * max(_BAND_GROWTH_FACTOR, 100 / self.percent)) + 1
            )
        return np.array(upper_bounds)

    def band(self, sizes: np.ndarray, use_lower_band: bool) -> np.ndarray:
        """Return the band index for each size, or 0 if that band cannot contain a similar set."""
        band = np.maximum(np.searchsorted(self._tops, sizes) - use_lower_band, 0)
        return np.where(100 * self._tops[band] >= self.percent * sizes, band, 0)

    def segment_count(self, band: np.ndarray) -> np.ndarray:
        max_slack = self._tops[band] * (100 - self.percent) / self.percent
        return np.where(
            band > 0, (_SEGMENT_HEADROOM_FACTOR * max_slack).astype(np.int64) + 2, 0
        )

    def slack(self, sizes: np.ndarray, use_lower_band: bool) -> np.ndarray:
        """Return the maximum number of shingles by which a set can differ from a match in the band, or -1 if no band applies."""
        band = self.band(sizes, use_lower_band)
        max_match_size = (
            self._tops[band] if use_lower_band else sizes * 100 // self.percent
        )
        return np.where(
            band > 0,
            (sizes + max_match_size) * (100 - self.percent) // (100 + self.percent),
            -1,
        )

    def segments(
        self, sets: ShingleSets, band: np.ndarray, *, deletions: bool = False
    ) -> Segments:
        """Partition each set into segments and compute their signatures.

        A signature is the sum of the segment's shingles plus a salt derived from its band and index, so a deletion
        variant is computed by subtracting one shingle.
        """
        segment_counts = self.segment_count(band)
        offsets = sizes_to_offsets(segment_counts)[:-1]
        row_ids = np.repeat(np.arange(len(band)), segment_counts)
        segment_numbers = np.arange(len(row_ids)) - offsets[row_ids]
        salts = mix64((band[row_ids] << 40 | segment_numbers).view(np.uint64))

        shingles = sets.shingles[np.repeat(band > 0, sets.sizes)]
        sizes = sets.sizes * (band > 0)
        segment_idx = np.repeat(offsets, sizes) + (shingles >> 1).view(
            np.int64
        ) % np.repeat(segment_counts, sizes)
        signatures = salts.copy()
        np.add.at(signatures, segment_idx, shingles)
        is_whole = np.ones(len(row_ids), bool)
        if deletions:
            row_ids, segment_numbers, salts = (
                np.concatenate([arr, arr[segment_idx]])
                for arr in (row_ids, segment_numbers, salts)
            )
            signatures = np.concatenate(
                [signatures, signatures[segment_idx] - shingles]
            )
            is_whole = np.concatenate([is_whole, np.zeros(len(segment_idx), bool)])
        return Segments(
            row_ids,
            segment_numbers,
            signatures.view(np.int64),
            is_whole,
            signatures == salts,
        )
