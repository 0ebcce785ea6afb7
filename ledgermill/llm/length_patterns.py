"""Bin packing of lengths into sequences: exact fits first, then best-fit decreasing for the rest.

Each step handles all sequences with the same pattern at once, so the cost depends on the capacity, not the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_MAX_COMBINATION_SIZE = 3


class PackingPattern(NamedTuple):
    """A multiset of item ``lengths`` that is used for ``repeats`` sequences."""

    lengths: Counter[int]
    repeats: int


def choose_patterns(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Return packing patterns that cover exactly the items in ``histogram``, which maps length to count.

    The result never uses more sequences than :func:`best_fit_decreasing` alone would.
    """
    index = _SubsetSumIndex(histogram, capacity)
    patterns, residuals = [], Counter()
    for longest in sorted(histogram, reverse=True):
        while index.counts[longest]:
            if lengths := index.take_full_sequence(longest):
                extra_repeats = min(
                    int(index.counts[length]) // multiplicity
                    for length, multiplicity in lengths.items()
                )
                for length, multiplicity in lengths.items():
                    index.change(length, -extra_repeats * multiplicity)
                patterns.append(PackingPattern(lengths, extra_repeats + 1))
            else:
                residuals[longest] = int(index.counts[longest])
                index.change(longest, -residuals[longest])
    return _pack_residuals(patterns, residuals, capacity)


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack items longest first, placing each in the fullest sequence that still has space for it."""

    def get_free_space(entry: tuple[int, PackingPattern]) -> int:
        return entry[0]

    bins: list[tuple[int, PackingPattern]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            pos = bisect_left(bins, length, key=get_free_space)
            free_space, (lengths, repeats) = (
                bins.pop(pos)
                if pos < len(bins)
                else (capacity, PackingPattern(Counter(), remaining))
            )
            per_bin = min(free_space // length, remaining)
            num_filled = min(repeats, remaining // per_bin)
            insort(
                bins,
                (
                    free_space - per_bin * length,
                    PackingPattern(lengths + Counter({length: per_bin}), num_filled),
                ),
                key=get_free_space,
            )
            if lengths and num_filled < repeats:
                insort(
                    bins,
                    (free_space, PackingPattern(lengths, repeats - num_filled)),
                    key=get_free_space,
                )
            remaining -= per_bin * num_filled
    return [pattern for _, pattern in bins]


def _pack_residuals(
    exact_fits: list[PackingPattern], residuals: Counter[int], capacity: int
) -> list[PackingPattern]:
    """Pack the residuals with best-fit decreasing, also repacking exact-fit patterns where that saves sequences.

    An exact fit may have consumed the only short items that fit alongside long ones. Patterns are tried individually,
    then in blocks of doubling size, and finally all at once, stopping early if the lower bound is reached.
    """

    def count_sequences(patterns: list[PackingPattern]) -> int:
        return sum(repeats for _, repeats in patterns)

    packed = best_fit_decreasing(residuals, capacity)
    for block_size in [
        2**exponent for exponent in range(len(exact_fits).bit_length() + 1)
    ]:
        for start in reversed(range(0, len(exact_fits), block_size)):
            if (count_sequences(packed) - 1) * capacity < sum(
                length * count for length, count in residuals.items()
            ):
                return exact_fits + packed
            block = exact_fits[start : start + block_size]
            trial_residuals = residuals.copy()
            for lengths, repeats in block:
                trial_residuals.update(
                    {
                        length: multiplicity * repeats
                        for length, multiplicity in lengths.items()
                    }
                )
            repacked = best_fit_decreasing(trial_residuals, capacity)
            if count_sequences(repacked) < count_sequences(packed) + count_sequences(
                block
            ):
                exact_fits, residuals, packed = (
                    exact_fits[:start] + exact_fits[start + block_size :],
                    trial_residuals,
                    repacked,
                )
    return exact_fits + packed


class _SubsetSumIndex:
    """Subset-sum table over the lengths of the remaining items.

    ``_ways[k, total]`` is positive if and only if some k of the remaining items sum to ``total``.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self._capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((_MAX_COMBINATION_SIZE + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in histogram.items():
            self.change(length, count)

    def change(self, length: int, delta: int) -> None:
        """Adjust the count of ``length`` by ``delta``. At most three items per length affect the reachable sums."""
        indexed_count = min(self.counts[length], _MAX_COMBINATION_SIZE)
        self.counts[length] += delta
        indexed_delta = min(self.counts[length], _MAX_COMBINATION_SIZE) - indexed_count
        for _ in range(indexed_delta):
            for size in range(_MAX_COMBINATION_SIZE, 0, -1):
                self._ways[size, length:] += self._ways[size - 1, :-length]
        for _ in range(-indexed_delta):
            for size in range(1, _MAX_COMBINATION_SIZE + 1):
                self._ways[size, length:] -= self._ways[size - 1, :-length]

    def take_full_sequence(self, first_length: int) -> Counter[int] | None:
        """Remove and return an item of ``first_length`` and items that fill the rest of its sequence exactly.

        Until one, two or three items fill the free space, greedily add the longest item that leaves space for another.
        If no exact fit is found, return ``None`` and leave the index unchanged.
        """
        selected: Counter[int] = Counter()
        free_space, length = self._capacity, first_length
        while length:
            self.change(length, -1)
            selected[length] += 1
            free_space -= length
            if len(subset_sizes := np.flatnonzero(self._ways[:, free_space])):
                return selected + Counter(
                    self._take_sum(free_space, int(subset_sizes[0]))
                )
            available = np.flatnonzero(self.counts[:free_space])
            length = int(
                available[available + available[:1] <= free_space].max(initial=0)
            )
        for length, multiplicity in selected.items():
            self.change(length, multiplicity)
        return None

    def _take_sum(self, total: int, size: int) -> list[int]:
        """Remove and return the most balanced ``size`` items summing to ``total``, saving short ones for small gaps."""
        if size == 0:
            return []
        lengths = np.arange(-(-total // size), total + 1)
        for length in lengths[
            (self.counts[lengths] > 0) & (self._ways[size - 1, total - lengths] > 0)
        ].tolist():
            self.change(length, -1)
            if self._ways[size - 1, total - length]:
                return [length, *self._take_sum(total - length, size - 1)]
            self.change(length, 1)
        raise AssertionError(f"The index promised {size} pieces that make {total}")
