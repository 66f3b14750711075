"""Compute a bin-packing plan from a histogram of chunk lengths.

The plan uses lengths and counts rather than individual chunks, so its size and cost depend only on the capacity.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_MAX_FILL_CHUNKS = 3


class PackingPattern(NamedTuple):
    """A sequence layout with ``copies[length]`` chunks of each length, repeated ``sequences`` times."""

    copies: Counter[int]
    sequences: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that cover ``counts[length]`` chunks of each length from 1 to ``capacity``.

    Lengths are processed in descending order. Each starts sequences whose remaining space can be filled exactly by
    up to three other chunks. Chunks with no exact fit in the pool are packed last, using best-fit decreasing.
    """
    pool = _ChunkPool(counts, capacity)
    patterns, residuals = [], {}
    for length in sorted(counts, reverse=True):
        while copies := pool.exact_fill(length):
            patterns.append(pool.take(copies))
        if pool.counts[length]:
            residuals[length] = pool.take(Counter([length])).sequences
    return patterns + _best_fit_decreasing(residuals, capacity)


class _ChunkPool:
    """Counts of unassigned chunks, with a subset-sum table for combinations of up to three lengths."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        # _ways[k, total] is the number of ways that k available lengths, with repetition, sum to total.
        self._ways = np.zeros((_MAX_FILL_CHUNKS + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in counts.items():
            self.counts[length] = count
            for n_chunks in range(1, _MAX_FILL_CHUNKS + 1):
                self._ways[n_chunks, length:] += self._ways[n_chunks - 1, :-length]

    def exact_fill(self, length: int) -> Counter[int] | None:
        """Find a combination that fills a sequence exactly, starting with as many chunks of ``length`` as possible."""
        for n_initial in range(
            min(self.counts[length], self.capacity // length), 0, -1
        ):
            for n_chunks in range(_MAX_FILL_CHUNKS + 1):
                if copies := self._complete(
                    Counter({length: n_initial}),
                    self.capacity - n_initial * length,
                    n_chunks,
                ):
                    return copies
        return None

    def take(self, copies: Counter[int]) -> PackingPattern:
        """Remove a combination from the pool as many times as possible and return the resulting pattern."""
        n_sequences = int(
            min(self.counts[length] // count for length, count in copies.items())
        )
        for length, count in copies.items():
            self.counts[length] -= n_sequences * count
            if not self.counts[length]:
                for n_chunks in range(_MAX_FILL_CHUNKS, 0, -1):
                    self._ways[n_chunks, length:] -= self._ways[n_chunks - 1, :-length]
        return PackingPattern(copies, n_sequences)

    def _complete(
        self, selected: Counter[int], gap: int, n_chunks: int, min_length: int = 1
    ) -> Counter[int] | None:
        """Fill ``gap`` with ``n_chunks`` chunks. Balanced splits are tried first to save short chunks for small gaps."""
        if not self._ways[n_chunks, gap]:
            return None
        if not n_chunks:
            return selected
        candidates = np.arange(gap // n_chunks, min_length - 1, -1)
        for length in candidates[
            (self.counts[candidates] > 0)
            & (self._ways[n_chunks - 1, gap - candidates] > 0)
        ].tolist():
            if self.counts[length] > selected[length]:
                if copies := self._complete(
                    selected + Counter([length]), gap - length, n_chunks - 1, length
                ):
                    return copies
        return None


def _best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Place each chunk, longest first, in the fullest sequence that fits it. Identical sequences are filled in bulk."""

    def free_space(pattern: PackingPattern) -> int:
        return capacity - sum(
            length * count for length, count in pattern.copies.items()
        )

    patterns: list[PackingPattern] = []
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            index = bisect_left(patterns, length, key=free_space)
            best_fit = (
                patterns.pop(index)
                if index < len(patterns)
                else PackingPattern(Counter(), remaining)
            )
            per_sequence = min(free_space(best_fit) // length, remaining)
            n_filled = min(best_fit.sequences, remaining // per_sequence)
            insort(
                patterns,
                PackingPattern(
                    best_fit.copies + Counter({length: per_sequence}), n_filled
                ),
                key=free_space,
            )
            if best_fit.copies and n_filled < best_fit.sequences:
                insort(
                    patterns,
                    PackingPattern(best_fit.copies, best_fit.sequences - n_filled),
                    key=free_space,
                )
            remaining -= n_filled * per_sequence
    return patterns
