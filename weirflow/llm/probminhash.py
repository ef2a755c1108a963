"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash (Ertl, 2020)."""

import itertools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weirflow.llm.arrays import (
    Words,
    hash_strings,
    splitmix64,
    offsets_of,
    offsets_to_row_indices,
    ranges,
)

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_ARRIVALS_AT_ONCE, _MOST_DRAWS = 1 << 15, 64


class Shingles(NamedTuple):
    """The sorted distinct shingle hashes and their counts for each text in a batch."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Shingles":
        """Build shingles of `width` lowercased words. A shorter or null text yields one shingle."""
        words = Words.split(pc.utf8_lower(texts))
        word_counts = np.diff(words.offsets)
        starts = offsets_of(np.maximum(word_counts, width))
        padded = np.zeros(starts[-1], np.uint64)
        padded[ranges(starts[:-1], word_counts)] = hash_strings(words.distinct)[
            words.ids
        ]
        rolling = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
        for shift in range(width):
            rolling = (rolling ^ (rolling >> 32)) * _GOLDEN_GAMMA + padded[
                shift : shift + len(rolling)
            ]

        shingle_counts = np.diff(starts) - width + 1
        hashes = rolling[ranges(starts[:-1], shingle_counts)]
        offsets = offsets_of(shingle_counts)
        for start, stop in itertools.pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_run_start = np.ones(len(hashes) + 1, bool)
        is_run_start[1:-1] = hashes[1:] != hashes[:-1]
        is_run_start[offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        return cls(
            hashes[run_starts[:-1]],
            np.diff(run_starts),
            np.searchsorted(run_starts, offsets),
        )

    def texts(self, text_slice: slice) -> "Shingles":
        offsets = self.offsets[text_slice.start : text_slice.stop + 1]
        shingle_slice = slice(offsets[0], offsets[-1])
        return Shingles(
            self.hashes[shingle_slice],
            self.weights[shingle_slice],
            offsets - offsets[0],
        )


def compute_signatures(shingles: Shingles, size: int) -> np.ndarray:
    """Compute a ProbMinHash signature of `size` shingle hashes for each text.

    Two texts match in each slot with probability equal to their probability Jaccard similarity.
    Each shingle is a Poisson process, seeded by its hash and with its weight as the rate, whose
    arrivals are assigned to random slots. Each slot keeps its earliest arrival. A process stops
    once it passes the maximum time in its text's slots, so n shingles cost about n + size log size.
    """
    num_texts = len(shingles.offsets) - 1
    min_times = np.full(num_texts * size, np.inf)
    signatures = np.zeros(num_texts * size, np.uint64)
    hashes = shingles.hashes
    rates = shingles.weights
    text_idx = offsets_to_row_indices(shingles.offsets)
    elapsed = np.zeros(len(hashes))
    max_times = np.full(num_texts, np.inf)
    drawn = 0
    while len(hashes):
        num_draws = min(_MOST_DRAWS, 1 + _ARRIVALS_AT_ONCE // len(hashes))
        bits = splitmix64(
            hashes
            + _GOLDEN_GAMMA
            * np.arange(drawn + 1, drawn + num_draws + 1, dtype="u8")[:, None]
        )
        times = np.log(((bits >> 24).view(np.int64) + 0.5) * 2.0**-40) / -rates
        times[0] += elapsed
        for draw in range(1, num_draws):
            times[draw] += times[draw - 1]
        slots = text_idx * size + ((bits.view(np.int64) & 0xFFFFFF) * size >> 24)
        np.minimum.at(min_times, slots.ravel(), times.ravel())
        is_min = min_times[slots] == times
        signatures[slots[is_min]] = np.broadcast_to(hashes, is_min.shape)[is_min]

        active_texts = text_idx[np.flatnonzero(np.diff(text_idx, prepend=-1))]
        max_times[active_texts] = min_times.reshape(num_texts, size)[active_texts].max(
            axis=1
        )
        active = np.flatnonzero(times[-1] < max_times[text_idx])
        hashes = hashes[active]
        rates = rates[active]
        text_idx = text_idx[active]
        elapsed = times[-1][active]
        drawn += num_draws
    return signatures.reshape(num_texts, size)


def probability_jaccard(left: Shingles, right: Shingles) -> float:
    """Compute the exact similarity of two texts (Moulton and Jiang, 2018) in O(n log n).

    It is the sum over shared shingles i of 1 / sum_j max(x_j / x_i, y_j / y_i). When sorted by
    y / x, the maximum is the first term up to i and the second after it. If no shingle repeats,
    this reduces to the standard Jaccard index.
    """
    _, left_idx, right_idx = np.intersect1d(
        left.hashes, right.hashes, True, return_indices=True
    )
    x = left.weights[left_idx]
    y = right.weights[right_idx]
    order = np.argsort(y / x, kind="stable")
    x, y = x[order], y[order]
    x_prefix_sum = left.weights.sum() - x.sum() + np.cumsum(x)
    y_suffix_sum = right.weights.sum() - np.cumsum(y)
    return float((1 / (x_prefix_sum / x + y_suffix_sum / y)).sum())
