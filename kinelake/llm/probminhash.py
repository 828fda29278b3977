"""Weighted shingles, their probability Jaccard similarity, and signatures that estimate it.

The signatures follow Ertl, "ProbMinHash: a class of locality-sensitive hash algorithms for the
(probability) Jaccard similarity" (2020), vectorized across the shingles of many texts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from kinelake.llm import arrays
from kinelake.llm.words import Words


class ShingleBags(NamedTuple):
    """The distinct shingles of each text in a batch, weighted by their frequency in that text."""

    shingles: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, shingle_words: int) -> ShingleBags:
        return cls(
            *arrays.value_counts_per_row(
                *Words.between_spaces(texts).shingles(shingle_words)
            )
        )


def compute_signatures(bags: ShingleBags, size: int) -> np.ndarray:
    """Compute a ProbMinHash signature of ``size`` registers for each bag.

    The chance that two bags match in a register equals their probability Jaccard similarity.

    Each shingle is a Poisson process with its weight as the rate and its hash as the seed. Each
    arrival goes to a random register, which keeps the shingle with the earliest arrival time. A
    process stops once it passes its bag's maximum register time, since it can no longer update
    any register.
    """
    n_bags = len(bags.bounds) - 1
    min_times = np.full(n_bags * size, np.inf)
    signatures = np.zeros(n_bags * size, np.uint64)
    shingles = bags.shingles
    mean_intervals = 1 / bags.weights
    bag_indices = arrays.element_row_indices(np.diff(bags.bounds))
    last_times = np.zeros(len(shingles))
    n_drawn = 0
    while len(shingles):
        # Grow the batch of draws, because the few shingles of a short text need many arrivals each.
        draws = np.arange(n_drawn, n_drawn + 1 + n_drawn // 3, dtype=np.uint64)
        bits = arrays.mix64(shingles + (draws * arrays.GOLDEN_RATIO_64)[:, None])
        uniform = ((bits >> 24).view(np.int64) + 0.5) * 2.0**-40
        times = last_times - np.cumsum(np.log(uniform), axis=0) * mean_intervals
        registers = bag_indices * size + ((bits & 0xFFFFFF) * size >> 24).view(np.int64)
        np.minimum.at(min_times, registers.ravel(), times.ravel())
        min_indices = np.flatnonzero(times == min_times[registers])
        signatures[registers.ravel()[min_indices]] = shingles[
            min_indices % len(shingles)
        ]

        stop_times = min_times.reshape(n_bags, size).max(axis=1)
        active = np.flatnonzero(times[-1] < stop_times[bag_indices])
        shingles = shingles[active]
        mean_intervals = mean_intervals[active]
        bag_indices = bag_indices[active]
        last_times = times[-1][active]
        n_drawn += len(draws)
    return signatures.reshape(n_bags, size)


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature, salted by position so bands don't share keys."""
    position_salts = (
        np.arange(signatures.shape[1], dtype=np.uint64) * arrays.GOLDEN_RATIO_64
    )
    hashes = arrays.mix64(signatures + position_salts)
    return hashes.reshape(len(hashes), n_bands, -1).sum(axis=2).view(np.int64)


def probability_jaccard(
    x: np.ndarray, y: np.ndarray, x_total: float, y_total: float
) -> float:
    """Return the sum of ``1 / sum_j max(x_j / x_i, y_j / y_i)`` over the common elements ``i``.

    ``x`` and ``y`` are the weights of the common elements, and the totals cover all elements. After
    sorting by ``x / y``, the maximum is the second term up to ``i`` and the first term after it, so
    the inner sum reduces to prefix sums.
    """
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    y_prefix_sums = y_total - y.sum() + np.cumsum(y)
    return float(np.sum(1 / ((x_total - np.cumsum(x)) / x + y_prefix_sums / y)))
