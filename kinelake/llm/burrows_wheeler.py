"""Find equal substrings of a given length with a Burrows-Wheeler transform (BWT).

Longest common prefix (LCP) values are computed breadth first, as in Beller, Gog, Ohlebusch and
Schnattinger, "Computing the longest common prefix array based on the Burrows-Wheeler transform"
(2013). They are produced in increasing order, so the search can stop at the target length.
"""

from __future__ import annotations

import numpy as np

from kinelake.llm.arrays import concat_ranges

_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 7


def window_equivalence_classes(data: np.ndarray, length: int) -> np.ndarray:
    """Return a class id per position. Two ids are equal iff the next ``length`` bytes match."""
    symbols = to_terminated_symbols(data)
    suffixes = suffix_array(symbols)
    lcp = bounded_lcp_array(symbols[suffixes - 1], length)
    classes = np.empty(len(symbols), np.int64)
    classes[suffixes] = np.cumsum(lcp < length) - 1
    return classes[:-1]


def to_terminated_symbols(data: np.ndarray) -> np.ndarray:
    """Map bytes to the symbols 1 to 256 and append the terminator 0."""
    return np.append(data.astype(np.uint16) + 1, np.uint16(0))


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes still tied."""
    size = len(symbols)
    keys = np.zeros(size, np.int64)
    for offset in range(_SYMBOLS_PER_KEY):
        keys <<= _SYMBOL_BITS
        keys[: max(size - offset, 0)] |= symbols[offset:]
    suffixes = np.arange(size)
    slots = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied, depth = suffixes.copy(), _SYMBOLS_PER_KEY
    while len(slots):
        order = np.argsort(keys)
        keys, tied = keys[order], tied[order]
        is_boundary = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        suffixes[slots] = tied
        ranks[tied] = np.maximum.accumulate(slots * is_boundary[:-1])
        still_tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        slots, tied = slots[still_tied], tied[still_tied]
        keys = ranks[tied] * size + ranks[tied + depth]
        depth *= 2
    return suffixes


def bounded_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``limit``.

    Level ``d`` holds the suffix intervals of strings of length ``d``. Each interval is extended
    backwards by every symbol in its BWT range. An extension that ends at an unvisited boundary
    sets the LCP value there to ``d``, and only those extensions advance to the next level.
    """
    size = len(bwt)
    by_symbol = np.argsort(bwt, kind="stable")
    same_symbol = bwt[by_symbol[1:]] == bwt[by_symbol[:-1]]
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[by_symbol] = np.arange(size)
    prev_occurrence[by_symbol] = np.append(
        -1, np.where(same_symbol, by_symbol[:-1], -1)
    )
    next_occurrence[by_symbol] = np.append(
        np.where(same_symbol, by_symbol[1:], size), size
    )

    lcp = np.full(size + 1, limit, np.int32)
    lcp[[0, size]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for depth in range(limit):
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        first_rows = rows.compress(prev_occurrence[rows] < np.repeat(starts, widths))
        last_rows = rows.compress(next_occurrence[rows] >= np.repeat(ends, widths))
        # Intervals within a level are disjoint, so sorting starts and ends separately aligns them.
        starts = np.sort(lf_mapping[first_rows])
        ends = np.sort(lf_mapping[last_rows]) + 1
        unvisited = np.flatnonzero(lcp.take(ends) == limit)
        starts, ends = starts[unvisited], ends[unvisited]
        lcp[ends] = depth
    return lcp[:-1]
