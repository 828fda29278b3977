"""Tokenize a text column into words, represented as offsets and hashes instead of Python strings."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kinelake.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_bounds,
    flatten_binary,
    hash_spans,
    mix64,
    concat_ranges,
)

# Two-byte UTF-8 prefixes of Latin-1 symbols, general punctuation and CJK punctuation, as
# (lead byte, min second byte, max second byte, character length in bytes).
_MULTIBYTE_PUNCTUATION = (
    (0xC2, 0x80, 0xBF, 2),
    (0xE2, 0x80, 0x81, 3),
    (0xE3, 0x80, 0x80, 3),
)


def is_between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


def is_non_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != ord(" ")) & ~is_between(data, "\t", "\r")


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of letter and digit bytes. Non-ASCII counts as a letter, except punctuation."""
    mask = (
        is_between(data | 0x20, "a", "z") | is_between(data, "0", "9") | (data >= 0x80)
    )
    for lead_byte, low, high, length in _MULTIBYTE_PUNCTUATION:
        starts = np.flatnonzero(data == lead_byte)
        starts = starts[(data[starts + 1] >= low) & (data[starts + 1] <= high)]
        mask[starts[:, None] + np.arange(length)] = False
    return mask


class Words:
    """A batch of tokenized texts. Text ``i`` has the word indices ``bounds[i]:bounds[i + 1]``."""

    def __init__(
        self, data: np.ndarray, text_bounds: np.ndarray, word_mask: np.ndarray
    ):
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[text_bounds] = False
        self.data = data
        self.starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        self.sizes = np.flatnonzero(word_mask & ~continues_word[1:]) + 1 - self.starts
        self.bounds = np.searchsorted(self.starts, text_bounds)

    @classmethod
    def between_spaces(cls, texts: pa.Array | pa.ChunkedArray) -> Words:
        """Lowercase the texts and split them on whitespace, keeping punctuation."""
        data, bounds = flatten_binary(pc.utf8_lower(texts))
        return cls(data, bounds, is_non_whitespace(data))

    @classmethod
    def alphanumeric(cls, texts: pa.Array | pa.ChunkedArray) -> Words:
        """Lowercase the texts and split them into runs of letters and digits."""
        data, bounds = flatten_binary(pc.utf8_lower(texts))
        return cls(data, bounds, is_alphanumeric(data))

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.sizes)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and per-text bounds of all shingles (n-grams) of ``size`` words.

        A shorter text, even an empty one, yields a single shingle of all its words.
        """
        n_shingles = np.maximum(self.counts - size + 1, 1)
        padded_bounds = sizes_to_bounds(n_shingles + size - 1)
        padded = np.zeros(padded_bounds[-1] + size - 1, np.uint64)
        padded[concat_ranges(padded_bounds[:-1], self.counts)] = self.hashes
        rolling_hashes = np.zeros(padded_bounds[-1], np.uint64)
        for offset in range(size):
            rolling_hashes *= GOLDEN_RATIO_64
            rolling_hashes += padded[offset : offset + len(rolling_hashes)]
        return mix64(
            rolling_hashes[concat_ranges(padded_bounds[:-1], n_shingles)]
        ), sizes_to_bounds(n_shingles)
