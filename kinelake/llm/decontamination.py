"""Find documents that contain a benchmark item, allowing for a few word-level edits.

Each sliding window of an item's length is embedded with the random walk of Chakraborty, Goldenberg
and Koucky (2016), which maps a small edit distance to a small Hamming distance. Sampled positions
of the embedding form a locality-sensitive hash (LSH) key. Windows that share a key with an item in
any repetition are candidates, which are then verified by exact edit distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from kinelake.llm import arrays
from kinelake.llm.frames import (
    Columns,
    select_id_and_text,
    map_chunks,
    hash_partition_id,
    required_partitions,
    clean_text,
    exclude_doc_ids,
)
from kinelake.llm.words import Words
from kinelake.runtime import new_temp_path

# Calibration limits: random items to simulate, and repetitions before a tolerance is rejected.
_SIMULATION_TRIALS = 2000
_MAX_REPETITIONS = 4096
# Total number of words, across all windows, to embed per batch.
_EMBEDDING_BATCH_WORDS = 1 << 15
_MATCHES_SCHEMA = "doc_id long, item_id long, edits int"


@dataclass(frozen=True)
class MatchTolerance:
    """The maximum edit distance for a match, and the target recall at that distance."""

    edit_rate: float = 0.15
    max_edits: int = 12
    recall: float = 0.99
    sampled_positions: int = 6

    def edits(self, n_words: int) -> int:
        """Return the maximum word-level edit distance allowed for an item of ``n_words`` words."""
        return min(int(n_words * self.edit_rate), self.max_edits)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    *,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return one row per matching ``doc_id`` and ``item_id``, with the minimum word ``edits``.

    Matching ignores case and punctuation, and exact matches are always found. Texts and items
    without words never match, and duplicate rows count once. The benchmark is broadcast one block
    of about ``block_bytes`` at a time, and the documents are scanned once per block. Document text
    is never shuffled.

    Null text is treated as empty, long text is not truncated, and identical items are reported
    separately. Rows with a null id and extra columns are ignored. The result is empty if either
    input is empty.
    """
    items = benchmark.filter(col("item_id").isNotNull())
    items = items.select(
        col("item_id").cast("long"), clean_text().alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + 8)).first()[0]
    n_blocks = required_partitions(total_bytes, block_bytes)

    spark = docs.sparkSession
    output_path = new_temp_path(spark, "matches")
    for block_id in range(n_blocks):
        block_items = items.filter(
            hash_partition_id(n_blocks, "item_id", "text") == block_id
        ).toArrow()
        index = spark.sparkContext.broadcast(_BenchmarkIndex(block_items, tolerance))
        try:
            block_matches = map_chunks(
                select_id_and_text(docs), partial(_match_chunk, index), _MATCHES_SCHEMA
            )
            block_matches.write.parquet(output_path, mode="append")
        finally:
            index.destroy()
    matches = spark.read.schema(_MATCHES_SCHEMA).parquet(output_path)
    return matches.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns."""
    return exclude_doc_ids(docs, find_contamination(docs, benchmark, tolerance))


def embedding_keys(
    windows: np.ndarray, n_repetitions: int, n_sampled: int
) -> np.ndarray:
    """Hash sampled embedding positions into an LSH key per row of word hashes and repetition.

    At each step the walk emits its current word, and advances if a random bit derived from the
    step and word is set. Two walks misaligned by an edit drift until they realign, and then stay
    aligned. Only the first ``2 * length`` steps are sampled, since most walks have ended by then.
    """
    n_windows, length = windows.shape
    random_ints = np.random.default_rng(length).integers(
        0, 1 << 63, (n_repetitions, 2, 2 * length)
    )
    multipliers = (2 * random_ints[:, 0] + 1).astype(np.uint64)
    is_sampled = random_ints[:, 1].argsort(axis=1) < n_sampled
    # The padding value 0 never sets the random bit, so a walk cannot advance past it.
    symbols = np.pad(windows, ((0, 0), (0, 1))).ravel()
    positions = np.tile(np.arange(n_windows) * (length + 1), (n_repetitions, 1))
    keys = np.repeat(multipliers[:, :1], n_windows, axis=1)
    step_hashes = np.empty_like(keys)
    for step in range(2 * length):
        symbols.take(positions, out=step_hashes, mode="clip")
        step_hashes *= multipliers[:, step, None]
        sampled_repetitions = np.flatnonzero(is_sampled[:, step])
        keys[sampled_repetitions] += step_hashes[sampled_repetitions]
        step_hashes >>= 63
        positions += step_hashes.view(np.int64)
    return keys.T


@cache
def repetitions_needed(length: int, tolerance: MatchTolerance) -> int:
    """Estimate the repetitions needed to reach the target recall at the maximum edit distance.

    The known distortion bounds are far too loose for this, so recall is measured on random items
    and must exceed the target by two standard errors. Raises ``ValueError`` if it is unreachable.
    """
    rng = np.random.default_rng(length)
    recall = tolerance.recall
    n_trials = min(_SIMULATION_TRIALS, math.ceil(_SIMULATION_TRIALS * 100 / length))
    margin = 2 * math.sqrt(n_trials * recall * (1 - recall))
    required_hits = min(math.ceil(n_trials * recall + margin), n_trials)
    items = rng.integers(1, 1 << 63, (n_trials, length), np.uint64)
    passages = np.array(
        [_apply_random_edits(item, tolerance.edits(length), rng) for item in items]
    )
    first_hits, n_repetitions = [], 1
    while len(first_hits) < required_hits:
        if n_repetitions > _MAX_REPETITIONS:
            raise ValueError(
                f"{tolerance} is out of reach for items of {length} words."
            )
        item_keys, passage_keys = (
            embedding_keys(windows, n_repetitions, tolerance.sampled_positions)
            for windows in (items, passages)
        )
        is_hit = (item_keys == passage_keys).any(axis=1)
        first_hits += (item_keys == passage_keys).argmax(axis=1)[is_hit].tolist()
        items, passages, n_repetitions = (
            items[~is_hit],
            passages[~is_hit],
            2 * n_repetitions,
        )
    return max(sorted(first_hits)[:required_hits], default=0) + 1


def min_passage_edit_distance(item: np.ndarray, words: np.ndarray) -> int:
    """Return the minimum edit distance between ``item`` and any contiguous span of ``words``."""
    offsets = np.arange(len(words) + 1)
    costs = np.zeros(len(offsets), np.int64)
    for word in item:
        next_costs = costs + 1
        np.minimum(next_costs[1:], costs[:-1] + (words != word), out=next_costs[1:])
        costs = np.minimum.accumulate(next_costs - offsets) + offsets
    return int(costs.min())


def _apply_random_edits(
    item: np.ndarray, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a randomly edited copy of ``item``, truncated or padded to its original length."""
    words = item.tolist()
    random_words = rng.integers(1, 1 << 63, 2 * n_edits).tolist()
    for edit_type, fraction in zip(
        rng.integers(3, size=n_edits), rng.random(n_edits), strict=True
    ):
        start = int(fraction * len(words))
        words[start : start + (edit_type > 0)] = (
            [random_words.pop()] if edit_type < 2 else []
        )
    return np.array((words + random_words)[: len(item)], np.uint64)


def _bigram_hashes(words: np.ndarray) -> np.ndarray:
    return words[..., :-1] * arrays.GOLDEN_RATIO_64 + words[..., 1:]


class _LengthGroup:
    """Benchmark items with the same word count, and their sorted LSH keys."""

    def __init__(
        self, item_ids: np.ndarray, words: np.ndarray, tolerance: MatchTolerance
    ):
        self.item_ids = item_ids
        self.words = words
        self.length = words.shape[1]
        self.max_edits = tolerance.edits(self.length)
        self.flag = np.uint64(1 << self.length % 64)
        self._embed = partial(
            embedding_keys,
            n_repetitions=repetitions_needed(self.length, tolerance),
            n_sampled=tolerance.sampled_positions,
        )
        keys = self._embed(words)
        order = np.argsort(keys, axis=None)
        self._keys = keys.ravel()[order]
        self._key_items = (order // keys.shape[1]).astype(np.int32)

    def possible_starts(self, bigram_positions: np.ndarray, n_words: int) -> np.ndarray:
        """Return candidate window starts, given where this group's bigrams occur in the text.

        Each edit removes at most two of an item's bigrams, so this filter has no false negatives.
        """
        min_bigrams = self.length - 1 - 2 * self.max_edits
        if min_bigrams <= 0:
            return np.arange(n_words)
        lows = np.maximum(bigram_positions[min_bigrams - 1 :] - self.length + 2, 0)
        highs = bigram_positions[: len(lows)]
        lows, highs = lows[lows <= highs], highs[lows <= highs]
        lows[1:] = np.maximum(lows[1:], highs[:-1] + 1)
        return arrays.concat_ranges(lows, highs + 1 - lows)

    def matches(
        self, words: Words, starts: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item id, edits) for each match found via the windows at ``starts``."""
        text_indices = np.searchsorted(words.bounds, starts, "right") - 1
        positions = starts[:, None] + np.arange(self.length)
        in_bounds = positions < words.bounds[text_indices + 1, None]
        keys = self._embed(words.hashes.take(positions, mode="clip") * in_bounds)
        hits, key_indices = arrays.find_sorted(self._keys, keys.ravel())
        n_items = (
            np.searchsorted(self._keys, self._keys[key_indices], "right") - key_indices
        )
        items = self._key_items[arrays.concat_ranges(key_indices, n_items)].astype(
            np.int64
        )
        windows = np.repeat(hits // keys.shape[1], n_items)
        items, windows = np.divmod(
            np.unique(items * len(starts) + windows), len(starts)
        )

        # Merge nearby windows of the same text and verify them as a single span.
        text_indices = text_indices[windows]
        starts = starts[windows]
        span_ids = np.cumsum(np.diff(starts, prepend=0) > self.length)
        bounds = arrays.run_bounds(items, text_indices, span_ids)
        for first, last in zip(bounds[:-1], bounds[1:] - 1, strict=True):
            item_index = items[first]
            text_index = text_indices[first]
            span_start = max(starts[first] - self.length, words.bounds[text_index])
            span_end = min(starts[last] + 2 * self.length, words.bounds[text_index + 1])
            edits = min_passage_edit_distance(
                self.words[item_index], words.hashes[span_start:span_end]
            )
            if edits <= self.max_edits:
                yield text_index, self.item_ids[item_index], edits


class _BenchmarkIndex:
    """Index of one benchmark block: items grouped by length, and a length bitmask per bigram."""

    def __init__(self, items: pa.Table, tolerance: MatchTolerance):
        words = Words.alphanumeric(items["text"])
        item_ids = items["item_id"].to_numpy()
        self.pairs = np.unique(_bigram_hashes(words.hashes))
        self.pair_flags = np.zeros(len(self.pairs), np.uint64)
        self.groups = []
        for length in np.unique(words.counts[words.counts > 0]).tolist():
            item_indices = np.flatnonzero(words.counts == length)
            item_words = words.hashes[
                words.bounds[item_indices, None] + np.arange(length)
            ]
            self.groups.append(
                group := _LengthGroup(item_ids[item_indices], item_words, tolerance)
            )
            self.pair_flags[
                np.searchsorted(self.pairs, _bigram_hashes(item_words))
            ] |= group.flag


def _match_chunk(index: Broadcast[_BenchmarkIndex], chunk: pa.RecordBatch) -> Columns:
    words = Words.alphanumeric(chunk["text"])
    positions, bigram_indices = arrays.find_sorted(
        index.value.pairs, _bigram_hashes(words.hashes)
    )
    flags = index.value.pair_flags[bigram_indices]
    matches = []
    for group in index.value.groups:
        starts = group.possible_starts(
            positions.compress(flags & group.flag > 0), len(words.hashes)
        )
        batch_size = math.ceil(_EMBEDDING_BATCH_WORDS / group.length)
        for offset in range(0, len(starts), batch_size):
            matches.extend(group.matches(words, starts[offset : offset + batch_size]))
    text_indices, item_ids, edits = np.array(matches, np.int64).reshape(-1, 3).T
    return {
        "doc_id": chunk["doc_id"].take(text_indices),
        "item_id": item_ids,
        "edits": edits,
    }
