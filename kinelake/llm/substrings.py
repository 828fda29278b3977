"""Exact substring deduplication: remove every passage that also occurs in an earlier document.

A *window* is a substring of the minimum length. Its *anchor* (minimizer) is the smallest hash among
its substrings of about half that length, so equal windows have equal anchors. A *segment* is a run
of windows with the same anchor. Documents are partitioned into blocks and anchors into shards, both
of bounded size so the job scales to any corpus. Four shuffles exchange data between them:

1. Blocks count their anchors.
2. Shards return to each block its anchors that occur more than once in the corpus.
3. Blocks send the deduplicated segments of those anchors, each with its smallest document id.
4. Shards index them with a Burrows-Wheeler transform and flag windows found in an earlier document.

To limit skew, the windows of a hot (very frequent) anchor are shuffled individually by their own
hash. A shard therefore receives at most one copy of a passage per block, however many documents
contain it. Each shuffled row packs all data for one (block, shard) pair into arrays.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from kinelake.llm import arrays
from kinelake.llm.burrows_wheeler import window_equivalence_classes
from kinelake.llm.frames import (
    Columns,
    assign_partitions,
    select_id_and_text,
    map_cogroups,
    map_groups,
    required_partitions,
)

# A segment's duplicate mask (the "verdicts" column) is a 32-bit integer with one bit per window.
_MAX_SEGMENT_WINDOWS = 31
# Batch sizes for hashing and indexing, chosen to keep the working arrays in the CPU cache.
_HASH_BATCH_BYTES = 1 << 15
_INDEX_BATCH_SEGMENTS = 1 << 11

_ANCHOR_COUNTS_SCHEMA = "shard int, block int, anchors array<int>, counts array<int>"
_SHARED_ANCHORS_SCHEMA = "shard int, block int, shared array<int>, hot array<int>"
_SEGMENTS_SCHEMA = "shard int, block int, anchors array<int>, owners array<long>, sizes array<int>, bytes binary"
_DUPLICATE_MASKS_SCHEMA = "shard int, block int, verdicts array<int>"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


@dataclass(frozen=True)
class _ShardLayout:
    length: int
    n_shards: int
    hot_count: int

    def addresses(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to addresses: shard id in the high 32 bits, shard-local key in the low 32."""
        return (hashes >> 32) % self.n_shards << 32 | hashes & 0xFFFFFFFF


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = 50,
    *,
    block_bytes: int = 6 << 20,
    hot_count: int = 20_000,
) -> DataFrame:
    """Remove substrings of at least ``min_length`` bytes that also occur in a smaller ``doc_id``.

    Returns, per input row, ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (UTF-8 offsets,
    end exclusive) and the ``kept`` bytes, which can begin or end inside a character. Matches never
    cross document boundaries and are computed on the original input. Nothing is removed from null,
    empty or shorter texts. Rows with the same id are all returned and are not deduplicated against
    each other. A text is never split across tasks. ``block_bytes`` and ``hot_count`` control task
    size and don't affect the result.

    Rows with a null id and extra columns are ignored. Empty input produces an empty result.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive.")
    n_blocks = required_partitions(
        docs.agg(F.sum(octet_length("text"))).first()[0], block_bytes
    )
    layout = _ShardLayout(min_length, n_blocks, hot_count)
    partitioned = assign_partitions(select_id_and_text(docs), n_blocks, "doc_id")

    def select_blocks() -> DataFrame:
        """Project fresh columns, as each use needs its own. Spark shuffles the texts only once."""
        return partitioned.select(col("part").alias("block"), "row.*")

    anchor_counts = map_groups(
        select_blocks(),
        ["block"],
        partial(_count_anchors, layout),
        _ANCHOR_COUNTS_SCHEMA,
    )
    shared = map_groups(
        anchor_counts,
        ["shard"],
        partial(_find_shared_anchors, layout),
        _SHARED_ANCHORS_SCHEMA,
    )
    segments = map_cogroups(
        select_blocks(),
        shared,
        ["block"],
        partial(_emit_segments, layout),
        _SEGMENTS_SCHEMA,
    )
    masks = map_groups(
        segments,
        ["shard"],
        partial(_find_shard_duplicates, layout),
        _DUPLICATE_MASKS_SCHEMA,
    )
    replies = shared.unionByName(masks, allowMissingColumns=True)
    return map_cogroups(
        select_blocks(),
        replies,
        ["block"],
        partial(_remove_duplicate_spans, layout),
        _RESULT_SCHEMA,
    )


class _Segments(NamedTuple):
    """Runs of consecutive windows in a block, ordered by start offset."""

    starts: np.ndarray
    n_windows: np.ndarray
    addresses: np.ndarray

    def take(self, indices: np.ndarray) -> _Segments:
        return _Segments(*(column[indices] for column in self))

    def split(self, max_windows: np.ndarray) -> tuple[_Segments, np.ndarray]:
        """Return pieces of at most ``max_windows`` windows, and each piece's parent segment index."""
        n_pieces = -(-self.n_windows // max_windows)
        parents = arrays.element_row_indices(n_pieces)
        offsets = arrays.concat_ranges(0, n_pieces) * max_windows[parents]
        starts, n_windows, addresses = self.take(parents)
        n_windows = np.minimum(n_windows - offsets, max_windows[parents])
        return _Segments(starts + offsets, n_windows, addresses), parents


class _Block:
    """A block's concatenated texts, sorted so that the result doesn't depend on input order."""

    def __init__(self, layout: _ShardLayout, rows: pa.Table):
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.layout = layout
        self.number = rows["block"][0].as_py()
        self.doc_ids = rows["doc_id"].to_numpy()
        self.data, self.bounds = arrays.flatten_binary(rows["text"])

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def owners(self, segments: _Segments) -> np.ndarray:
        return self.doc_ids[self.rows_at(segments.starts)]

    def segments(self) -> _Segments:
        """Return segments that cover every window of every text exactly once."""
        length = self.layout.length
        n_windows = max(len(self.data) - length + 1, 0)
        is_start = np.zeros(len(self.data) + 1, bool)
        is_start[self.bounds] = is_start[
            np.maximum(self.bounds - length + 1, 0).clip(max=n_windows)
        ] = True
        anchors = [np.empty(0, np.uint64)]
        for start in range(0, n_windows, _HASH_BATCH_BYTES):
            batch_anchors = _window_anchors(
                self.data[start : start + _HASH_BATCH_BYTES + length], length
            )
            is_start[start + 1 : start + len(batch_anchors)] |= (
                batch_anchors[1:] != batch_anchors[:-1]
            )
            batch_anchors = batch_anchors[:_HASH_BATCH_BYTES]
            anchors.append(
                batch_anchors.compress(is_start[start : start + len(batch_anchors)])
            )
        starts = np.flatnonzero(is_start[:n_windows])
        addresses = self.layout.addresses(arrays.mix64(np.concatenate(anchors)))
        runs = _Segments(starts, np.diff(starts, append=n_windows), addresses)
        text_ends = np.repeat(
            self.bounds[1:], np.diff(np.searchsorted(starts, self.bounds))
        )
        runs = runs.take(np.flatnonzero(starts + length <= text_ends))
        return runs.split(np.full(len(runs.starts), _MAX_SEGMENT_WINDOWS))[0]

    def bytes_of(self, segments: _Segments) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated bytes of the given segments, and their bounds."""
        sizes = segments.n_windows + self.layout.length - 1
        width = sizes.max(initial=1)
        padded = sliding_window_view(np.pad(self.data, (0, width)), width)[
            segments.starts
        ]
        in_segment = np.arange(width, dtype=np.int32) < sizes.astype(np.int32)[:, None]
        return padded[in_segment], arrays.sizes_to_bounds(sizes)

    def envelopes(self, addresses: np.ndarray) -> tuple[Columns, np.ndarray]:
        """Group sorted addresses into one row per shard. Return the columns and row bounds."""
        bounds = arrays.run_bounds(addresses >> 32)
        columns = {
            "shard": addresses[bounds[:-1]] >> 32,
            "block": np.full(len(bounds) - 1, self.number),
            "anchors": arrays.to_list_array(addresses.astype(np.int32), bounds),
        }
        return columns, bounds


class _SegmentGroups:
    """A block's segments grouped by content. The first of each group is its representative."""

    def __init__(self, block: _Block, segments: _Segments):
        encoded = arrays.to_binary_array(*block.bytes_of(segments)).dictionary_encode()
        self._groups = encoded.indices.to_numpy()
        first_indices = arrays.run_bounds(np.maximum.accumulate(self._groups))[:-1]
        doc_ids = block.owners(segments)
        is_duplicate = doc_ids > doc_ids[first_indices][self._groups]
        self._known = np.where(is_duplicate, (1 << segments.n_windows) - 1, 0)
        self.distinct = segments.take(first_indices)

    def spread(self, masks: np.ndarray) -> np.ndarray:
        """Expand the duplicate masks of the distinct segments to all segments."""
        return masks[self._groups] | self._known


class _SegmentLookup:
    """Selects the segments a block sends to the shards, and decodes the returned masks."""

    def __init__(self, block: _Block, replies: pa.Table):
        all_segments = block.segments()
        shared_indices, _ = arrays.find_sorted(
            _extract_addresses(replies, "shared"), all_segments.addresses
        )
        self._segments = all_segments.take(shared_indices)
        self._segment_copies = _SegmentGroups(block, self._segments)

        distinct = self._segment_copies.distinct
        is_hot = np.isin(distinct.addresses, _extract_addresses(replies, "hot"))
        pieces, self._parents = distinct.split(
            np.where(is_hot, 1, _MAX_SEGMENT_WINDOWS)
        )
        self._skips = pieces.starts - distinct.starts[self._parents]
        hot_indices = np.flatnonzero(is_hot[self._parents])
        sizes = np.full(len(hot_indices), block.layout.length)
        window_hashes = arrays.hash_spans(block.data, pieces.starts[hot_indices], sizes)
        pieces.addresses[hot_indices] = block.layout.addresses(window_hashes)

        self._piece_copies = _SegmentGroups(block, pieces)
        self._order = np.argsort(self._piece_copies.distinct.addresses, kind="stable")
        self.asked = self._piece_copies.distinct.take(self._order)

    def repeated_windows(self, masks: np.ndarray) -> np.ndarray:
        """Return the sorted start offsets of the windows that occur in an earlier document."""
        piece_masks = np.empty(len(self._order), np.int64)
        piece_masks[self._order] = masks
        shifted_masks = self._piece_copies.spread(piece_masks) << self._skips
        segment_masks = arrays.row_sums(
            shifted_masks, arrays.run_bounds(self._parents), np.int64
        )
        mask_bytes = (
            self._segment_copies.spread(segment_masks).astype("<u4").view(np.uint8)
        )
        bit_indices = np.flatnonzero(
            np.unpackbits(mask_bytes, bitorder="little").view(bool)
        )
        return self._segments.starts[bit_indices >> 5] + (bit_indices & 31)


def _window_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Compute each window's anchor as a sliding minimum, doubling its width on each pass."""
    ngram_size = max(length // 2, 1)
    min_hashes = arrays.hash_windows(data, ngram_size)
    width = 1
    target_width = length - ngram_size + 1
    while width < target_width:
        step = min(width, target_width - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width += step
    return min_hashes


def _extract_addresses(replies: pa.Table, column: str) -> np.ndarray:
    replies = replies.filter(replies[column].is_valid())
    local_keys, bounds = arrays.flatten_list(replies[column])
    shards = np.repeat(replies["shard"].to_numpy(), np.diff(bounds))
    return np.sort(shards.astype(np.uint64) << 32 | local_keys.view(np.uint32))


def _count_anchors(layout: _ShardLayout, rows: pa.Table) -> Columns:
    block = _Block(layout, rows)
    addresses, counts = np.unique(block.segments().addresses, return_counts=True)
    columns, bounds = block.envelopes(addresses)
    return {**columns, "counts": arrays.to_list_array(counts, bounds)}


def _find_shared_anchors(layout: _ShardLayout, census: pa.Table) -> Columns:
    anchors, bounds = arrays.flatten_list(census["anchors"])
    group_ids = np.unique(anchors, return_inverse=True)[1]
    total_counts = np.bincount(group_ids, arrays.flatten_list(census["counts"])[0])[
        group_ids
    ]

    def select_anchors_above(threshold: int) -> pa.Array:
        indices = np.flatnonzero(total_counts > threshold)
        return arrays.to_list_array(anchors[indices], np.searchsorted(indices, bounds))

    return {
        "shard": census["shard"],
        "block": census["block"],
        "shared": select_anchors_above(1),
        "hot": select_anchors_above(layout.hot_count),
    }


def _emit_segments(layout: _ShardLayout, rows: pa.Table, replies: pa.Table) -> Columns:
    block = _Block(layout, rows)
    candidates = _SegmentLookup(block, replies).asked
    columns, bounds = block.envelopes(candidates.addresses)
    data, byte_bounds = block.bytes_of(candidates)
    # Segments overlap, so this is the largest shuffle. Spark's default codec barely compresses text.
    compressor = zstandard.ZstdCompressor(level=1)
    return {
        **columns,
        "owners": arrays.to_list_array(block.owners(candidates), bounds),
        "sizes": arrays.to_list_array(np.diff(byte_bounds), bounds),
        "bytes": [
            compressor.compress(data[start:end])
            for start, end in pairwise(byte_bounds[bounds])
        ],
    }


def _find_shard_duplicates(layout: _ShardLayout, received: pa.Table) -> Columns:
    anchors, bounds = arrays.flatten_list(received["anchors"])
    doc_ids = arrays.flatten_list(received["owners"])[0]
    data = b"".join(
        map(zstandard.ZstdDecompressor().decompress, received["bytes"].to_pylist())
    )
    sizes = arrays.flatten_list(received["sizes"])[0]
    segments = arrays.to_binary_array(
        np.frombuffer(data, np.uint8), arrays.sizes_to_bounds(sizes)
    )
    order = np.argsort(anchors)
    group_bounds = arrays.run_bounds(anchors[order])
    masks = np.empty(len(anchors), np.int32)
    for start, end in arrays.row_slices(group_bounds, _INDEX_BATCH_SEGMENTS):
        batch = order[group_bounds[start] : group_bounds[end]]
        masks[batch] = _compute_duplicate_masks(
            segments.take(batch), doc_ids[batch], layout.length
        )
    return {
        "shard": received["shard"],
        "block": received["block"],
        "verdicts": arrays.to_list_array(masks, bounds),
    }


def _compute_duplicate_masks(
    segments: pa.Array, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """Return a bitmask per segment of the windows that also occur in a smaller document id.

    ``segments`` must include all segments of each anchor in the batch.
    """
    encoded = segments.dictionary_encode()
    data, bounds = arrays.flatten_binary(encoded.dictionary)
    dict_indices = encoded.indices.to_numpy()
    n_windows = np.diff(bounds)[dict_indices] - length + 1
    classes = window_equivalence_classes(data, length)[
        arrays.concat_ranges(bounds[dict_indices], n_windows)
    ]
    window_doc_ids = np.repeat(doc_ids, n_windows)
    min_doc_ids = np.full(len(data) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, classes, window_doc_ids)
    bits = (min_doc_ids[classes] < window_doc_ids) << arrays.concat_ranges(0, n_windows)
    return arrays.row_sums(bits, arrays.sizes_to_bounds(n_windows), np.int64)


def _remove_duplicate_spans(
    layout: _ShardLayout, rows: pa.Table, replies: pa.Table
) -> Columns:
    block = _Block(layout, rows)
    mask_rows = replies.filter(replies["verdicts"].is_valid()).sort_by("shard")
    windows = _SegmentLookup(block, replies).repeated_windows(
        arrays.flatten_list(mask_rows["verdicts"])[0]
    )

    is_boundary = np.ones(len(windows) + 1, bool)
    is_boundary[1:-1] = np.diff(windows) > layout.length
    is_boundary[np.searchsorted(windows, block.bounds)] = True
    starts = windows[is_boundary[:-1]]
    ends = windows[is_boundary[1:]] + layout.length
    span_bounds = np.searchsorted(starts, block.bounds)
    text_starts = block.bounds[block.rows_at(starts)]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )

    run_lengths = np.diff(
        np.column_stack((starts, ends)).ravel(), prepend=0, append=len(block.data)
    )
    kept_bytes = block.data[
        np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    ]
    return {
        "doc_id": block.doc_ids,
        "n_bytes": np.diff(block.bounds),
        "spans": arrays.to_list_array(spans, span_bounds),
        "kept": arrays.to_binary_array(
            kept_bytes,
            block.bounds - arrays.sizes_to_bounds(ends - starts)[span_bounds],
        ),
    }
