"""Tokenize documents and pack them into training sequences with little padding."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    lit,
    repeat,
    sort_array,
    unhex,
    when,
)
from tokenizers import Tokenizer

from kinelake.llm import arrays
from kinelake.llm.frames import (
    Columns,
    assign_partitions,
    select_id_and_text,
    map_chunks,
    map_groups,
    required_partitions,
    staged,
)
from kinelake.llm.words import is_between, is_non_whitespace

SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT_ID = 2

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_CACHE_BYTES = 48 << 20
_WORDS_PER_CALL = 500
_CHUNK_BYTES = 4 << 20
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def tokenize(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    max_length: int = SEQUENCE_LENGTH,
    end_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Encode each text, append ``end_id``, and split the ids into pieces of at most ``max_length``.

    Returns one row per piece with ``doc_id``, ``start``, ``length``, the document's ``doc_tokens``
    and the ``ids`` as bytes. Only documents longer than ``max_length`` are split. A null or empty
    text encodes to just ``end_id``, and duplicate rows produce duplicate pieces. The ``tokenizers``
    file is read on the driver and broadcast to the executors.

    Rows with a null id and extra columns are ignored. Empty input produces no pieces.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    tokenize_fn = partial(_tokenize_chunk, definition, max_length, end_id)
    return map_chunks(
        select_id_and_text(docs), tokenize_fn, _PIECES_SCHEMA, _CHUNK_BYTES
    )


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    *,
    group_size: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset`` using first-fit decreasing bin packing.

    ``pieces`` requires ``doc_id``, ``start`` and ``length``. Other columns pass through, except
    that an existing ``sequence_id`` or ``offset`` is overwritten. Pieces are randomly assigned to
    groups of about ``group_size``, and each group is packed independently. Ties on length are
    broken by id and start, so the result doesn't depend on partitioning. Sequence ids are unique
    but not consecutive.
    """
    pieces = staged(pieces.drop("sequence_id", "offset"), "pieces")
    n_groups = required_partitions(pieces.count(), group_size)
    grouped = assign_partitions(pieces, n_groups, lit(seed), "doc_id", "start").toDF(
        "group", "piece"
    )
    grouped = grouped.repartitionById(n_groups, col("group"))
    schema = f"piece struct<{pieces.schema.toDDL()}>, sequence_id long, offset long"
    packed = map_groups(
        grouped, ["group"], partial(_pack_group, capacity, n_groups), schema
    )
    return packed.select("piece.*", "sequence_id", "offset")


def assemble_sequences(
    packed: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into one row per sequence.

    Returns ``sequence_id``, ``n_tokens``, the pieces' ``offsets`` and ``ids``. A sequence is padded
    to ``capacity`` unless its length is a power of two.
    """
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list("offset")).alias("offsets"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )
    n_pads = when(bit_count("n_tokens") == 1, 0).otherwise(capacity - col("n_tokens"))
    pad_hex = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex())
    return sequences.withColumn(
        "ids", concat("ids", unhex(repeat(pad_hex, n_pads.cast("int"))))
    )


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each length to the first bin that fits it, and return the bin indices and offsets.

    The bins are the leaves of a tournament tree in which each node stores the maximum free space
    in its subtree.
    """
    n_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free_space = [capacity] * (2 * n_leaves)
    bins, offsets = [], []
    for length in lengths:
        if length > capacity:
            raise ValueError(
                f"A piece of {length} tokens can't fit a sequence of {capacity}."
            )
        node = 1
        while node < n_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins.append(node - n_leaves)
        offsets.append(capacity - free_space[node])
        free_space[node] -= length
        while node > 1 and free_space[node // 2] != (
            max_free := max(free_space[node], free_space[node ^ 1])
        ):
            node //= 2
            free_space[node] = max_free
    return bins, offsets


def _pack_group(capacity: int, n_groups: int, group: pa.Table) -> Columns:
    sort_keys = [
        ("length", "descending"),
        ("doc_id", "ascending"),
        ("start", "ascending"),
    ]
    pieces = group["piece"].combine_chunks()
    pieces = pieces.take(pc.sort_indices(pieces, sort_keys))
    bins, offsets = first_fit(pieces.field("length").to_pylist(), capacity)
    sequence_ids = np.array(bins) * n_groups + group["group"][0].as_py()
    return {"piece": pieces, "sequence_id": sequence_ids, "offset": offsets}


def _tokenize_chunk(
    definition: Broadcast[str], max_length: int, end_id: int, chunk: pa.RecordBatch
) -> Columns:
    data, byte_bounds = _get_encoder(definition.value).encode(chunk["text"])
    bounds = byte_bounds // TOKEN_ID_DTYPE.itemsize
    ids = np.insert(data.view(TOKEN_ID_DTYPE), bounds[1:], end_id)
    doc_tokens = np.diff(bounds) + 1
    n_pieces = -(-doc_tokens // max_length)
    row_indices = arrays.element_row_indices(n_pieces)
    starts = arrays.concat_ranges(0, n_pieces) * max_length
    lengths = np.minimum(doc_tokens[row_indices] - starts, max_length)
    return {
        "doc_id": chunk["doc_id"].take(row_indices),
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_tokens[row_indices],
        "ids": arrays.to_binary_array(
            ids.view(np.uint8),
            arrays.sizes_to_bounds(lengths) * TOKEN_ID_DTYPE.itemsize,
        ),
    }


def _pretokenize(texts: pa.Array) -> pa.Array:
    """Split each text into words, normalized to reduce the number of distinct forms.

    A leading ASCII capital followed by a lowercase letter is lowercased, and a period or comma
    after a lowercase letter starts a new word.
    """
    data, bounds = arrays.flatten_binary(texts)
    prev_bytes = np.roll(data, 1)
    next_bytes = np.roll(data, -1)
    is_capital = (
        is_between(data, "A", "Z")
        & ~is_non_whitespace(prev_bytes)
        & is_between(next_bytes, "a", "z")
    )
    split_points = np.flatnonzero(
        ((data == ord(".")) | (data == ord(","))) & is_between(prev_bytes, "a", "z")
    )
    spaced = np.insert(data | is_capital.view(np.uint8) * 0x20, split_points, ord(" "))
    normalized = arrays.to_binary_array(
        spaced, bounds + np.searchsorted(split_points, bounds)
    )
    return pc.ascii_split_whitespace(normalized.view(pa.large_string()))


class _CachingEncoder:
    """Tokenizer that caches ids per word if ``_pretokenize`` preserves the ids of a probe text."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = " One  of\tthe 2\r\nWords, it's\vsaid.\f" + " ".join(added_tokens)
        words = _pretokenize(pa.array([probe]))[0].as_py()
        self._by_word = self._encode_text(probe) == b"".join(
            map(self._encode_text, words)
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of ``texts`` as a flat byte buffer, with per-text byte bounds."""
        if not self._by_word:
            return arrays.flatten_binary(
                pa.array(map(self._encode_text, texts.to_pylist()))
            )
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        word_lists = _pretokenize(texts)
        words = word_lists.flatten().dictionary_encode()
        slots = self._slots_of(words.dictionary.cast(pa.string()))
        data, bounds = arrays.flatten_binary(self._ids.take(slots).take(words.indices))
        return data, bounds[word_lists.offsets.to_numpy()]

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())
        self._sorted_hashes, self._sorted_slots = np.empty(0, np.uint64), np.empty(
            0, np.int32
        )

    def _slots_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache slot of each word, inserting cache misses. Words must be distinct."""
        data, bounds = arrays.flatten_binary(words)
        hashes = arrays.hash_spans(data, bounds[:-1], np.diff(bounds))
        order = np.argsort(hashes)
        hits, hit_slots = arrays.find_sorted(self._sorted_hashes, hashes[order])
        hits = order[hits]
        hit_slots = self._sorted_slots[hit_slots]
        slots = np.full(len(words), -1)
        slots[hits] = np.where(
            pc.equal(self._words.take(hit_slots), words.take(hits)), hit_slots, -1
        )

        misses = order[slots[order] < 0]
        slots[misses] = len(self._words) + np.arange(len(misses))
        insert_positions = np.searchsorted(self._sorted_hashes, hashes[misses])
        self._sorted_hashes = np.insert(
            self._sorted_hashes, insert_positions, hashes[misses]
        )
        self._sorted_slots = np.insert(
            self._sorted_slots, insert_positions, slots[misses]
        )
        batches = [
            words.take(misses[i:][:_WORDS_PER_CALL])
            for i in range(0, len(misses), _WORDS_PER_CALL)
        ]
        self._words = pa.concat_arrays([self._words, *batches])
        self._ids = pa.concat_arrays([self._ids, *map(self._encode_words, batches)])
        return slots

    def _encode_text(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, TOKEN_ID_DTYPE).tobytes()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        encoding = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        data = np.array(encoding.ids, TOKEN_ID_DTYPE).view(np.uint8)
        bounds = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return arrays.to_binary_array(data, bounds * TOKEN_ID_DTYPE.itemsize).cast(
            pa.binary()
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    """Return the Python worker's shared encoder, so its word cache is reused across tasks."""
    return _CachingEncoder(definition)
