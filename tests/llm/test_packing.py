"""Test tokenization against the plain tokenizer, and bin packing against a linear search."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kinelake.llm import packing, queries
from tests.builders import to_sorted_tuples
from tests.llm.corpus import (
    documents,
    normalize_rows,
    generate_prose,
    read_sample_rows,
    table,
    with_edge_case_rows,
)


def reference_chunks(rows, tokenizer_path, max_length):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    chunks = []
    for doc_id, text in normalize_rows(rows):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        for start in range(0, len(ids), max_length):
            chunk = ids[start : start + max_length]
            chunks.append((doc_id, start, len(chunk), len(ids), chunk.tobytes()))
    return sorted(chunks)


def checked_sequence_lengths(packed_df):
    """Return the token count of each sequence, asserting that its chunks are contiguous."""
    sequence_lengths = {}
    for sequence_id, offset, length in to_sorted_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths.get(sequence_id, 0)
        sequence_lengths[sequence_id] = offset + length
    return list(sequence_lengths.values())


@given(st.lists(st.integers(1, 20), max_size=70))
def test_first_fit_matches_linear_search(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + length <= 20)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert list(zip(*packing.first_fit(lengths, 20))) == expected


def test_first_fit_rejects_oversized_chunk():
    with pytest.raises(ValueError, match="can't fit"):
        packing.first_fit([21], 20)


@pytest.mark.parametrize("name", [queries.TOKENIZER_NAME, "byte_bpe_50k.json"])
def test_chunk_token_ids_match_full_text_tokenization(spark, name):
    rng = random.Random(0)
    fragments = [
        *" \n\t\r\v\f\x1c\x85\xa0\u2003\u0301.,'Σİ7é😀",
        "'s",
        "word",
        "<|endoftext|>",
        "ΟΣ",
    ]
    fragments += ["Word", "J\u030c", "'S", "<|Endoftext|>"]
    rows = [(i, "".join(rng.choices(fragments, k=40))) for i in range(300)]
    rows = with_edge_case_rows(
        [*rows, (1000, generate_prose(30_000, 0)), (1001, "ab" * 20_000)]
    )
    tokenizer_path = queries.tokenizer_file().replace(queries.TOKENIZER_NAME, name)
    chunks_df = packing.tokenize(documents(spark, rows), tokenizer_path, max_length=512)
    assert to_sorted_tuples(chunks_df) == reference_chunks(rows, tokenizer_path, 512)


def test_packing_is_dense_and_independent_of_partitioning(spark):
    rng = random.Random(1)
    rows = [(i, 0, rng.randint(1, 70)) for i in range(3000)] + [(7, 0, 100)] * 2
    chunks_df = table(spark, rows, "doc_id long, start long, length long")
    packed_df = packing.pack(chunks_df, 100, group_size=500)
    sequence_lengths = checked_sequence_lengths(packed_df)
    assert max(sequence_lengths) == 100 and np.mean(sequence_lengths) > 98
    assert to_sorted_tuples(packed_df, *chunks_df.columns) == to_sorted_tuples(
        chunks_df
    )
    assert to_sorted_tuples(
        packing.pack(packed_df.repartition(5), 100, group_size=500)
    ) == to_sorted_tuples(packed_df)


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    def encode_ids(*token_ids):
        return np.array(token_ids, "<u4").tobytes()

    rows = [
        (0, 2, 1, encode_ids(5)),
        (0, 0, 2, encode_ids(8, 9)),
        (1, 0, 2, encode_ids(3, 4)),
    ]
    packed_df = table(
        spark, rows, "sequence_id long, offset long, length long, ids binary"
    )
    assert to_sorted_tuples(packing.assemble_sequences(packed_df, 5, pad_id=1)) == [
        (0, 3, [0, 2], encode_ids(8, 9, 5, 1, 1)),
        (1, 2, [0], encode_ids(3, 4)),
    ]


def test_empty_input_returns_no_chunks(spark):
    assert packing.pack(
        packing.tokenize(documents(spark, []), queries.tokenizer_file())
    ).isEmpty()


def test_query_packs_every_token_once_with_minimal_padding(spark, small_dir):
    rows = read_sample_rows(small_dir, "documents", "doc_id", "text")
    expected_chunks = reference_chunks(rows, queries.tokenizer_file(), 4096)
    packed_df = queries.packed_sequences(spark, small_dir)
    actual = to_sorted_tuples(
        packed_df, "doc_id", "start", "length", "doc_tokens", "ids_crc32"
    )
    assert actual == [
        (*metadata, zlib.crc32(ids)) for *metadata, ids in expected_chunks
    ]
    sequence_lengths = checked_sequence_lengths(packed_df)
    assert (
        max(sequence_lengths) == 4096
        and len(sequence_lengths) <= sum(sequence_lengths) // 4096 + 2
    )
