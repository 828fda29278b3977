"""Test substring deduplication against a brute-force index of all sliding windows."""

from __future__ import annotations

import hashlib
import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinelake.llm import burrows_wheeler, queries
from kinelake.llm.substrings import remove_duplicate_substrings
from tests.builders import to_sorted_tuples
from tests.llm.corpus import (
    documents,
    normalize_rows,
    generate_prose,
    read_sample_rows,
    with_edge_case_rows,
)


def brute_force_substring_dedup(rows, min_length):
    encoded_docs = sorted(
        (doc_id, text.encode()) for doc_id, text in normalize_rows(rows)
    )
    first_doc_by_window, result = {}, []
    for doc_id, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (
                first_doc_by_window.setdefault(data[start : start + min_length], doc_id)
                < doc_id
            ):
                removal_mask[start : start + min_length] = b"x" * min_length
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        result.append((doc_id, len(data), spans, retained_bytes))
    return sorted(result)


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 97, 255]), max_size=80).map(bytes), st.integers(1, 20)
)
def test_lcp_array_is_exact_up_to_limit(data, limit):
    symbols = burrows_wheeler.to_terminated_symbols(np.frombuffer(data, np.uint8))
    suffix_array = burrows_wheeler.suffix_array(symbols)
    sorted_suffixes = sorted(data[start:] for start in range(len(data) + 1))
    assert [data[start:] for start in suffix_array] == sorted_suffixes
    expected = [
        min(len(commonprefix(pair)), limit)
        for pair in zip([b"", *sorted_suffixes], sorted_suffixes)
    ]
    bwt = symbols[suffix_array - 1]
    assert burrows_wheeler.bounded_lcp_array(bwt, limit).tolist() == expected


@pytest.mark.parametrize(
    "sizes",
    [{}, {"block_bytes": 20_000}, {"block_bytes": 20_000, "hot_count": 2}],
    ids=str,
)
def test_dedup_matches_brute_force_regardless_of_partitioning(spark, sizes):
    rng = random.Random(1)
    shared_text = generate_prose(300, "common")
    rows = [
        (
            rng.randrange(-50, 500),
            generate_prose(30, i) + shared_text[rng.randrange(900) :][: 30 + 2 * i],
        )
        for i in range(60)
    ]
    rows += [
        (600, shared_text),
        (601, shared_text),
        (602, "a" * 70_000),
        (603, "ab" * 99 + "a" * 50),
    ]
    rows += [
        (604, generate_prose(20_000, "long")),
        (605, generate_prose(20_000, "long")[777:] + " tail"),
    ]
    rows = with_edge_case_rows(rows)
    assert to_sorted_tuples(
        remove_duplicate_substrings(documents(spark, rows), **sizes)
    ) == brute_force_substring_dedup(rows, 50)


@pytest.mark.parametrize("length", [1, 7, 100])
def test_custom_match_lengths_on_small_alphabet(spark, length):
    rng = random.Random(length)
    rows = [
        (i, "".join(rng.choices("aé", [30, 1], k=rng.randrange(400))))
        for i in range(40)
    ]
    result_df = remove_duplicate_substrings(
        documents(spark, rows), length, block_bytes=2_000, hot_count=30
    )
    assert to_sorted_tuples(result_df) == brute_force_substring_dedup(rows, length)


def test_match_requires_min_length_within_single_earlier_document(spark):
    text = generate_prose(40, 0).encode("ascii", "ignore").decode()
    rows = [
        (1, text[:30]),
        (2, text[30:79]),
        (3, text[:100] * 2),
        (4, text[:49]),
        (5, text[:50]),
    ]
    spans = to_sorted_tuples(
        remove_duplicate_substrings(documents(spark, rows)), "doc_id", "spans"
    )
    assert spans == [(1, []), (2, []), (3, []), (4, []), (5, [(0, 50)])]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]], ids=str)
def test_dedup_handles_empty_and_null_input(spark, rows):
    assert to_sorted_tuples(
        remove_duplicate_substrings(documents(spark, rows))
    ) == brute_force_substring_dedup(rows, 50)


def test_query_matches_brute_force_and_shuffles_texts_once(spark, small_dir, capsys):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_substring_dedup(
            read_sample_rows(small_dir, "documents", "doc_id", "text"), 50
        )
    ]
    result_df = queries.repeated_passages(spark, small_dir)
    assert to_sorted_tuples(result_df) == expected
    result_df.explain()
    assert capsys.readouterr().out.split("Initial Plan")[0].count("FileScan") == 1
