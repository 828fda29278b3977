"""Test that exact and edited benchmark passages are detected and clean documents are not flagged."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from kinelake.llm import queries
from kinelake.llm.decontamination import (
    MatchTolerance,
    drop_contaminated,
    embedding_keys,
    find_contamination,
    min_passage_edit_distance,
    repetitions_needed,
)
from tests.builders import to_sorted_tuples
from tests.llm.corpus import (
    documents,
    generate_words,
    generate_prose,
    read_sample_rows,
    table,
    with_edge_case_rows,
)


def benchmark(spark, rows):
    return table(spark, rows, "item_id long, text string")


def tokenize_words(text):
    return re.findall(r"[^\W_]+", text.lower())


def reference_edit_distance(item, words):
    costs = [0] * (len(words) + 1)
    for item_word in item:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, word in enumerate(words):
            costs.append(
                min(
                    prev_costs[i] + (word != item_word),
                    prev_costs[i + 1] + 1,
                    costs[i] + 1,
                )
            )
    return min(costs)


def apply_random_edits(words, n_edits, rng):
    words = list(words)
    for _ in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[pos : pos + n_deleted] = [f"other{pos}"] * n_inserted
    return words


@given(*[st.lists(st.integers(0, 3), max_size=12)] * 2)
def test_vectorized_edit_distance_matches_reference(item, words):
    assert min_passage_edit_distance(
        np.array(item), np.array(words)
    ) == reference_edit_distance(item, words)


def test_keys_often_collide_for_shifted_window_and_never_for_unrelated_window():
    item, unrelated = np.random.default_rng(0).integers(1, 1 << 63, (2, 40), np.uint64)
    item_keys, shifted_keys, unrelated_keys = embedding_keys(
        np.array([item, np.roll(item, 1), unrelated]), 200, 6
    )
    assert (item_keys == shifted_keys).mean() > 0.3 and not (
        item_keys == unrelated_keys
    ).any()


@pytest.mark.parametrize("length", [7, 14, 20, 40, 60, 80])
def test_calibrated_repetitions_meet_target_recall_on_unseen_items(length):
    rng = random.Random(length)
    tolerance = MatchTolerance()
    items, windows = np.random.default_rng(1).integers(
        1, 1 << 63, (2, 4000, length), np.uint64
    )
    for item, window in zip(items, windows):
        for pos, word in enumerate(
            apply_random_edits(item, tolerance.edits(length), rng)[:length]
        ):
            if not isinstance(word, str):
                window[pos] = word
    item_keys, window_keys = (
        embedding_keys(
            rows, repetitions_needed(length, tolerance), tolerance.sampled_positions
        )
        for rows in (items, windows)
    )
    assert (item_keys == window_keys).any(axis=1).mean() >= tolerance.recall


def test_unreachable_target_recall_raises():
    with pytest.raises(ValueError, match="out of reach"):
        repetitions_needed(1, MatchTolerance(edit_rate=1))


def test_meets_target_recall_at_max_allowed_edits(spark):
    rng = random.Random(0)
    tolerance = MatchTolerance()
    items = [generate_words(rng.choice([8, 14, 21, 40, 60, 120]), i) for i in range(40)]
    rows, expected = [], set()
    for doc_id in range(600):
        item = items[doc_id % 40]
        max_edits = tolerance.edits(len(item))
        passage = " ".join(
            apply_random_edits(
                item, max_edits if doc_id < 500 else 2 * max_edits + 1, rng
            )
        )
        prefix = generate_prose(rng.choice([0, 20]), -doc_id)
        suffix = generate_prose(rng.choice([0, 9]), "z")
        text = f"{prefix} {passage} {suffix}"
        rows.append((doc_id, text))
        if (edits := reference_edit_distance(item, tokenize_words(text))) <= max_edits:
            expected.add((doc_id, doc_id % 40, edits))

    benchmark_df = benchmark(spark, enumerate(map(" ".join, items)))
    matches = set(
        to_sorted_tuples(find_contamination(documents(spark, rows), benchmark_df))
    )
    assert matches <= expected and len(matches) >= tolerance.recall * len(expected)


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_handles_edge_case_documents_and_benchmark_items(spark, block_bytes):
    item = generate_prose(30, "item")
    long_text = generate_prose(300_000, "long")
    midpoint = item.index(" ", len(item) // 2)
    rows = [
        (1, f"{long_text} {item}"),
        (2, f"“{item.upper()}”"),
        (3, item[:midpoint]),
        (4, item[midpoint:]),
    ]
    docs_df = documents(spark, with_edge_case_rows(rows))
    items = [
        (7, item),
        (7, item),
        (8, item),
        (9, None),
        (10, "?!"),
        (None, "so"),
        (11, "Naïve"),
    ]
    matches_df = find_contamination(
        docs_df, benchmark(spark, items), block_bytes=block_bytes
    )
    assert to_sorted_tuples(matches_df) == [
        (1, 7, 0),
        (1, 8, 0),
        (2, 7, 0),
        (2, 8, 0),
        (900_004, 11, 0),
    ]


def test_handles_empty_inputs_and_drops_contaminated_documents(spark):
    rows = [(1, generate_prose(50, 1)), (2, generate_prose(50, 2)), (3, None)]
    benchmark_df = benchmark(spark, [(0, generate_prose(50, 2))])
    assert find_contamination(documents(spark, []), benchmark_df).isEmpty()
    assert find_contamination(documents(spark, rows), benchmark(spark, [])).isEmpty()
    clean_df = drop_contaminated(documents(spark, rows), benchmark_df)
    assert to_sorted_tuples(clean_df) == to_sorted_tuples(documents(spark, rows[::2]))


def test_query_flags_exactly_the_documents_containing_benchmark_items(
    spark, sample_dir
):
    items = [
        (item_id, " ".join(tokenize_words(text)))
        for item_id, text in sorted(
            read_sample_rows(sample_dir, "benchmark", "item_id", "text")
        )
    ]
    expected = []
    for doc_id, text in sorted(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ):
        normalized_text = " ".join(tokenize_words(text))
        matched_ids = [
            str(item_id) for item_id, item in items if item in normalized_text
        ]
        expected.append((doc_id, bool(matched_ids), ",".join(matched_ids)))
    result_df = queries.benchmark_contamination(spark, sample_dir)
    assert to_sorted_tuples(result_df, "doc_id", "contaminated", "items") == expected
