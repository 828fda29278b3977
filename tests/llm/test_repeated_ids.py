"""Test that rows with a heavily skewed ID are distributed across tasks without data loss."""

from __future__ import annotations

from collections import Counter

import pytest

from kinelake.llm.frames import assign_partitions
from kinelake.llm.packing import pack
from kinelake.llm.substrings import remove_duplicate_substrings
from tests.builders import to_sorted_tuples
from tests.llm.corpus import documents, table


@pytest.mark.parametrize("broadcasts", [True, False])
def test_skewed_ids_are_partitioned_evenly_for_duplicate_and_distinct_rows(
    spark, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    rows = [(i, "ka") for i in range(1000)] + [(-1, "lo")] * 1000
    docs_df = documents(spark, rows + [(-2, str(i)) for i in range(1000)])
    assignments = assign_partitions(docs_df, 10, "doc_id").collect()
    assert max(Counter(partition_id for partition_id, _ in assignments).values()) < 400
    assert sorted(tuple(row) for _, row in assignments) == to_sorted_tuples(docs_df)


def test_packing_assigns_unique_positions_to_duplicate_chunks(spark):
    chunks_df = table(
        spark, [(1, 0, 25)] * 1000, "doc_id long, start long, length long"
    )
    positions = to_sorted_tuples(
        pack(chunks_df, 100, group_size=200), "sequence_id", "offset"
    )
    assert len(positions) == len(set(positions)) == 1000
    assert max(Counter(sequence_id % 5 for sequence_id, _ in positions).values()) < 260


def test_duplicate_rows_are_not_deduplicated_against_each_other_across_blocks(spark):
    rows = [(1, "a" * 60), *[(2, "a" * 50 + "b" * 60)] * 300, (3, "b" * 50 + "c")]
    actual = to_sorted_tuples(
        remove_duplicate_substrings(documents(spark, rows), block_bytes=8000),
        "doc_id",
        "kept",
    )
    assert actual == [(1, b"a" * 60), *[(2, b"b" * 60)] * 300, (3, b"c")]
