"""Test PII seed detection against plain regexes, and bootstrapping. All identifiers are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from kinelake.llm import queries
from kinelake.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
)
from tests.builders import to_sorted_tuples
from tests.llm.corpus import (
    documents,
    normalize_rows,
    read_sample_rows,
    with_edge_case_rows,
)


def digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    reversed_digits = digits(value)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 16 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 8 <= len(digits(value)) <= 15),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def find_discovered_entities(spark, texts, config):
    detections = to_sorted_tuples(
        find_personal_data(documents(spark, enumerate(texts)), config)
    )
    return {
        (kind, texts[doc_id][start:end])
        for doc_id, spans in detections
        for kind, start, end in spans
        if kind not in REFERENCE_DETECTORS
    }


def test_seed_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        *" .-+@_(😀é\n",
        "a",
        "b.c",
        "a@b.c",
        "1.2",
        "255",
        "256",
        "007",
        ".3.4",
        "9" * 21,
    ]
    fragments += [
        "4111 1111 1111 1111",
        "4111111111111112",
        "+1 (555) 010-99",
        "x",
        " y ",
    ]
    rows = with_edge_case_rows(
        (i, "".join(rng.choices(fragments, k=25))) for i in range(1500)
    )
    detections = to_sorted_tuples(find_personal_data(documents(spark, rows)))
    seeds = [
        (doc_id, [span for span in spans if span.kind in REFERENCE_DETECTORS])
        for doc_id, spans in detections
    ]
    assert seeds == sorted(
        (doc_id, reference_spans(text)) for doc_id, text in normalize_rows(rows)
    )
    for _, spans in detections:
        for span in (span for span in spans if span.kind not in REFERENCE_DETECTORS):
            assert [
                other
                for other in spans
                if other.start < span.end and span.start < other.end
            ] == [span]


def test_redaction_handles_long_runs_and_many_matches(spark):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + "@",
        "a@" + "b." * 100_000 + "c",
        "é a@b.c " * 20_000,
    ]
    redacted_df = redact_personal_data(documents(spark, enumerate(texts)))
    expected = [*texts[:2], "[EMAIL]", "é [EMAIL] " * 20_000]
    assert to_sorted_tuples(redacted_df, "doc_id", "text") == list(enumerate(expected))


@pytest.mark.parametrize("max_iterations", [1, 3])
def test_bootstrap_iteratively_discovers_identifiers_and_patterns(
    spark, max_iterations
):
    local_numbers = [f"555/01{i:02d}" for i in range(40)]
    texts = [f"Please ring +1 555 010 {i:04d} today." for i in range(400)]
    texts += [
        f"Please ring {number} today. Her pager {number} beeps."
        for number in local_numbers
    ]
    texts += [
        "Her pager 555x9999 beeps.",
        "Order 555/7777 left.",
        "Please ring Maria today.",
    ]
    expected_numbers = local_numbers + ["555x9999"] * (max_iterations > 1)
    entities = find_discovered_entities(
        spark, texts, BootstrapConfig(max_iterations=max_iterations)
    )
    assert entities == {("identifier", number) for number in expected_numbers}


def test_bootstrap_accepts_context_with_multiple_seed_kinds(spark):
    texts = [f"Contact user{i}@example.com" for i in range(4)]
    texts += [f"Contact +1 555 010 000{i}" for i in range(4)] + [
        "Contact made_up_handle"
    ]
    assert find_discovered_entities(spark, texts, BootstrapConfig()) == {
        ("identifier", "made_up_handle")
    }


def test_bootstrap_ignores_duplicates_and_ambiguous_contexts(spark):
    texts = ["Write to only@example.com now."] * 50 + ["Write to invoice_77 now."]
    texts += [f"See user{i}@example.com here." for i in range(20)]
    texts += [f"See figure_{i} here." for i in range(20)]
    assert find_discovered_entities(spark, texts, BootstrapConfig()) == set()


def test_redaction_replaces_only_detected_spans(spark):
    text = "😀 a@example.com, 10.0.0.1@example.com\nor +1 555 010 0199; 4111-1111-1111-1111"
    redacted_df = redact_personal_data(
        documents(spark, with_edge_case_rows([(1, text)]))
    )
    expected = with_edge_case_rows([(1, "😀 [EMAIL], [IP]\nor [PHONE]; [CARD]")])[:-1]
    assert to_sorted_tuples(redacted_df) == to_sorted_tuples(documents(spark, expected))


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).isEmpty()


def test_query_summaries_match_reference_on_sample_data(spark, sample_dir):
    rows = sorted(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    summaries = to_sorted_tuples(queries.personal_data_spans(spark, sample_dir))
    for (doc_id, text), (*summary, spans) in zip(rows, summaries, strict=True):
        serialized_seeds = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in reference_spans(text)
        )
        digest = hashlib.sha256(serialized_seeds.encode()).hexdigest()
        assert summary == [
            doc_id,
            *map(serialized_seeds.count, REFERENCE_DETECTORS),
            digest,
        ]
        assert re.fullmatch(rf"{serialized_seeds}((^|,)identifier:\d+:\d+)*", spans)
