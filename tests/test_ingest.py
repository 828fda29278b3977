"""Test the ingest and recognition jobs. All request bodies, including malformed ones, are synthetic."""

from __future__ import annotations

import re
from unittest.mock import patch

import pytest
from kinelake.jobs.recognize import recognize
from kinelake.models.registry import ModelRegistry
from kinelake.runtime import materialize
from kinelake.schemas import REQUEST_BODIES
from kinelake.storage import answers
from tests.builders import (
    to_json_body,
    body,
    make_constant_model,
    write_parquet_atomically,
    readings,
    to_sorted_tuples,
)


def make_body_with_windows(body_id, n_windows, endpoint="/data", **fields):
    """Build a request body with one reading per window, plus one so the last window is counted."""
    times = [*range(0, 5000 * n_windows, 5000), 5000 * n_windows - 1]
    return body(body_id, to_json_body(readings(times, **fields)), endpoint)


BODIES = [
    make_body_with_windows(1, 60),
    body(2, "[oops"),
    make_body_with_windows(3, 70, activity=1),
    body(4, "[]"),
]
EXPECTED_RECEIPTS = [
    (1, True, 61, 61, 60, 60, False),
    (2, False, 0, 0, 0, 0, False),
    (3, True, 71, 11, 70, 10, True),
    (4, True, 0, 0, 0, 0, False),
]


@pytest.fixture
def locations(tmp_path):
    return str(tmp_path / "store"), str(tmp_path / "models")


def assert_ingestion_complete(ingestion, expected_version):
    assert to_sorted_tuples(ingestion.receipts()) == EXPECTED_RECEIPTS
    assert to_sorted_tuples(ingestion.store.summary(), "table_name", "n_rows") == [
        ("features", 70),
        ("samples", 72),
    ]
    assert to_sorted_tuples(ingestion.quarantine.read(), "body_id", "body") == [
        (2, "[oops")
    ]
    for name in ("forest", "tree"):
        assert ingestion.registry.deployment(name).version == expected_version


def test_null_responses_are_retried_until_model_exists_and_others_are_final(
    spark, tmp_path
):
    bodies = [make_body_with_windows(1, 2), body(2, "[]"), body(3, "")]
    requests = [{**row, "endpoint": "/recognize"} for row in bodies]
    input_path = write_parquet_atomically(
        tmp_path / "inbox", requests * 2, REQUEST_BODIES
    )
    models_path = str(tmp_path / "models")

    def run_recognition():
        return to_sorted_tuples(
            recognize(spark, input_path, models_path, str(tmp_path / "out")).drop(
                "received_at"
            )
        )

    for _ in range(2):
        assert run_recognition() == [
            (1, True, 2, None),
            (2, True, 0, None),
            (3, False, 0, None),
        ]
    for label in (2, 0):
        ModelRegistry(spark, models_path).save(make_constant_model("forest", label))
        assert run_recognition() == [
            (1, True, 2, [2, 2]),
            (2, True, 0, []),
            (3, False, 0, None),
        ]


def test_processed_bodies_are_anti_joined_before_parsing_in_one_shuffle(
    spark, tmp_path, plan_of
):
    registry = ModelRegistry(spark, str(tmp_path / "models"))
    registry.save(make_constant_model("forest", 1))
    with patch.object(answers, "materialize", wraps=materialize) as materialize_spy:
        for body_id in (1, 2):
            requests = [make_body_with_windows(body_id, 1, "/recognize")]
            input_path = write_parquet_atomically(
                tmp_path / "inbox", requests, REQUEST_BODIES
            )
            recognize(spark, input_path, registry.location, str(tmp_path / "out"))
    assert materialize_spy.call_count == 2
    post_join_plan, pre_join_plan = plan_of(
        materialize_spy.call_args.args[0].select("*")
    ).split("LeftAnti")
    assert (
        "from_json" in post_join_plan
        and "from_json" not in pre_join_plan
        and "Exchange" not in post_join_plan
    )
    # One exchange per join side: the request bodies, and the IDs of nearby existing responses.
    assert pre_join_plan.count("Exchange hashpartitioning(body_id") == 2
