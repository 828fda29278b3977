"""Test request serving, where store requests see the store as of their arrival time."""

from __future__ import annotations
from operator import eq

import pytest
from kinelake.plans import recognition, training
from kinelake.schemas import SAMPLES, STORE_REQUESTS, UPLOADS
from tests.builders import arrival_time, readings, make_upload


def make_store_request(ticket_id, minute, kind, **fields):
    base_request = {
        "ticket_id": ticket_id,
        "received_at": arrival_time(minute),
        "kind": kind,
        "imei": 1,
    }
    return base_request | fields


def flat(times, x, **fields):
    return readings(times, x=x, y=0.0, z=0.0, **fields)


UPLOAD_ROWS = [
    make_upload(1, flat([0, 3000], 4.0), minute=2),
    make_upload(2, flat([0, 7], 9.0), minute=5),
]
# Each case pairs a store request with its expected row count, uploaded row count,
# first and last timestamp, and mean magnitude.
STORE_REQUEST_CASES = [
    (make_store_request(1, 1, "get_samples"), (2, 0, 0, 10, 1.0)),
    (make_store_request(2, 2, "get_samples"), (3, 1, 0, 3000, 2.0)),
    (
        make_store_request(3, 3, "get_range", from_ms=10, to_ms=3001),
        (2, 1, 10, 3000, 2.5),
    ),
    (make_store_request(4, 3, "delete"), (3, 1, 0, 3000, 2.0)),
    (make_store_request(5, 3, "get_samples"), (0, 0, None, None, None)),
    (make_store_request(6, 200, "get_times", activity=0), (2, 2, 0, 7, 9.0)),
    (make_store_request(7, 200, "get_features"), (1, 1, 0, 0, 4.0)),
    (make_store_request(8, 200, "get_times"), (0, 0, None, None, None)),
    (make_store_request(9, 200, "DELETE"), (0, 0, None, None, None)),
    (make_store_request(10, 200, "delete", imei=None), (0, 0, None, None, None)),
]


def test_forest_trained_on_demand_mostly_agrees_with_deployed_forest(spark, sample_dir):
    on_demand_rows = (
        training.recognize_or_train(spark, sample_dir).orderBy("body_id").collect()
    )
    deployed_rows = (
        recognition.recognize_requests(spark, sample_dir).orderBy("body_id").collect()
    )
    ((source, n_examples, n_errors),) = {row[-3:] for row in on_demand_rows}
    assert source == "features" and n_examples > 1000 and n_errors < n_examples / 10
    agreements = []
    for on_demand, deployed in zip(on_demand_rows, deployed_rows, strict=True):
        assert on_demand[:3] == (
            deployed.body_id,
            deployed.accepted,
            len(deployed.activities or []),
        )
        agreements += map(eq, on_demand.activities or [], deployed.activities or [])
    assert sum(agreements) > 0.75 * len(agreements)
