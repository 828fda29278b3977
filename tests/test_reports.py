"""Test report queries against hand-computed expected rows."""

from __future__ import annotations

from datetime import date

import pytest

from kinelake.functions.time import DAY_MS
from kinelake.models.trees import LEAF, Node, TreeModel
from kinelake.plans import recognition, requests
from tests.builders import (
    as_request,
    to_node_rows,
    reading,
    readings,
    record,
    to_sorted_tuples,
    make_upload,
    write_data_folder,
)

# Predicts label 1 if mean_x <= 0, otherwise label 2.
STUMP = {1: Node(0, 0.0, 0), 2: Node(LEAF, 0.0, 1), 3: Node(LEAF, 0.0, 2)}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    dirty_readings = [
        reading(0, x=5.0),
        reading(900, activity=1),
        reading(400, age=None),
        reading(400),
    ]
    request_uploads = [
        make_upload(1, readings([DAY_MS - 5000, DAY_MS, DAY_MS + 3000], x=1.0)),
        make_upload(2, readings([DAY_MS, DAY_MS + 5000, DAY_MS + 8000], x=-1.0)),
        make_upload(3, readings([DAY_MS + 1, DAY_MS + 3000], x=1.0)),
    ]
    uploads = [
        make_upload(1, dirty_readings),
        make_upload(2, [reading(900), reading(0, imei=2)]),
        make_upload(3, None),
    ]
    tables = {
        "model_nodes": to_node_rows(TreeModel("forest", {0: STUMP})),
        "stored_features": [
            record(i, activity=label) for i, label in enumerate([0, 0, 1, 2, 7])
        ],
        "stored_samples": [reading(0)],
        "recognition_requests": list(map(as_request, request_uploads * 2)),
        "uploads": uploads * 2,
    }
    return write_data_folder(tmp_path_factory.mktemp("reports"), tables)


def test_daily_activity_time_deduplicates_retried_windows_but_not_overlapping_ones(
    spark, data_dir
):
    assert to_sorted_tuples(recognition.daily_activity_time(spark, data_dir)) == [
        (1, date(1970, 1, 1), 2, 1, 5000),
        (1, date(1970, 1, 2), 1, 1, 5000),
        (1, date(1970, 1, 2), 2, 2, 10_000),
    ]


def test_node_traffic_reports_impure_and_unvisited_nodes(spark, data_dir):
    assert to_sorted_tuples(recognition.model_node_traffic(spark, data_dir)) == [
        ("forest", 0, 1, 0, False, 2, 1, 1, 0.625),
        ("forest", 0, 2, 1, True, 2, 1, 1, 0.625),
        ("forest", 0, 3, 1, True, 0, 0, 0, None),
    ]


def test_quality_report_counts_each_issue_type(spark, data_dir):
    assert to_sorted_tuples(requests.upload_quality_report(spark, data_dir)) == [
        (1, 4, 1, 1, 2, 0, 900, 1, 1, 1),
        (2, 2, 0, 2, 1, 0, 900, 1, 0, 1),
        (3, 0, 0, 0, 0, None, None, 0, 0, 0),
    ]
