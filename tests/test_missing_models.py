"""Test that windows are still returned, with null labels, when no model is deployed."""

from __future__ import annotations

import pytest

from kinelake.plans import recognition, streams
from tests.builders import to_sorted_tuples, write_data_folder
from tests.odd_data import build_edge_case_tables


@pytest.fixture(scope="module")
def undeployed_dir(tmp_path_factory):
    tables = {**build_edge_case_tables(), "model_nodes": []}
    return write_data_folder(tmp_path_factory.mktemp("undeployed"), tables)


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (recognition.recognize_requests, ["activities"]),
        (recognition.recognize_with_tree, ["leaf_no", "predicted"]),
        (recognition.recognized_activity_runs, ["predicted"]),
        (recognition.upload_label_check, ["recognized", "disputed"]),
        (recognition.forest_votes, ["votes_0", "margin", "models_agree"]),
        (recognition.model_confusion, ["error_rate"]),
        (recognition.device_error_rates, ["forest_wrong", "tree_error_rate"]),
        (streams.stream_recognize, ["predicted"]),
    ],
)
def test_labels_are_null(spark, undeployed_dir, query, columns):
    assert set(to_sorted_tuples(query(spark, undeployed_dir), *columns)) == {
        (None,) * len(columns)
    }


@pytest.mark.parametrize(
    "query", [recognition.model_node_traffic, streams.stream_model_error]
)
def test_per_model_reports_are_empty(spark, undeployed_dir, query):
    assert query(spark, undeployed_dir).collect() == []
