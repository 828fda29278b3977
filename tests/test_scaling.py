"""Test query scalability: scans, column pruning, shuffle counts and data skew."""

from __future__ import annotations

import re
import time
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, lit, sin, spark_partition_id

from kinelake.operators.first_write import first_per_key
from kinelake.operators.history import history_windows
from kinelake.operators.quality import upload_quality
from kinelake.operators.requests import feature_records, record_counts
from kinelake.operators.sessions import with_steps
from kinelake.operators.skew import LookupTable, with_group_aggregates
from kinelake.plans import decoding, history, recognition, requests
from kinelake.runtime import get_checkpoint_dir
from kinelake.schemas import AXES, PROFILE_COLUMNS, UPLOADS
from kinelake.storage.store import SAMPLES_SPEC
from kinelake.storage.table import AppendOnlyTable
from tests.builders import make_df, make_upload


@pytest.fixture
def one_long_session(spark, configure):
    """Return samples forming one session of one device, with AQE partition coalescing disabled."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    samples_df = spark.range(60_000).select(
        lit(1).cast("long").alias("imei"),
        *(lit(0).alias(name) for name in (*PROFILE_COLUMNS, "activity")),
        (col("id") * 400).alias("timestamp_ms"),
        *(sin("id").cast("float").alias(axis) for axis in AXES),
    )
    return samples_df.checkpoint()


def largest_partition_fraction(df, partition_fn=spark_partition_id):
    counts_df = df.select(partition_fn().alias("part")).groupBy("part").count()
    sizes = [size for _, size in counts_df.collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    ("query", "n_shuffles"),
    [
        (decoding.read_recording_files, 0),
        (recognition.forest_votes, 0),
        (decoding.decode_request_bodies, 1),
        (decoding.recording_features, 1),
        (requests.window_features, 1),
        (requests.upload_feature_records, 1),
        (requests.upload_records_by_series, 1),
        (requests.upload_windows, 1),
        (requests.upload_quality_report, 1),
        (recognition.recognize_with_tree, 1),
        (recognition.recognized_activity_runs, 1),
        (recognition.upload_label_check, 1),
    ],
)
def test_plan_has_one_scan_expected_shuffles_and_no_python_udfs(
    spark, small_dir, plan_of, query, n_shuffles
):
    plan = plan_of(query(spark, small_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, n_shuffles)
    assert "Python" not in plan


def test_request_body_is_parsed_once(spark, small_dir, plan_of):
    assert (
        plan_of(decoding.decode_request_bodies(spark, small_dir)).count("from_json")
        == 1
    )


@pytest.mark.parametrize(
    ("query", "fields"),
    [
        (requests.window_features, {"request_id", "readings", "timestamp_ms", *AXES}),
        (requests.upload_windows, {"upload_id", "readings", "timestamp_ms"}),
        (history.history_features, {"imei", "timestamp_ms", *AXES}),
    ],
)
def test_scan_prunes_unused_columns(spark, small_dir, plan_of, query, fields):
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan_of(query(spark, small_dir)))
    assert set(re.findall(r"(\w+):", read_schema)) == fields


@pytest.mark.parametrize(
    "query", [history.history_features, history.history_features_clipped]
)
def test_history_features_do_not_shuffle_after_join(spark, small_dir, plan_of, query):
    post_join_plan, _ = plan_of(query(spark, small_dir)).split("ShuffledHashJoin")
    assert "Exchange" not in post_join_plan


@pytest.mark.parametrize("operator", [record_counts, upload_quality, feature_records])
def test_runtime_is_linear_in_request_size(spark, operator):
    # A quadratic implementation would take many minutes on this many readings.
    upload_readings = [{"timestamp_ms": 300 * i} for i in range(300_000)]
    uploads_df = make_df(spark, [make_upload(1, upload_readings)], UPLOADS).checkpoint()
    start_time = time.monotonic()
    assert operator(uploads_df).collect()
    assert time.monotonic() - start_time < 60


@pytest.mark.parametrize("operator", [history_windows, with_steps])
def test_long_session_is_distributed_across_partitions(one_long_session, operator):
    assert largest_partition_fraction(operator(one_long_session)) < 0.25


def test_first_per_key_applies_group_limit_before_shuffle(one_long_session, plan_of):
    deduplicated_df = first_per_key(one_long_session, ["x"], ["timestamp_ms"])
    _, pre_shuffle_plan = plan_of(deduplicated_df).split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_single_device_is_distributed_across_files(spark, tmp_path, one_long_session):
    table = AppendOnlyTable(spark, str(tmp_path), SAMPLES_SPEC)
    table.append(one_long_session)
    assert largest_partition_fraction(table.read(), input_file_name) < 0.25


def test_hot_key_is_salted_when_lookup_is_too_large_to_broadcast(
    one_long_session, no_broadcasts, plan_of
):
    device_lookup = LookupTable.of_keys(one_long_session, ["imei"])
    joined_df = device_lookup.join(one_long_session, spread_by="timestamp_ms")
    assert re.search(r"SortMergeJoin \[imei#\w+, _salt#", plan_of(joined_df))
    assert joined_df.count() == 60_000 and largest_partition_fraction(joined_df) < 0.3


def test_group_aggregates_avoid_partition_skew_on_hot_key(one_long_session):
    aggregates = {"size": (F.sum, lit(1))}
    result_df = with_group_aggregates(
        one_long_session, ["imei"], aggregates, spread_by="timestamp_ms"
    )
    assert (
        result_df.filter("size = 60000").count() == 60_000
        and largest_partition_fraction(result_df) < 0.25
    )


def test_cluster_requires_shared_checkpoint_dir():
    mock_spark = MagicMock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)

    mock_spark.conf.get.return_value = "hdfs:///shared/checkpoints"
    get_checkpoint_dir(mock_spark)
    mock_spark.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared/checkpoints"
    )
