"""Test request windowing and the assignment of record timestamps and labels."""

from __future__ import annotations

import pytest

from kinelake.operators.requests import (
    Windowing,
    feature_records,
    record_counts,
    request_features,
    series_records,
    window_layout,
)
from kinelake.schemas import UPLOADS
from tests.builders import make_df, reading, readings, to_sorted_tuples, make_upload


def make_single_upload_df(spark, upload_readings):
    return make_df(spark, [make_upload(1, upload_readings)], UPLOADS)


@pytest.mark.parametrize(
    ("times", "windows"),
    [
        ([0, 2500], []),
        ([0, 2501], [(0, 2)]),
        ([0, 5000, 7500], [(0, 1)]),
        ([0, 5000, 7501], [(0, 1), (5000, 2)]),
        ([-7, 4992, 4993, 4993, 9000], [(-7, 2), (4993, 3)]),
        ([12_000, None, 13_000], [(0, 1), (10_000, 2)]),
    ],
)
def test_windows_start_at_earliest_timestamp_and_drop_short_tail(spark, times, windows):
    uploads_df = make_single_upload_df(spark, readings(times))
    assert (
        to_sorted_tuples(
            request_features(uploads_df, "upload_id"), "window_start", "n_readings"
        )
        == windows
    )
    assert record_counts(uploads_df).first().n_records == len(windows)


def test_window_length_and_tail_threshold_are_configurable(spark):
    windows_df = request_features(
        make_single_upload_df(spark, readings([0, 100, 201])),
        "upload_id",
        windowing=Windowing(100, 0),
    )
    assert to_sorted_tuples(windows_df, "window_start") == [(0,), (100,), (200,)]


def test_record_timestamps_stay_contiguous_across_empty_windows(spark):
    layout_df = window_layout(
        make_single_upload_df(spark, readings([0, 100, 10_000, 13_000, 15_000]))
    )
    assert to_sorted_tuples(
        layout_df, "window_start", "kept", "timestamp_start", "drift_ms"
    ) == [
        (0, True, 0, 0),
        (10_000, True, 5000, -5000),
        (15_000, False, None, None),
    ]


def test_first_array_element_determines_label_profile_and_timestamps(spark):
    upload_readings = [
        reading(3000, imei=7, activity=2, age=None),
        reading(0),
        reading(8000),
    ]
    records_df = feature_records(make_single_upload_df(spark, upload_readings))
    assert to_sorted_tuples(
        records_df, "imei", "activity", "age", "timestamp_start", "timestamp_stop"
    ) == [
        (7, 2, 0, 3000, 8000),
        (7, 2, 0, 8000, 13_000),
    ]


def test_series_records_are_windowed_per_label(spark):
    upload_readings = readings([4000, 1000], activity=2) + readings(
        [0, 3000, 3000], activity=1
    )
    records_df = series_records(make_single_upload_df(spark, upload_readings))
    assert to_sorted_tuples(
        records_df, "activity", "timestamp_start", "n_readings"
    ) == [(1, 0, 3), (2, 1000, 2)]


def test_deduplicates_redeliveries_but_keeps_retries_with_new_ids(spark):
    upload_readings = readings([0, 3000])
    uploads_df = make_df(
        spark,
        [make_upload(1, upload_readings)] * 50 + [make_upload(2, upload_readings)],
        UPLOADS,
    )
    windows_df = request_features(uploads_df, "upload_id")
    assert to_sorted_tuples(windows_df, "upload_id", "n_readings") == [(1, 2), (2, 2)]
