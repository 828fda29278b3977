"""Queries on decoded uploads and recognition requests: windows, features and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kinelake.operators.counter import run_counter
from kinelake.operators.features import find_peaks
from kinelake.operators.quality import upload_quality
from kinelake.operators.requests import (
    feature_records,
    record_counts,
    request_features,
    series_records,
    window_layout,
    windowed_readings,
)
from kinelake.schemas import FEATURES, SERIES_KEY
from kinelake.sources.tables import read_table


def window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eleven motion features per five-second window of each recognition request."""
    windows = request_features(
        read_table(spark, data_dir, "recognition_requests"), "request_id"
    )
    return windows.select("request_id", "window_start", "n_readings", *FEATURES)


def upload_feature_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one record per upload window with features, wearer attributes, label and timestamps."""
    return feature_records(read_table(spark, data_dir, "uploads")).drop("received_at")


def upload_records_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute upload features per device and label, using actual window bounds and peaks on y."""
    return series_records(read_table(spark, data_dir, "uploads")).select(
        "upload_id",
        *SERIES_KEY,
        "timestamp_start",
        "timestamp_stop",
        "n_readings",
        *FEATURES,
    )


def upload_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each upload's windows with their timestamp drift, flagging dropped trailing windows."""
    return window_layout(read_table(spark, data_dir, "uploads"))


def peak_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak readings in the retained upload windows, with their detection threshold."""
    readings = windowed_readings(
        read_table(spark, data_dir, "uploads"), "upload_id", ["timestamp_ms", "x", "y"]
    )
    return find_peaks(readings.filter("kept"), ["window_start", "upload_id"]).select(
        "upload_id",
        "pos",
        "window_start",
        "timestamp_ms",
        col("peak_signal").try_cast("long"),
        "threshold",
    )


def upload_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data quality issues that would distort each upload's features.

    Covers missing fields, mixed devices or labels, out-of-order or duplicate timestamps, and gaps.
    """
    return upload_quality(read_table(spark, data_dir, "uploads"))


def retrain_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the retraining counter over all uploads to show which ones trigger retraining."""
    counter_states = run_counter(record_counts(read_table(spark, data_dir, "uploads")))
    return counter_states.select(
        "upload_id", "seq_no", "n_records", "fires", "counter_after"
    )
