"""Queries that serve store lookups, processing all requests of one kind as a batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kinelake.operators.lookups import filter_by_devices, series_sample_times
from kinelake.operators.ranges import features_per_range, slice_ranges
from kinelake.plans.inputs import read_store_requests
from kinelake.schemas import AXES, FEATURES, SERIES_KEY
from kinelake.sources.tables import read_table


def lookup_device_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw samples for each requested device."""
    samples = read_table(spark, data_dir, "stored_samples")
    return filter_by_devices(
        samples, read_store_requests(spark, data_dir, "get_samples"), "timestamp_ms"
    )


def lookup_device_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored feature records for each requested device."""
    records = read_table(spark, data_dir, "stored_features")
    return filter_by_devices(
        records, read_store_requests(spark, data_dir, "get_features"), "timestamp_start"
    )


def lookup_activity_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sample timestamps with sequence numbers for each requested device and activity."""
    samples = read_table(spark, data_dir, "stored_samples")
    return series_sample_times(
        samples, read_store_requests(spark, data_dir, "get_times")
    )


def time_range_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples in each requested time range, once per ``ticket_id``."""
    slices = slice_ranges(
        read_table(spark, data_dir, "stored_samples"),
        _read_requested_ranges(spark, data_dir),
    )
    axis_cols = [col(axis).cast("double") for axis in AXES]
    return slices.select("ticket_id", *SERIES_KEY, "timestamp_ms", *axis_cols)


def time_range_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eleven features over each requested time range, regardless of its length."""
    samples = read_table(spark, data_dir, "stored_samples")
    features = features_per_range(
        samples, _read_requested_ranges(spark, data_dir), "ticket_id"
    )
    return features.select("ticket_id", "imei", "n_samples", *FEATURES)


def _read_requested_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    range_requests = read_store_requests(spark, data_dir, "get_range")
    return range_requests.select("ticket_id", "imei", "from_ms", "to_ms").distinct()
