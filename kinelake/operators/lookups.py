"""Batch lookups that fetch the stored rows of many devices in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kinelake.operators.ordering import with_series_order
from kinelake.operators.skew import LookupTable
from kinelake.schemas import SERIES_KEY


def filter_by_devices(df: DataFrame, devices: DataFrame, time_column: str) -> DataFrame:
    """Semi-join ``df`` to ``devices`` on ``imei``, returning each matching row once, unchanged."""
    device_lookup = LookupTable.of_keys(devices, ["imei"])
    return device_lookup.join(df, "left_semi", spread_by=time_column).select(
        *df.columns
    )


def series_sample_times(samples: DataFrame, series: DataFrame) -> DataFrame:
    """Return the sample timestamps of the given series, numbered in time order by ``seq_no``."""
    timestamps = samples.select(*SERIES_KEY, "timestamp_ms")
    matched = LookupTable.of_keys(series, SERIES_KEY).join(
        timestamps, "left_semi", spread_by="timestamp_ms"
    )
    return with_series_order(matched, SERIES_KEY, "timestamp_ms").drop("previous")
