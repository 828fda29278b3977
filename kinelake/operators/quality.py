"""Data quality checks for issues that would distort an upload's features."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    array_remove,
    array_size,
    col,
    sort_array,
    zip_with,
)

from kinelake.functions.time import is_session_gap
from kinelake.operators.requests import list_length, reading_field_values
from kinelake.schemas import SAMPLES
from kinelake.settings import SESSION_GAP_MS


def upload_quality(uploads: DataFrame, *, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Count incomplete readings, devices, labels, out-of-order and duplicate timestamps, and gaps.

    All metrics are computed within each upload's row, so only the final report is shuffled.
    """
    timestamps = col("times")
    incomplete_readings = F.filter(
        "readings",
        lambda reading: reduce(or_, (reading[name].isNull() for name in SAMPLES.names)),
    )
    n_gaps = _count_adjacent_pairs(
        sort_array(timestamps), lambda prev, curr: is_session_gap(prev, curr, gap_ms)
    )
    report = uploads.withColumn("times", reading_field_values("timestamp_ms")).select(
        "upload_id",
        list_length(timestamps).alias("n_readings"),
        list_length(incomplete_readings).alias("n_incomplete"),
        _count_distinct(reading_field_values("imei")).alias("n_devices"),
        _count_distinct(reading_field_values("activity")).alias("n_labels"),
        array_min(timestamps).alias("first_ms"),
        array_max(timestamps).alias("last_ms"),
        _count_adjacent_pairs(timestamps, lambda prev, curr: curr < prev).alias(
            "n_backward"
        ),
        (list_length(timestamps) - _count_distinct(timestamps)).alias(
            "n_repeated_times"
        ),
        n_gaps.alias("n_gaps"),
    )
    return report.dropDuplicates(["upload_id"])


def _count_distinct(values: Column) -> Column:
    return list_length(array_distinct(values))


def _count_adjacent_pairs(
    values: Column, predicate: Callable[[Column, Column], Column]
) -> Column:
    """Count the adjacent pairs that satisfy ``predicate``. The array must not contain nulls."""
    next_values = F.slice(values, 2, array_size(values))
    flags = zip_with(
        values, next_values, lambda prev, curr: curr.isNotNull() & predicate(prev, curr)
    )
    return list_length(array_remove(flags, False))
