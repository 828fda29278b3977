"""Compute the eleven motion features per window and per recording."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lag

from kinelake.functions.motion import (
    PEAKS_ON_TRUNCATED_X,
    PeakRule,
    first_pass_aggregates,
    mean_peak_interval,
    motion_aggregates,
)

# Recordings store the signal used for peak detection in a separate file.
PEAKS_ON_SIGNAL_FILE = PeakRule("signal_value", truncate=True)


def features_per_window(
    readings: DataFrame,
    keys: Sequence[str],
    *,
    peaks: PeakRule = PEAKS_ON_TRUNCATED_X,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate by ``keys`` into ``n_readings``, the eleven features and the ``extra`` aggregates.

    Both passes share one sort and need no shuffle if the input is already partitioned by a subset
    of the keys. Each window is processed by a single task, so its size must be bounded, e.g. to a
    few seconds or a single request. Use ``operators.ranges`` for unbounded spans.
    """
    # Among readings with the same timestamp, the strongest signal sorts first and is the only peak
    # candidate.
    ordered_window = Window.partitionBy(*keys).orderBy(
        "timestamp_ms", desc(peaks.column)
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_window_stats = readings.select(
        "*",
        *(
            agg.over(full_window).alias(name)
            for name, agg in first_pass_aggregates().items()
        ),
        lag("timestamp_ms")
        .over(ordered_window)
        .eqNullSafe(col("timestamp_ms"))
        .alias("repeated"),
    )
    return (
        with_window_stats.withColumn("is_peak", peaks.is_peak() & ~col("repeated"))
        .groupBy(*keys)
        .agg(
            count("y").alias("n_readings"),
            *motion_aggregates(),
            mean_peak_interval(col("is_peak")),
            *extra,
        )
    )


def find_peaks(
    readings: DataFrame, keys: Sequence[str], *, peaks: PeakRule = PEAKS_ON_TRUNCATED_X
) -> DataFrame:
    """Return the peak readings of each window, with ``peak_signal`` and ``threshold`` added."""
    return (
        readings.withColumn("max_y", F.max("y").over(Window.partitionBy(*keys)))
        .filter(peaks.is_peak())
        .withColumns({"peak_signal": peaks.signal(), "threshold": peaks.threshold()})
    )


def features_per_recording(
    lines: DataFrame, *, peaks: PeakRule = PEAKS_ON_SIGNAL_FILE
) -> DataFrame:
    """Compute features per recording from the valid lines of its axes and signal files.

    Axes lines have null signal columns and vice versa; every aggregate ignores nulls.
    """
    return features_per_window(lines, ["recording_id"], peaks=peaks).filter(
        col("n_readings") > 0
    )
