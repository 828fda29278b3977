"""Derive labelled feature windows from the raw history, based on its recording sessions.

A *span* represents consecutive windows of one series by the start times of the first and last
window, ``first_start`` and ``last_start``. Samples are equi-joined to spans on device and time
bucket (``cell``), so a high-volume device is distributed over as many tasks as it has buckets.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    first,
    lit,
    min_by,
    shiftright,
    try_add,
    try_subtract,
    when,
)

from kinelake.functions.motion import PEAKS_ON_TRUNCATED_X, PEAKS_ON_Y, PeakRule
from kinelake.functions.time import window_start
from kinelake.operators.features import features_per_window
from kinelake.operators.ordering import explode_range
from kinelake.operators.sessions import session_window_count, sessionize
from kinelake.schemas import PROFILE_COLUMNS, RECORDS, SERIES_KEY, WINDOW_KEY
from kinelake.settings import SESSION_GAP_MS, SAMPLE_THRESHOLD, WINDOW_MS


@dataclass(frozen=True)
class HistoryRules:
    """Configuration for splitting the history into windows.

    By default a session's last window can extend past the session end, and a window includes all
    of the device's samples in its time range, regardless of label. With ``clipped``, only complete
    windows are produced and they include only their own session's samples.
    """

    window_ms: int = WINDOW_MS
    gap_ms: int = SESSION_GAP_MS
    sample_threshold: int = SAMPLE_THRESHOLD
    clipped: bool = False
    peaks: PeakRule = PEAKS_ON_TRUNCATED_X

    def cell_of(self, timestamp: Column | str) -> Column:
        """Return the time bucket used as a join key. A bucket is 8 to 16 windows long."""
        return shiftright(timestamp, (8 * self.window_ms).bit_length())


STANDARD_RULES = HistoryRules()
CLIPPED_RULES = HistoryRules(clipped=True, peaks=PEAKS_ON_Y)


def history_windows(
    samples: DataFrame, rules: HistoryRules = STANDARD_RULES
) -> DataFrame:
    """Return one row per window of the history, with ``n_samples`` and the eleven features.

    Each window takes ``activity`` and ``session_start`` from its session, and the profile columns
    from its earliest sample.
    """
    spans = session_spans(sessionize(samples, gap_ms=rules.gap_ms), rules)
    extra_aggs = [
        first("session_start").alias("session_start"),
        *(min_by(name, "timestamp_ms").alias(name) for name in PROFILE_COLUMNS),
    ]
    return span_features(samples, spans, rules, extra_aggs)


def history_records(
    samples: DataFrame, rules: HistoryRules = STANDARD_RULES
) -> DataFrame:
    """Return the history's windows in the feature table schema. Two labels can share one key."""
    timestamp_cols = {
        "timestamp_start": col("window_start"),
        "timestamp_stop": try_add("window_start", lit(rules.window_ms)),
    }
    return (
        history_windows(samples, rules)
        .withColumns(timestamp_cols)
        .select(*RECORDS.names)
    )


def count_mixed_samples(
    samples: DataFrame, rules: HistoryRules = STANDARD_RULES
) -> DataFrame:
    """Count, per window, the samples that do not belong exclusively to its session."""
    spans = session_spans(sessionize(samples, gap_ms=rules.gap_ms), rules)
    windows_per_sample = count("*").over(
        Window.partitionBy("timestamp_ms", "imei", "own_cell")
    )
    return (
        join_samples_to_windows(samples, spans, rules)
        .withColumn("own_cell", rules.cell_of("timestamp_ms"))
        # Partition by bucket, not by sample, to keep windows co-located for partial aggregation.
        .repartition("imei", "own_cell")
        .withColumn("holders", windows_per_sample)
        .groupBy(*WINDOW_KEY, "session_start", "session_end")
        .agg(
            count("*").alias("n_samples"),
            count_if(col("sample_activity") != col("activity")).alias(
                "n_other_activity"
            ),
            count_if(col("timestamp_ms") > col("session_end")).alias("n_past_end"),
            count_if(col("holders") > 1).alias("n_shared"),
        )
    )


def session_spans(
    sessions: DataFrame, rules: HistoryRules = STANDARD_RULES
) -> DataFrame:
    """Return the span of each session that yields a window and whose series has enough samples."""
    n_windows = session_window_count(
        window_ms=rules.window_ms, whole_only=rules.clipped
    )
    is_eligible = col("series_samples") > rules.sample_threshold
    return sessions.filter(is_eligible & (n_windows > 0)).select(
        *SERIES_KEY,
        "session_start",
        "session_end",
        col("session_start").alias("first_start"),
        (col("session_start") + (n_windows - 1) * rules.window_ms).alias("last_start"),
    )


def span_windows(spans: DataFrame, rules: HistoryRules = STANDARD_RULES) -> DataFrame:
    """Explode spans into one row per window key."""
    first_start = col("first_start")
    last_start = col("last_start")
    last_window_no = ((last_start - first_start) / rules.window_ms).cast("long")
    numbered = explode_range(spans, lit(0), last_window_no, "window_no")
    start = first_start + col("window_no") * rules.window_ms
    return numbered.select(*SERIES_KEY, start.alias("window_start"))


def windows_to_spans(windows: DataFrame) -> DataFrame:
    """Convert window keys to single-window spans."""
    start = col("window_start")
    return windows.select(
        *SERIES_KEY, start.alias("first_start"), start.alias("last_start")
    )


def span_features(
    samples: DataFrame,
    spans: DataFrame,
    rules: HistoryRules = STANDARD_RULES,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute the sample count and features of each non-empty window. Only the join shuffles."""
    window_samples = join_samples_to_windows(samples, spans, rules)
    keys = ["window_start", "cell", *SERIES_KEY]
    windows = features_per_window(
        window_samples, keys, peaks=rules.peaks, extra=extra_aggs
    )
    return windows.withColumnRenamed("n_readings", "n_samples").drop("cell")


def join_samples_to_windows(
    samples: DataFrame, spans: DataFrame, rules: HistoryRules = STANDARD_RULES
) -> DataFrame:
    """Return one row per (window, sample) pair, with the sample's label as ``sample_activity``.

    A window belongs to the time bucket in which it starts. The few samples it could cover in the
    next bucket are replicated into that one, so all rows of a window end up in one partition.
    """
    timestamp = col("timestamp_ms")
    sample_bucket = rules.cell_of(timestamp)
    earliest_bucket = rules.cell_of(try_subtract(timestamp, lit(rules.window_ms - 1)))
    buckets = when(
        earliest_bucket < sample_bucket, array(earliest_bucket, sample_bucket)
    )
    bucketed_samples = samples.withColumn(
        "sample_activity", col("activity")
    ).withColumn("cell", explode(buckets.otherwise(array(sample_bucket))))
    first_start = col("first_start")
    last_start = col("last_start")
    bucketed_spans = explode_range(
        spans, rules.cell_of(first_start), rules.cell_of(last_start), "cell"
    )
    bucketed_spans = bucketed_spans.hint("shuffle_hash")
    if rules.clipped:
        joined = bucketed_samples.join(bucketed_spans, ["imei", "cell", "activity"])
    else:
        joined = bucketed_samples.drop("activity").join(
            bucketed_spans, ["imei", "cell"]
        )

    start = col("window_start")
    return (
        joined.filter(timestamp >= first_start)
        .withColumn(
            "window_start", window_start(timestamp, first_start, rules.window_ms)
        )
        .filter((start <= last_start) & (rules.cell_of(start) == col("cell")))
    )
