"""Build timelines and reports from windows with a ``predicted`` label."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    first,
    lag,
    lit,
    row_number,
    try_add,
    when,
)

from kinelake.functions.labels import count_misclassified, label_counts, majority_label
from kinelake.functions.time import exceeds_interval, utc_date
from kinelake.operators.first_write import first_per_key
from kinelake.schemas import SERIES_KEY, SESSION_KEY
from kinelake.settings import WINDOW_MS


def add_window_numbers(windows: DataFrame, id_column: str) -> DataFrame:
    """Add ``window_no``, the 0-based index of each window within its request, in time order."""
    request_spec = Window.partitionBy(id_column).orderBy("window_start")
    return windows.withColumn("window_no", row_number().over(request_spec) - 1)


def compute_activity_runs(
    windows: DataFrame, id_column: str, *, window_ms: int = WINDOW_MS
) -> DataFrame:
    """Return one row per maximal run of contiguous windows with the same label in a request."""
    request_spec = Window.partitionBy(id_column).orderBy("window_start")
    start = col("window_start")
    follows_gap = exceeds_interval(lag(start).over(request_spec), start, window_ms)
    same_label = lag("predicted").over(request_spec).eqNullSafe(col("predicted"))
    return (
        windows.withColumn("opens", (follows_gap | ~same_label).cast("int"))
        .withColumn("run_no", F.sum("opens").over(request_spec))
        .groupBy(id_column, "run_no")
        .agg(
            F.min("window_start").alias("run_start"),
            try_add(F.max("window_start"), lit(window_ms)).alias("run_end"),
            first("predicted").alias("predicted"),
            count("*").alias("n_windows"),
        )
        .drop("run_no")
    )


def aggregate_daily_activity_time(
    windows: DataFrame, id_column: str, *, window_ms: int = WINDOW_MS
) -> DataFrame:
    """Return the total duration per device, UTC day and label, deduplicating resent windows."""
    deduplicated = first_per_key(
        windows, ["imei", "window_start"], ["received_at", id_column]
    )
    activity_date = utc_date(col("window_start")).alias("activity_date")
    return deduplicated.groupBy("imei", activity_date, "predicted").agg(
        count("*").alias("n_windows"), (count("*") * window_ms).alias("duration_ms")
    )


def check_upload_labels(windows: DataFrame) -> DataFrame:
    """Compare each upload's label with the most frequent prediction for its windows."""
    most_frequent = when(
        count("predicted") > 0, majority_label(array(*label_counts("predicted")))
    )
    return (
        windows.groupBy("upload_id", *SERIES_KEY)
        .agg(
            count("*").alias("n_windows"),
            count_if(col("predicted") == col("activity")).alias("n_agree"),
            most_frequent.alias("recognized"),
        )
        .withColumn("disputed", col("recognized") != col("activity"))
    )


def check_session_labels(windows: DataFrame) -> DataFrame:
    """Count each session's predictions per label and its misclassified windows."""
    return windows.groupBy(*SESSION_KEY).agg(
        count("*").alias("n_windows"),
        *label_counts("predicted"),
        count_misclassified("predicted").alias("n_wrong"),
    )
