"""Split requests into windows and compute their features.

A request, labelled or not, is one row with an array of readings. Logs have at-least-once delivery,
and missing fields default to 0. Deduplication shuffles the arrays once, by request ID and with only
the required fields. All later steps reuse that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    array_size,
    arrays_zip,
    coalesce,
    col,
    count,
    first,
    get,
    inline,
    lit,
    posexplode,
    row_number,
    struct,
    transform,
    try_add,
    try_subtract,
    when,
)

from kinelake.functions.motion import PEAKS_ON_TRUNCATED_X, PEAKS_ON_Y, PeakRule
from kinelake.functions.time import exceeds_interval, window_start
from kinelake.operators.features import features_per_window
from kinelake.schemas import (
    AXES,
    READING_ORDER,
    RECORDS,
    SAMPLES,
    SERIES_KEY,
    UPLOAD_ORDER,
    WEARER_COLUMNS,
)
from kinelake.settings import MIN_LAST_WINDOW_MS, WINDOW_MS

_MOTION_FIELDS = ("timestamp_ms", *AXES)


@dataclass(frozen=True)
class Windowing:
    """Half-open tumbling windows aligned to a series' earliest timestamp.

    A window is kept if the series continues for more than ``min_tail_ms`` after the window start.
    """

    window_ms: int = WINDOW_MS
    min_tail_ms: int = MIN_LAST_WINDOW_MS

    def start_of(self, timestamp: Column) -> Column:
        return window_start(timestamp, col("first_ms"), self.window_ms)

    def keeps(self, start: Column) -> Column:
        return exceeds_interval(start, col("last_ms"), self.min_tail_ms)

    def assign(self, readings: DataFrame) -> DataFrame:
        """Add ``window_start`` and ``kept`` to readings that have ``first_ms`` and ``last_ms``."""
        windowed = readings.withColumn(
            "window_start", self.start_of(col("timestamp_ms"))
        )
        return windowed.withColumn("kept", self.keeps(col("window_start")))


STANDARD_WINDOWS = Windowing()


def reading_field_values(field: str) -> Column:
    """Return an array of one field's values from a request's readings, with nulls replaced by 0."""
    return transform(f"readings.{field}", lambda value: _coalesce_zero(value, field))


def explode_readings(
    requests: DataFrame,
    id_column: str,
    fields: Sequence[str] = tuple(SAMPLES.names),
    request_cols: Sequence[Column] = (),
    *,
    distinct: bool = False,
) -> DataFrame:
    """Deduplicate requests and explode them into one row per reading, with array index ``pos``.

    The output has the ID column, ``received_at``, ``request_cols``, ``pos`` and ``fields``.
    Set ``distinct`` to skip deduplication when the requests are already known to be unique.
    """
    projected = requests.select(
        id_column,
        "received_at",
        *request_cols,
        *(f"readings.{field}" for field in fields),
    )
    if not distinct:
        projected = projected.dropDuplicates([id_column])
    metadata_cols = [name for name in projected.columns if name not in fields]
    return projected.select(
        *metadata_cols, posexplode(arrays_zip(*fields)).alias("pos", "reading")
    ).select(
        *metadata_cols,
        "pos",
        *(
            _coalesce_zero(col("reading")[field], field).alias(field)
            for field in fields
        ),
    )


def explode_uploads(uploads: DataFrame) -> DataFrame:
    """Explode uploads into candidate rows for a samples table, with upload metadata and ``pos``.

    Duplicate uploads are retained, which saves a shuffle when the caller deduplicates by key.
    """
    return uploads.select(
        *UPLOAD_ORDER, posexplode("readings").alias("pos", "reading")
    ).select(
        *READING_ORDER,
        *(
            _coalesce_zero(col("reading")[field], field).alias(field)
            for field in SAMPLES.names
        ),
    )


def windowed_readings(
    requests: DataFrame,
    id_column: str,
    fields: Sequence[str] = _MOTION_FIELDS,
    *,
    windowing: Windowing = STANDARD_WINDOWS,
    carried: Sequence[Column] = (),
    distinct: bool = False,
) -> DataFrame:
    """Return the readings with their ``window_start`` and whether that window is ``kept``.

    Each request is treated as one series. Its first reading supplies the wearer columns and the
    timestamp ``head_ms``. ``carried`` lists additional request columns to pass through.
    """
    timestamps = reading_field_values("timestamp_ms")
    request_cols = [
        *(_first_reading_value(field).alias(field) for field in WEARER_COLUMNS),
        _first_reading_value("timestamp_ms").alias("head_ms"),
        array_min(timestamps).alias("first_ms"),
        array_max(timestamps).alias("last_ms"),
        *carried,
    ]
    readings = explode_readings(
        requests, id_column, fields, request_cols, distinct=distinct
    )
    return windowing.assign(readings)


def request_features(
    requests: DataFrame,
    id_column: str,
    *,
    windowing: Windowing = STANDARD_WINDOWS,
    peaks: PeakRule = PEAKS_ON_TRUNCATED_X,
    distinct: bool = False,
) -> DataFrame:
    """Return one row per kept window with its features, request arrival time and wearer columns."""
    readings = windowed_readings(
        requests, id_column, windowing=windowing, distinct=distinct
    )
    kept_readings = readings.filter("kept")
    metadata_aggs = [
        first(name).alias(name) for name in ("received_at", *WEARER_COLUMNS, "head_ms")
    ]
    return features_per_window(
        kept_readings, ["window_start", id_column], peaks=peaks, extra=metadata_aggs
    )


def feature_records(
    uploads: DataFrame,
    *,
    windowing: Windowing = STANDARD_WINDOWS,
    peaks: PeakRule = PEAKS_ON_TRUNCATED_X,
    distinct: bool = False,
) -> DataFrame:
    """Build candidate feature table rows from uploads, with ``received_at`` and ``upload_id``."""
    windows = request_features(
        uploads, "upload_id", windowing=windowing, peaks=peaks, distinct=distinct
    )
    records = _with_timestamps(windows, _sequential_timestamp(windowing), windowing)
    return records.select(*UPLOAD_ORDER, *RECORDS.names)


def series_records(
    uploads: DataFrame,
    *,
    windowing: Windowing = STANDARD_WINDOWS,
    peaks: PeakRule = PEAKS_ON_Y,
) -> DataFrame:
    """Compute window features per upload, device and label, using the actual window timestamps."""
    keys = ["upload_id", *SERIES_KEY]
    series_spec = Window.partitionBy(*keys)
    readings = explode_readings(
        uploads, "upload_id", (*SERIES_KEY, *_MOTION_FIELDS)
    ).select(
        "*",
        F.min("timestamp_ms").over(series_spec).alias("first_ms"),
        F.max("timestamp_ms").over(series_spec).alias("last_ms"),
    )
    kept_readings = windowing.assign(readings).filter("kept")
    windows = features_per_window(kept_readings, ["window_start", *keys], peaks=peaks)
    return _with_timestamps(windows, col("window_start"), windowing)


def window_layout(
    uploads: DataFrame, *, windowing: Windowing = STANDARD_WINDOWS
) -> DataFrame:
    """Return each upload's non-empty windows, with the feature table timestamp of those kept."""
    windows = (
        windowed_readings(uploads, "upload_id", ["timestamp_ms"], windowing=windowing)
        .groupBy("upload_id", "window_start", "kept", "head_ms")
        .agg(count("*").alias("n_readings"))
    )
    # Dropped windows sort last in an upload, so they don't affect the numbering of kept windows.
    stored_timestamp = when(col("kept"), _sequential_timestamp(windowing))
    return windows.withColumn("timestamp_start", stored_timestamp).select(
        "upload_id",
        "window_start",
        "n_readings",
        "kept",
        "timestamp_start",
        try_subtract("timestamp_start", "window_start").alias("drift_ms"),
    )


def record_counts(
    uploads: DataFrame, *, windowing: Windowing = STANDARD_WINDOWS
) -> DataFrame:
    """Compute ``n_records`` per distinct upload, within its row to avoid shuffling readings."""
    bounds = struct(
        array_min("times").alias("first_ms"), array_max("times").alias("last_ms")
    )
    # As plain columns, the bounds would be inlined into the lambdas and recomputed per reading.
    with_bounds = uploads.select(
        *UPLOAD_ORDER, reading_field_values("timestamp_ms").alias("times")
    ).select("*", inline(array(bounds)))
    window_starts = array_distinct(transform("times", windowing.start_of))
    n_records = list_length(F.filter(window_starts, windowing.keeps))
    return with_bounds.select(
        *UPLOAD_ORDER, n_records.alias("n_records")
    ).dropDuplicates(["upload_id"])


def list_length(values: Column | str) -> Column:
    """Return the length of an array as a bigint, or 0 if the array is null."""
    return coalesce(array_size(values), lit(0)).cast("long")


def _coalesce_zero(value: Column, field: str) -> Column:
    return coalesce(value, lit(0).cast(SAMPLES[field].dataType))


def _first_reading_value(field: str) -> Column:
    return _coalesce_zero(get(f"readings.{field}", 0), field)


def _sequential_timestamp(windowing: Windowing) -> Column:
    """Return the feature table timestamp: ``head_ms`` plus ``window_ms`` per preceding window.

    It differs from the actual start if the readings are out of order or an earlier window is empty.
    """
    window_index = (
        row_number().over(Window.partitionBy("upload_id").orderBy("window_start")) - 1
    )
    return try_add("head_ms", window_index.cast("long") * windowing.window_ms)


def _with_timestamps(
    windows: DataFrame, start: Column, windowing: Windowing
) -> DataFrame:
    """Add the start and stop timestamps. A 64-bit overflow yields null instead of an error."""
    stop = try_add("timestamp_start", lit(windowing.window_ms))
    return windows.withColumn("timestamp_start", start).withColumn(
        "timestamp_stop", stop
    )
