"""Column names and fixed schemas of the data that the library reads and stores."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
FLOAT = FloatType()
DOUBLE = DoubleType()
STRING = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

AXES = ("x", "y", "z")
PROFILE_COLUMNS = ("height", "weight", "age", "gender")
WEARER_COLUMNS = ("imei", *PROFILE_COLUMNS, "activity")

# The eleven features by group, in feature vector order.
FEATURE_GROUPS = {
    "mean": ("mean_x", "mean_y", "mean_z"),
    "variance": ("variance_x", "variance_y", "variance_z"),
    "avg_abs_diff": ("avg_abs_diff_x", "avg_abs_diff_y", "avg_abs_diff_z"),
    "resultant": ("resultant",),
    "avg_time_peak": ("avg_time_peak",),
}
FEATURES = tuple(name for group in FEATURE_GROUPS.values() for name in group)

SERIES_KEY = ("imei", "activity")
SAMPLE_KEY = ("imei", "timestamp_ms")
RECORD_KEY = ("imei", "timestamp_start", "timestamp_stop")
SESSION_KEY = (*SERIES_KEY, "session_start")
WINDOW_KEY = (*SERIES_KEY, "window_start")

# Sort keys that define the arrival order of uploads and their readings.
UPLOAD_ORDER = ("received_at", "upload_id")
READING_ORDER = (*UPLOAD_ORDER, "pos")


def build_schema(
    base: Iterable[StructField] = (), /, **columns: DataType
) -> StructType:
    """Build a schema from the fields of ``base`` followed by the given nullable columns."""
    return StructType(
        [*base, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


_WEARER_SCHEMA = build_schema(
    imei=LONG, **dict.fromkeys(PROFILE_COLUMNS, INT), activity=INT
)
_AXIS_TYPES = dict.fromkeys(AXES, FLOAT)
_FEATURE_TYPES = dict.fromkeys(FEATURES, DOUBLE)

SAMPLES = build_schema(_WEARER_SCHEMA, timestamp_ms=LONG, **_AXIS_TYPES)
RECORDS = build_schema(
    _WEARER_SCHEMA, **_FEATURE_TYPES, timestamp_start=LONG, timestamp_stop=LONG
)
SESSIONS = build_schema(
    imei=LONG, activity=INT, session_start=LONG, session_end=LONG, n_samples=LONG
)
SERIES_TOTALS = build_schema(
    imei=LONG,
    activity=INT,
    series_sessions=LONG,
    series_samples=LONG,
    unsettled_starts=ArrayType(LONG),
    shelf=LONG,
)
HISTORY_WINDOWS = build_schema(
    imei=LONG, activity=INT, window_start=LONG, n_samples=LONG, **_FEATURE_TYPES
)

# Payload schema of a phone reading: same as ``SAMPLES``, but the time field is ``timestamp``.
JSON_READING = build_schema(_WEARER_SCHEMA, timestamp=LONG, **_AXIS_TYPES)

UPLOADS = build_schema(
    upload_id=LONG, received_at=TIMESTAMP, readings=ArrayType(SAMPLES)
)
RECOGNITION_REQUESTS = build_schema(
    request_id=LONG, received_at=TIMESTAMP, readings=ArrayType(SAMPLES)
)
REQUEST_BODIES = build_schema(
    body_id=LONG, received_at=TIMESTAMP, endpoint=STRING, body=STRING
)
RECORDING_FILES = build_schema(recording_id=LONG, layout=STRING, csv_text=STRING)
STORE_REQUESTS = build_schema(
    ticket_id=LONG,
    received_at=TIMESTAMP,
    kind=STRING,
    imei=LONG,
    activity=INT,
    from_ms=LONG,
    to_ms=LONG,
)
MODEL_NODES = build_schema(
    model_name=STRING,
    tree_no=LONG,
    node_no=LONG,
    feature_index=INT,
    threshold=DOUBLE,
    activity=INT,
)
