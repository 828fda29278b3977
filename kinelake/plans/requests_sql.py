"""DuckDB SQL equivalents of the queries in ``requests``."""

from __future__ import annotations

from kinelake.plans import shared_sql as sql
from kinelake.schemas import SAMPLES

WINDOW_FEATURES = f"""
    SELECT id AS request_id, window_start, n AS n_readings, {sql.FEATURE_LIST}
    FROM ({sql.REQUEST_WINDOWS})"""

UPLOAD_FEATURE_RECORDS = (
    f"SELECT id AS upload_id, {sql.RECORD_LIST} FROM ({sql.UPLOAD_RECORDS})"
)

_SERIES_WINDOW_READINGS = (
    f"FROM ({sql.assign_windows(sql.UPLOAD_READINGS, 'id, imei, activity')}) WHERE kept"
)

UPLOAD_RECORDS_BY_SERIES = f"""
    SELECT id AS upload_id, imei, activity, window_start AS timestamp_start,
           TRY_CAST(window_start::HUGEINT + 5000 AS BIGINT) AS timestamp_stop,
           n AS n_readings, {sql.FEATURE_LIST}
    FROM ({sql.features(_SERIES_WINDOW_READINGS, "id, imei, activity, window_start", signal="y")})"""

UPLOAD_WINDOWS = f"""
    SELECT id AS upload_id, window_start, n_readings, kept,
           TRY_CAST(if(kept, head_ms + 5000::HUGEINT * (place - 1), NULL) AS BIGINT)
               AS timestamp_start,
           TRY_CAST(timestamp_start::HUGEINT - window_start AS BIGINT) AS drift_ms
    FROM (SELECT id, window_start, kept, count(*) AS n_readings,
                 row_number() OVER (PARTITION BY id, kept ORDER BY window_start) AS place
          FROM ({sql.assign_windows(sql.UPLOAD_READINGS)}) GROUP BY id, window_start, kept)
    JOIN (SELECT id, timestamp_ms AS head_ms FROM ({sql.UPLOAD_READINGS}) WHERE pos = 0)
    USING (id)"""

PEAK_READINGS = f"""
    SELECT id AS upload_id, pos, window_start, timestamp_ms,
           TRY_CAST(trunc(x::DOUBLE) AS BIGINT) AS peak_signal,
           0.9::DOUBLE * max(y::DOUBLE) OVER (PARTITION BY id, window_start) AS threshold
    FROM ({sql.assign_windows(sql.UPLOAD_READINGS)}) WHERE kept QUALIFY trunc(x::DOUBLE) > threshold"""

_HAS_NULL_FIELD = " OR ".join(f"reading.{name} IS NULL" for name in SAMPLES.names)

UPLOAD_QUALITY_REPORT = f"""
    SELECT upload_id, count(pos) AS n_readings, any_value(n_incomplete) AS n_incomplete,
           count(DISTINCT imei) AS n_devices, count(DISTINCT activity) AS n_labels,
           min(timestamp_ms) AS first_ms, max(timestamp_ms) AS last_ms,
           count(*) FILTER (timestamp_ms < time_before) AS n_backward,
           count(pos) - count(DISTINCT timestamp_ms) AS n_repeated_times,
           count(*) FILTER (step > 400) AS n_gaps
    FROM (SELECT DISTINCT upload_id,
                 coalesce(len([1 FOR reading IN readings IF {_HAS_NULL_FIELD}]), 0) AS n_incomplete
          FROM uploads)
    LEFT JOIN (SELECT *, lag(timestamp_ms) OVER (PARTITION BY id ORDER BY pos) AS time_before
               FROM ({sql.with_time_deltas(sql.UPLOAD_READINGS, "id")})) ON id = upload_id
    GROUP BY upload_id"""

UPLOADS_WITH_RETRAIN_COUNTER = sql.with_retrain_counter(
    f"""SELECT upload_id AS id, received_at, count(*) FILTER (kept) AS n_records
        FROM (SELECT DISTINCT upload_id, received_at FROM uploads)
        LEFT JOIN ({UPLOAD_WINDOWS}) USING (upload_id) GROUP BY ALL"""
)

RETRAIN_TRIGGER = f"""
    SELECT id AS upload_id, seq_no, n_records, reached > 100 AS fires,
           if(fires, 0, reached) AS counter_after
    FROM ({UPLOADS_WITH_RETRAIN_COUNTER})"""
