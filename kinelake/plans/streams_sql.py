"""DuckDB SQL equivalents of the final tables produced by the queries in ``streams``."""

from __future__ import annotations

from kinelake.plans import shared_sql as sql
from kinelake.plans.recognition_sql import RECOGNIZE_REQUESTS, RECOGNIZED_WINDOWS
from kinelake.plans.requests_sql import UPLOADS_WITH_RETRAIN_COUNTER
from kinelake.plans.store_sql import POSTED_READINGS

STREAM_INGEST_REQUESTS = f"""
    SELECT *, false AS is_new FROM stored_features
    UNION ALL
    SELECT {sql.RECORD_LIST}, true FROM ({sql.new_records(sql.records(POSTED_READINGS))})"""

STREAM_RECOGNIZE = f"""
    SELECT id AS request_id, window_start, forest_predicted AS predicted
    FROM ({RECOGNIZED_WINDOWS})"""

STREAM_RECOGNIZE_REQUESTS = RECOGNIZE_REQUESTS

STREAM_RETRAIN_TRIGGER = f"""
    SELECT row_number() OVER (ORDER BY seq_no) AS firing_no, id AS upload_id,
           seq_no - lag(seq_no, 1, 0) OVER (ORDER BY seq_no) AS n_uploads, reached AS n_records
    FROM ({UPLOADS_WITH_RETRAIN_COUNTER}) WHERE reached > 100"""

STREAM_INSERT_SAMPLES = f"""
    SELECT {sql.SAMPLE_LIST}, id AS upload_id, pos FROM ({sql.UPLOAD_READINGS})
    QUALIFY row_number() OVER (PARTITION BY imei, timestamp_ms ORDER BY received_at, id, pos) = 1"""

STREAM_ACTIVITY_SESSIONS = f"""
    SELECT imei, activity, session_start, session_end, n_samples AS n_times
    FROM ({sql.sessions(sql.UPLOAD_READINGS)})"""

STREAM_MODEL_ERROR = f"""
    SELECT received_at::DATE AS received_date, model_name, count(*) AS n_windows,
           count(*) FILTER (predicted <> activity) AS n_wrong, n_wrong / n_windows AS error_rate
    FROM ({sql.unpivot_by_model(sql.UPLOAD_RECORDS)}) WHERE activity IN (0, 1, 2)
    GROUP BY received_date, model_name"""
