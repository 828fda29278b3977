"""DuckDB SQL equivalents of the queries in ``lookups``."""

from __future__ import annotations

from kinelake.plans import shared_sql as sql

LOOKUP_DEVICE_SAMPLES = """
    SELECT * FROM stored_samples
    WHERE imei IN (SELECT imei FROM store_requests WHERE kind = 'get_samples')"""

LOOKUP_DEVICE_FEATURES = """
    SELECT * FROM stored_features
    WHERE imei IN (SELECT imei FROM store_requests WHERE kind = 'get_features')"""

LOOKUP_ACTIVITY_TIMES = """
    SELECT imei, activity, timestamp_ms,
           row_number() OVER (PARTITION BY imei, activity ORDER BY timestamp_ms) AS seq_no
    FROM stored_samples
    SEMI JOIN (FROM store_requests WHERE kind = 'get_times') USING (imei, activity)"""

TIME_RANGE_SLICES = """
    SELECT ticket_id, imei, s.activity, timestamp_ms, x::DOUBLE AS x, y::DOUBLE AS y, z::DOUBLE AS z
    FROM (SELECT DISTINCT * FROM store_requests WHERE kind = 'get_range')
    JOIN stored_samples s USING (imei)
    WHERE from_ms <= timestamp_ms AND timestamp_ms < to_ms"""

TIME_RANGE_FEATURES = f"""
    SELECT ticket_id, imei, n AS n_samples, {sql.FEATURE_LIST}
    FROM ({sql.features(TIME_RANGE_SLICES, "ticket_id, imei")})"""
