"""DuckDB SQL equivalents of the queries in ``history``."""

from __future__ import annotations

from kinelake.plans import shared_sql as sql
from kinelake.schemas import FEATURES

_STORED_SAMPLES = "FROM stored_samples"
_INSERTED_SAMPLES = sql.new_samples(sql.UPLOAD_READINGS)
_MERGED_SAMPLES = (
    f"FROM stored_samples UNION ALL SELECT {sql.SAMPLE_LIST} FROM ({_INSERTED_SAMPLES})"
)

SERIES_CATALOG = """
    SELECT imei, activity, count(*) AS n_samples, min(timestamp_ms) AS first_ms,
           max(timestamp_ms) AS last_ms, count(*) > 100 AS eligible,
           count(*) OVER (PARTITION BY imei) AS device_activities,
           count(*) OVER (PARTITION BY activity) AS activity_devices
    FROM stored_samples GROUP BY imei, activity"""

SAMPLE_DELTAS = f"""
    SELECT imei, activity, timestamp_ms, prev_ms, TRY_CAST(step AS BIGINT) AS delta_ms,
           sqrt(x::DOUBLE * x + y::DOUBLE * y + z::DOUBLE * z) AS magnitude
    FROM ({sql.with_time_deltas(_STORED_SAMPLES)}) WHERE step IS NOT NULL"""

SAMPLE_GAPS = f"""
    SELECT imei, activity, prev_ms AS gap_start, timestamp_ms AS gap_end,
           TRY_CAST(step AS BIGINT) AS gap_ms
    FROM ({sql.with_time_deltas(_STORED_SAMPLES)}) WHERE step > 400"""

ACTIVITY_SESSIONS = (
    f"SELECT * EXCLUDE (series_samples) FROM ({sql.sessions(_STORED_SAMPLES)})"
)

HISTORY_FEATURES = f"""
    SELECT imei, activity, window_start, n AS n_samples, {sql.FEATURE_LIST}
    FROM ({sql.history_windows(_STORED_SAMPLES)})"""

_CLIPPED_WINDOW_SAMPLES = f"""
    FROM ({sql.history_window_samples(_STORED_SAMPLES, "(session_end - session_start) // 5000")})
    WHERE sample_activity = activity AND timestamp_ms <= session_end"""

HISTORY_FEATURES_CLIPPED = f"""
    SELECT imei, activity, window_start, n AS n_samples, {sql.FEATURE_LIST}
    FROM ({sql.features(_CLIPPED_WINDOW_SAMPLES, "imei, activity, window_start", signal="y")})"""

HISTORY_WINDOW_MIXING = f"""
    SELECT imei, activity, window_start, session_start, session_end, count(*) AS n_samples,
           count(*) FILTER (sample_activity <> activity) AS n_other_activity,
           count(*) FILTER (timestamp_ms > session_end) AS n_past_end,
           count(*) FILTER (holders > 1) AS n_shared
    FROM (SELECT *, count(*) OVER (PARTITION BY imei, timestamp_ms) AS holders
          FROM ({sql.history_window_samples(_STORED_SAMPLES)}))
    GROUP BY ALL"""

_HISTORY_RECORDS = f"""
    SELECT *, window_start AS timestamp_start,
           TRY_CAST(window_start::HUGEINT + 5000 AS BIGINT) AS timestamp_stop
    FROM ({sql.history_windows(_STORED_SAMPLES)})
    JOIN (SELECT DISTINCT ON (imei, activity, window_start)
                 imei, activity, window_start, height, weight, age, gender
          FROM ({sql.history_window_samples(_STORED_SAMPLES)}) ORDER BY timestamp_ms)
    USING (imei, activity, window_start)"""

BACKFILL_FEATURE_TABLE = f"""
    SELECT {sql.RECORD_LIST} FROM ({sql.new_records(_HISTORY_RECORDS, order="activity")})"""

UPDATE_SESSIONS = f"""
    SELECT fresh.imei, fresh.activity, fresh.session_start, fresh.session_end, fresh.n_samples,
           (fresh.n_samples - coalesce(sum(stale.n_samples), 0))::BIGINT AS n_inserted,
           count(stale.imei) AS n_old_sessions,
           CASE count(stale.imei) WHEN 0 THEN 'new' WHEN 1 THEN 'grown' ELSE 'merged' END AS change
    FROM ({sql.sessions(_MERGED_SAMPLES)}) fresh
    LEFT JOIN ({sql.sessions(_STORED_SAMPLES)}) stale
      ON stale.imei = fresh.imei AND stale.activity = fresh.activity
     AND stale.session_start BETWEEN fresh.session_start AND fresh.session_end
    GROUP BY 1, 2, 3, 4, 5 HAVING n_inserted > 0"""

UPDATE_HISTORY_FEATURES = f"""
    SELECT imei, activity, window_start,
           CASE WHEN stale.n IS NULL THEN 'added' WHEN fresh.n IS NULL THEN 'removed'
                ELSE 'changed' END AS change,
           stale.n AS old_n_samples, fresh.n AS n_samples,
           {", ".join(f"fresh.{name}" for name in FEATURES)}
    FROM ({sql.history_windows(_MERGED_SAMPLES)}) fresh
    FULL JOIN ({sql.history_windows(_STORED_SAMPLES)}) stale USING (imei, activity, window_start)
    WHERE fresh.n IS DISTINCT FROM stale.n"""
