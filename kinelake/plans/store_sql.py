"""DuckDB SQL equivalents of the queries in ``store``."""

from __future__ import annotations

from kinelake.plans import shared_sql as sql
from kinelake.plans.decoding_sql import BODY_READINGS, VALIDATED_BODIES

OPEN_STORE = """
    SELECT 'samples' AS table_name, true AS namespace_exists, count(*) AS n_rows,
           count(DISTINCT imei) AS n_devices, min(timestamp_ms) AS first_ms,
           max(timestamp_ms) AS last_ms, count(*) = 0 AS is_empty
    FROM stored_samples
    UNION ALL
    SELECT 'features', true, count(*), count(DISTINCT imei), min(timestamp_start),
           max(timestamp_start), count(*) = 0
    FROM stored_features"""

POSTED_READINGS = f"SELECT * FROM ({BODY_READINGS}) WHERE endpoint = '/data'"

_RECEIPTS = f"""
    WITH posted AS MATERIALIZED ({POSTED_READINGS}),
    offered AS MATERIALIZED ({sql.records("FROM posted")})
    SELECT *,
           (SELECT count(*) FROM offered o WHERE o.id = body.id) AS n_records,
           (SELECT count(*) FROM ({sql.new_samples("FROM posted")}) s
            WHERE s.id = body.id) AS samples_inserted,
           (SELECT count(*) FROM ({sql.new_records("FROM offered")}) r
            WHERE r.id = body.id) AS records_inserted
    FROM ({VALIDATED_BODIES}) body WHERE endpoint = '/data'"""

INGEST_REQUESTS = f"""
    SELECT id AS body_id, accepted, n_readings, samples_inserted, n_records, records_inserted,
           reached > 100 AS retrain_due
    FROM ({sql.with_retrain_counter(_RECEIPTS)})"""

INSERT_SAMPLES_IF_ABSENT = f"""
    SELECT * FROM stored_samples
    UNION ALL SELECT {sql.SAMPLE_LIST} FROM ({sql.new_samples(sql.UPLOAD_READINGS)})"""

INSERT_FEATURES_IF_ABSENT = f"""
    SELECT * FROM stored_features
    UNION ALL SELECT {sql.RECORD_LIST} FROM ({sql.new_records(sql.UPLOAD_RECORDS)})"""

UPLOAD_CONFLICT_AUDIT = f"""
    SELECT r.id AS upload_id, r.pos, imei, timestamp_ms, h.id AS holder_upload_id,
           r.x = h.x AND r.y = h.y AND r.z = h.z AS same_axes,
           r.activity = h.activity AS same_label,
           (r.height, r.weight, r.age, r.gender) = (h.height, h.weight, h.age, h.gender)
               AS same_profile
    FROM ({sql.UPLOAD_READINGS}) r
    JOIN (FROM stored_samples UNION ALL BY NAME ({sql.new_samples(sql.UPLOAD_READINGS)})) h
    USING (imei, timestamp_ms)
    WHERE h.id IS NULL OR r.id <> h.id OR r.pos <> h.pos"""

DELETE_DEVICE_SAMPLES = """
    SELECT imei, named IS NOT NULL AS requested, coalesce(n_samples, 0) AS samples_before,
           if(requested, 0, samples_before) AS samples_after,
           coalesce(n_records, 0) AS features_after
    FROM (SELECT imei, count(*) AS n_samples FROM stored_samples GROUP BY imei)
    FULL JOIN (SELECT imei, count(*) AS n_records FROM stored_features GROUP BY imei) USING (imei)
    FULL JOIN (SELECT DISTINCT imei, true AS named FROM store_requests
               WHERE kind = 'delete' AND imei IS NOT NULL) USING (imei)"""

# Every sample version ever stored. ``epoch`` is the number of earlier deletes for its device.
SAMPLE_VERSIONS = f"""
    SELECT * FROM (
        SELECT *, 0 AS epoch FROM stored_samples
        UNION ALL BY NAME
        SELECT *, (SELECT count(DISTINCT ticket_id) FROM store_requests d
                   WHERE d.kind = 'delete' AND d.imei = r.imei
                     AND d.received_at < r.received_at) AS epoch
        FROM ({sql.UPLOAD_READINGS}) r)
    QUALIFY row_number() OVER (
        PARTITION BY imei, timestamp_ms, epoch ORDER BY received_at NULLS FIRST, id, pos) = 1"""

SERVE_STORE_REQUESTS = f"""
    WITH tickets AS (
        SELECT *, (SELECT count(DISTINCT ticket_id) FROM store_requests d
                   WHERE d.kind = 'delete' AND d.imei = t.imei
                     AND (d.received_at, d.ticket_id) < (t.received_at, t.ticket_id)) AS epoch
        FROM (SELECT DISTINCT * FROM store_requests) t),
    matches AS (
        SELECT ticket_id, id, timestamp_ms AS time,
               sqrt(x::DOUBLE ** 2 + y::DOUBLE ** 2 + z::DOUBLE ** 2) AS magnitude
        FROM tickets t JOIN ({SAMPLE_VERSIONS}) s USING (imei, epoch)
        WHERE (id IS NULL OR s.received_at <= t.received_at)
          AND (kind IN ('get_samples', 'delete')
               OR kind = 'get_times' AND s.activity = t.activity
               OR kind = 'get_range' AND from_ms <= timestamp_ms AND timestamp_ms < to_ms)
        UNION ALL
        SELECT ticket_id, id, timestamp_start, resultant
        FROM tickets t
        JOIN (FROM stored_features UNION ALL BY NAME ({sql.new_records(sql.UPLOAD_RECORDS)})) r
        USING (imei)
        WHERE (id IS NULL OR r.received_at <= t.received_at) AND kind = 'get_features')
    SELECT ticket_id, kind, imei, count(time) AS n_rows, count(id) AS n_uploaded,
           min(time) AS first_ms, max(time) AS last_ms, avg(magnitude) AS mean_magnitude
    FROM tickets LEFT JOIN matches USING (ticket_id) GROUP BY ALL"""

TRUNCATE_STORE_TABLES = """
    SELECT stage_no, table_name, if(list_contains(emptied, stage_no), 0, n) AS n_rows,
           n_rows = 0 AS is_empty, n_columns
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS stage_no
          FROM (SELECT 'samples' AS table_name, count(*) AS n, 10 AS n_columns, [3] AS emptied
                FROM stored_samples
                UNION ALL SELECT 'features', count(*), 19, [2, 3] FROM stored_features))"""
