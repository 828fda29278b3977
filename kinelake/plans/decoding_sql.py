"""DuckDB SQL equivalents of the queries in ``decoding``."""

from __future__ import annotations

from kinelake.plans import shared_sql as sql
from kinelake.schemas import JSON_READING, SAMPLES

_FIELDS = [
    (
        f"json_extract(element, '$.{json_field.name}')",
        json_field.dataType.simpleString(),
        name,
    )
    for json_field, name in zip(JSON_READING, SAMPLES.names)
]
_VALUES = ", ".join(
    f"coalesce(TRY_CAST({expr} AS {sql_type}), 0) AS {name}"
    for expr, sql_type, name in _FIELDS
)
_FIELD_IS_NULL = [
    f"(coalesce(json_type({expr}), 'NULL') = 'NULL')" for expr, _, _ in _FIELDS
]
_ALL_FIELDS_VALID = " AND ".join(
    f"""({is_null} OR json_type({expr}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         AND coalesce(isfinite(TRY_CAST({expr} AS {sql_type})), false))"""
    for is_null, (expr, sql_type, _) in zip(_FIELD_IS_NULL, _FIELDS)
)

# DuckDB's JSON parser accepts NaN, infinities and trailing commas, so reject them explicitly
# when they appear outside string literals.
_PARSED_ARRAYS = r"""
    SELECT DISTINCT ON (body_id) body_id AS id, received_at, endpoint,
           CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\[') AND NOT regexp_matches(
                    regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
                THEN json_extract(body, '$[*]') END AS elements
    FROM request_bodies"""

_ELEMENTS = f"""
    SELECT id, received_at, endpoint, pos::INTEGER AS pos, {_VALUES},
           {" + ".join(f"{is_null}::INTEGER" for is_null in _FIELD_IS_NULL)} AS n_unsent,
           coalesce(json_type(element) = 'OBJECT', false) AND {_ALL_FIELDS_VALID} AS fits
    FROM (SELECT * EXCLUDE (elements), unnest(elements) AS element,
                 generate_subscripts(elements, 1) - 1 AS pos FROM ({_PARSED_ARRAYS}))"""

BODY_READINGS = (
    f"SELECT * FROM ({_ELEMENTS}) QUALIFY bool_and(fits) OVER (PARTITION BY id)"
)

VALIDATED_BODIES = f"""
    SELECT id, received_at, endpoint, elements IS NOT NULL AND coalesce(all_fit, true) AS accepted,
           if(accepted, len(elements), 0) AS n_readings, coalesce(n_unsent, 0)::BIGINT AS n_unsent
    FROM ({_PARSED_ARRAYS})
    LEFT JOIN (SELECT id, bool_and(fits) AS all_fit, sum(n_unsent) AS n_unsent
               FROM ({_ELEMENTS}) GROUP BY id) USING (id)"""

DECODE_REQUEST_BODIES = (
    f"SELECT id AS body_id, pos, {sql.SAMPLE_LIST} FROM ({BODY_READINGS})"
)

# Covers every output column except the free-text ``reason``.
BODY_STATUSES = f"""
    SELECT id AS body_id, deliveries,
           CASE WHEN endpoint NOT IN ('/data', '/recognize') THEN 'unknown_endpoint'
                WHEN NOT accepted THEN 'rejected'
                WHEN checked.n_readings = 0 THEN 'empty' ELSE 'ok' END AS status,
           if(status IN ('ok', 'empty'), checked.n_readings, NULL) AS n_readings,
           if(status IN ('ok', 'empty'), n_unsent, NULL) AS n_defaulted
    FROM ({VALIDATED_BODIES}) checked
    JOIN (SELECT body_id AS id, count(*) AS deliveries FROM request_bodies GROUP BY ALL)
    USING (id)"""

READ_RECORDING_FILES = r"""
    WITH lines AS (
        SELECT recording_id, layout, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT *, regexp_split_to_array(csv_text, '\r?\n') AS parts FROM recording_files)),
    parsed AS (
        SELECT *, string_split(line, ',') AS fields,
               if(regexp_full_match(fields[1], '[+-]?\d+'),
                  TRY_CAST(fields[1] AS BIGINT), NULL) AS time,
               [if(regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                   AND isfinite(TRY_CAST(field AS DOUBLE)), TRY_CAST(field AS DOUBLE), NULL)
                FOR field IN string_split(line, ',')] AS numbers
        FROM lines WHERE line <> '')
    SELECT recording_id, layout, line_no::INTEGER AS line_no,
           CASE layout
               WHEN 'axes' THEN len(fields) = 3 AND list_count(numbers) = 3
               WHEN 'signal' THEN len(fields) = 2 AND time IS NOT NULL AND numbers[2] IS NOT NULL
               WHEN 'times' THEN len(fields) = 1 AND time IS NOT NULL
               ELSE false END AS is_valid,
           if(is_valid AND layout <> 'axes', time, NULL) AS timestamp_ms,
           if(is_valid AND layout = 'axes', numbers[1], NULL) AS x,
           if(is_valid AND layout = 'axes', numbers[2], NULL) AS y,
           if(is_valid AND layout = 'axes', numbers[3], NULL) AS z,
           if(is_valid AND layout = 'signal', numbers[2], NULL) AS signal_value
    FROM parsed"""

_VALID_LINES = f"SELECT * FROM ({READ_RECORDING_FILES}) WHERE is_valid"

RECORDING_FEATURES = f"""
    SELECT recording_id, n AS n_readings, {sql.FEATURE_LIST}
    FROM ({sql.features(_VALID_LINES, "recording_id", "trunc(signal_value)")}) WHERE n > 0"""

RECORDING_SESSIONS = f"""
    SELECT recording_id, session_start, session_end, n_samples AS n_times, n_windows
    FROM ({sql.sessions(_VALID_LINES + " AND layout = 'times'", "recording_id", 500)})"""
