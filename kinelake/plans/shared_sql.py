"""Shared SQL builders for the DuckDB queries, written for readability rather than performance."""

from __future__ import annotations

from kinelake.schemas import AXES, FEATURES, RECORDS, SAMPLES, WEARER_COLUMNS

FEATURE_LIST = ", ".join(FEATURES)
SAMPLE_LIST = ", ".join(SAMPLES.names)
RECORD_LIST = ", ".join(RECORDS.names)

TRAINING_EXAMPLES = "SELECT * FROM stored_features WHERE activity IN (0, 1, 2)"


def readings(table: str, id_column: str) -> str:
    """Deduplicate requests and unnest their readings, with ``id``, ``received_at`` and ``pos``."""
    fields = ", ".join(
        f"coalesce(reading.{name}, 0) AS {name}" for name in SAMPLES.names
    )
    return f"""
        SELECT id, received_at, pos::INTEGER AS pos, {fields}
        FROM (SELECT {id_column} AS id, received_at, unnest(readings) AS reading,
                     generate_subscripts(readings, 1) - 1 AS pos
              FROM (SELECT DISTINCT ON ({id_column}) * FROM {table}))"""


def assign_windows(source_sql: str, partition_by: str = "id") -> str:
    """Assign readings to five-second tumbling windows, adding ``window_start`` and ``kept``."""
    return f"""
        SELECT *,
               (first_ms + (timestamp_ms - first_ms) // 5000 * 5000)::BIGINT AS window_start,
               window_start < last_ms - 2500 AS kept
        FROM (SELECT *, min(timestamp_ms::HUGEINT) OVER (PARTITION BY {partition_by}) AS first_ms,
                        max(timestamp_ms::HUGEINT) OVER (PARTITION BY {partition_by}) AS last_ms
              FROM ({source_sql}))"""


def features(source_sql: str, keys: str, signal: str = "trunc(x)") -> str:
    """Group by ``keys`` and compute the reading count ``n`` and the eleven features."""
    double_casts = ", ".join(f"{axis}::DOUBLE AS {axis}" for axis in AXES)
    means = ", ".join(f"avg({axis}) AS mean_{axis}" for axis in AXES)
    variances = ", ".join(
        f"coalesce(var_samp({axis}), 0) AS variance_{axis}" for axis in AXES
    )
    avg_abs_diffs = ", ".join(
        f"avg(abs({axis} - mean_{axis})) AS avg_abs_diff_{axis}" for axis in AXES
    )
    return f"""
        WITH members AS (SELECT * REPLACE ({double_casts}) FROM ({source_sql})),
        moments AS (
            SELECT {keys}, count(y) AS n, {means}, {variances}, max(y) AS max_y,
                   avg(sqrt(x * x + y * y + z * z)) AS resultant
            FROM members GROUP BY {keys}),
        spreads AS (
            SELECT {keys}, {avg_abs_diffs} FROM members JOIN moments USING ({keys}) GROUP BY {keys}),
        peak_steps AS (
            SELECT {keys}, time - lag(time) OVER (PARTITION BY {keys} ORDER BY time) AS step
            FROM (SELECT DISTINCT {keys}, timestamp_ms::HUGEINT AS time
                  FROM members JOIN moments USING ({keys}) WHERE {signal} > 0.9::DOUBLE * max_y)),
        peaks AS (SELECT {keys}, avg(step::DOUBLE) AS mean_step FROM peak_steps GROUP BY {keys})
        SELECT {keys}, n, {FEATURE_LIST}
        FROM (SELECT *, coalesce(mean_step, 0) AS avg_time_peak
              FROM moments JOIN spreads USING ({keys}) LEFT JOIN peaks USING ({keys}))"""


def records(source_sql: str) -> str:
    """Build one feature record per retained window of each request.

    The wearer attributes and the base timestamp come from the request's first reading.
    """
    retained_sql = f"SELECT * FROM ({assign_windows('FROM sent')}) WHERE kept"
    return f"""
        WITH sent AS ({source_sql})
        SELECT *,
               (row_number() OVER (PARTITION BY id ORDER BY window_start) - 1)::INT AS window_no,
               TRY_CAST(head_ms + 5000::HUGEINT * window_no AS BIGINT) AS timestamp_start,
               TRY_CAST(head_ms + 5000::HUGEINT * (window_no + 1) AS BIGINT) AS timestamp_stop
        FROM ({features(retained_sql, "id, window_start")})
        JOIN (SELECT id, received_at, {", ".join(WEARER_COLUMNS)}, timestamp_ms AS head_ms
              FROM sent WHERE pos = 0) USING (id)"""


def new_samples(source_sql: str) -> str:
    """Select the first-received reading for each key not already in ``stored_samples``."""
    return f"""
        SELECT * FROM ({source_sql}) ANTI JOIN stored_samples USING (imei, timestamp_ms)
        QUALIFY row_number() OVER (
            PARTITION BY imei, timestamp_ms ORDER BY received_at, id, pos) = 1"""


def new_records(source_sql: str, order: str = "received_at, id") -> str:
    """Select the first record by ``order`` for each key not already in ``stored_features``.

    Records with a null ``timestamp_stop`` are dropped.
    """
    key = "imei, timestamp_start, timestamp_stop"
    return f"""
        SELECT * FROM ({source_sql}) ANTI JOIN stored_features USING ({key})
        WHERE timestamp_stop IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1"""


def with_time_deltas(source_sql: str, partition_by: str = "imei, activity") -> str:
    """Add ``prev_ms`` and the time delta ``step``, both null for a series' first sample."""
    return f"""
        SELECT *, lag(timestamp_ms) OVER (PARTITION BY {partition_by} ORDER BY timestamp_ms) AS prev_ms,
               timestamp_ms::HUGEINT - prev_ms AS step
        FROM ({source_sql})"""


def sessions(
    source_sql: str, partition_by: str = "imei, activity", window_ms: int = 5000
) -> str:
    """Sessionize the distinct timestamps of each series."""
    timestamps_sql = f"SELECT DISTINCT {partition_by}, timestamp_ms FROM ({source_sql})"
    return f"""
        SELECT *, sum(n_samples) OVER (PARTITION BY {partition_by}) AS series_samples,
               floor((session_end - session_start) / {window_ms}
                     + if(count(*) OVER (PARTITION BY {partition_by}) > 1, 0.5, 0))::BIGINT AS n_windows
        FROM (SELECT {partition_by}, session_no::BIGINT AS session_no, min(timestamp_ms) AS session_start,
                     max(timestamp_ms) AS session_end, count(*) AS n_samples
              FROM (SELECT *, sum(if(step <= 400, 0, 1))
                              OVER (PARTITION BY {partition_by} ORDER BY timestamp_ms) AS session_no
                    FROM ({with_time_deltas(timestamps_sql, partition_by)}))
              GROUP BY {partition_by}, session_no)"""


def history_window_samples(source_sql: str, n_windows_expr: str = "n_windows") -> str:
    """Range-join each history window to the same device's samples within its time bounds."""
    return f"""
        WITH history AS ({source_sql})
        SELECT w.*, s.activity AS sample_activity, s.* EXCLUDE (imei, activity)
        FROM (SELECT imei, activity, session_start, session_end,
                     session_start + 5000 * unnest(range({n_windows_expr})) AS window_start
              FROM ({sessions("FROM history")}) WHERE series_samples > 100) w
        JOIN history s ON s.imei = w.imei AND s.timestamp_ms >= w.window_start
                      AND s.timestamp_ms < w.window_start::HUGEINT + 5000"""


def history_windows(source_sql: str) -> str:
    """Compute the features of each history window."""
    return features(
        history_window_samples(source_sql),
        "imei, activity, session_start, window_start",
    )


def decision_paths(source_sql: str) -> str:
    """Pair each row with every node on its decision path through each tree in ``model_nodes``."""
    return f"""
        WITH RECURSIVE walk AS (
            SELECT item, [{FEATURE_LIST}] AS vector, node
            FROM ({source_sql}) item, model_nodes node WHERE node.node_no = 1
            UNION ALL
            SELECT item, vector, child
            FROM walk JOIN model_nodes child
              ON child.model_name = node.model_name AND child.tree_no = node.tree_no
             AND child.node_no = 2 * node.node_no
                                 + (vector[node.feature_index + 1] > node.threshold)::INTEGER
            WHERE node.feature_index >= 0)
        SELECT item, node FROM walk"""


def with_predictions(source_sql: str) -> str:
    """Add forest ``votes``, both models' predictions and the tree's leaf to each distinct row."""
    vote_counts = ", ".join(
        f"count(*) FILTER (node.model_name = 'forest' AND node.activity = {label})::INTEGER"
        for label in range(3)
    )
    return f"""
        SELECT unnest(item), votes, leaf_no, tree_predicted,
               (list_position(votes, list_max(votes)) - 1)::INTEGER AS forest_predicted
        FROM (SELECT item, [{vote_counts}] AS votes,
                     max(node.node_no) FILTER (node.model_name = 'tree') AS leaf_no,
                     max(node.activity) FILTER (node.model_name = 'tree') AS tree_predicted
              FROM ({decision_paths(source_sql)}) WHERE node.feature_index = -1 GROUP BY item)"""


def unpivot_by_model(source_sql: str) -> str:
    """Score each row and unpivot to one row per model, with ``model_name`` and ``predicted``."""
    return f"""
        SELECT *, unnest(['forest', 'tree']) AS model_name,
               unnest([forest_predicted, tree_predicted]) AS predicted
        FROM ({with_predictions(source_sql)})"""


def with_retrain_counter(uploads_sql: str) -> str:
    """Add ``seq_no`` and ``reached``, the retraining counter before any reset, to each upload.

    The input must have an ``n_records`` column.
    """
    return f"""
        WITH RECURSIVE arrivals AS MATERIALIZED (
            SELECT *, row_number() OVER (ORDER BY received_at, id) AS seq_no FROM ({uploads_sql})),
        replay AS (
            SELECT 0::BIGINT AS seq_no, 0::BIGINT AS reached
            UNION ALL
            SELECT arrivals.seq_no, if(reached > 100, 0, reached) + n_records
            FROM replay JOIN arrivals ON arrivals.seq_no = replay.seq_no + 1)
        SELECT * FROM arrivals JOIN replay USING (seq_no)"""


UPLOAD_READINGS = readings("uploads", "upload_id")
UPLOAD_RECORDS = records(UPLOAD_READINGS)
REQUEST_WINDOWS = records(readings("recognition_requests", "request_id"))
