"""DuckDB SQL equivalents of the queries in ``recognition``.

These statements assume that ``model_nodes`` contains both the forest and the tree.
"""

from __future__ import annotations

from kinelake.plans import shared_sql as sql
from kinelake.plans.decoding_sql import BODY_READINGS, VALIDATED_BODIES

_RECOGNITION_WINDOWS = sql.records(
    f"SELECT * FROM ({BODY_READINGS}) WHERE endpoint = '/recognize'"
)

RECOGNIZED_WINDOWS = sql.with_predictions(sql.REQUEST_WINDOWS)

RECOGNIZE_REQUESTS = f"""
    SELECT id AS body_id, accepted, if(accepted, coalesce(labels, []), NULL) AS activities
    FROM ({VALIDATED_BODIES})
    LEFT JOIN (SELECT id, list(forest_predicted ORDER BY window_start) AS labels
               FROM ({sql.with_predictions(_RECOGNITION_WINDOWS)}) GROUP BY id) USING (id)
    WHERE endpoint = '/recognize'"""

RECOGNIZE_WITH_TREE = f"""
    SELECT id AS request_id, window_start, window_no, leaf_no, tree_predicted AS predicted
    FROM ({RECOGNIZED_WINDOWS})"""

RECOGNIZED_ACTIVITY_RUNS = f"""
    SELECT id AS request_id, min(window_start) AS run_start,
           TRY_CAST(max(window_start)::HUGEINT + 5000 AS BIGINT) AS run_end,
           forest_predicted AS predicted, count(*) AS n_windows
    FROM (SELECT *, window_start::HUGEINT - 5000 * row_number()
                    OVER (PARTITION BY id, forest_predicted ORDER BY window_start) AS island
          FROM ({RECOGNIZED_WINDOWS}))
    GROUP BY id, forest_predicted, island"""

DAILY_ACTIVITY_TIME = f"""
    SELECT imei, epoch_ms(window_start)::DATE AS activity_date, forest_predicted AS predicted,
           count(*) AS n_windows, 5000 * count(*) AS duration_ms
    FROM (SELECT DISTINCT ON (imei, window_start) * FROM ({RECOGNIZED_WINDOWS})
          ORDER BY received_at, id)
    GROUP BY ALL"""

_LABEL_COUNTS = [f"count(*) FILTER (forest_predicted = {label})" for label in range(3)]

RECOGNIZE_HISTORY = f"""
    SELECT imei, activity, session_start, count(*) AS n_windows,
           {", ".join(f"{count} AS n_{label}" for label, count in enumerate(_LABEL_COUNTS))},
           count(*) FILTER (forest_predicted <> activity) AS n_wrong
    FROM ({sql.with_predictions(sql.history_windows("FROM stored_samples"))}) GROUP BY ALL"""

UPLOAD_LABEL_CHECK = f"""
    SELECT * EXCLUDE (counts), (list_position(counts, list_max(counts)) - 1)::INTEGER AS recognized,
           recognized <> activity AS disputed
    FROM (SELECT id AS upload_id, imei, activity, count(*) AS n_windows,
                 count(*) FILTER (forest_predicted = activity) AS n_agree,
                 [{", ".join(_LABEL_COUNTS)}] AS counts
          FROM ({sql.with_predictions(sql.UPLOAD_RECORDS)}) GROUP BY ALL)"""

FOREST_VOTES = f"""
    SELECT imei, timestamp_start, timestamp_stop, activity,
           votes[1] AS votes_0, votes[2] AS votes_1, votes[3] AS votes_2, forest_predicted,
           list_sort(votes)[3] - list_sort(votes)[2] AS margin,
           tree_predicted, forest_predicted = tree_predicted AS models_agree
    FROM ({sql.with_predictions("FROM stored_features")})"""

MODEL_CONFUSION = f"""
    SELECT model_name, activity, predicted, n AS n_windows,
           n / nullif(sum(n) OVER (PARTITION BY model_name, activity), 0) AS class_share,
           sum(if(activity = predicted, 0, n)) OVER (PARTITION BY model_name)
               / nullif(sum(n) OVER (PARTITION BY model_name), 0) AS error_rate
    FROM (SELECT model_name, activity, predicted, count(imei) AS n
          FROM (FROM unnest(['forest', 'tree']) m(model_name),
                     unnest([0, 1, 2]) a(activity), unnest([0, 1, 2]) p(predicted))
          LEFT JOIN ({sql.unpivot_by_model(sql.TRAINING_EXAMPLES)}) USING (model_name, activity, predicted)
          GROUP BY ALL)"""

DEVICE_ERROR_RATES = f"""
    SELECT imei, count(*) AS n_windows,
           count(*) FILTER (forest_predicted <> activity) AS forest_wrong,
           count(*) FILTER (tree_predicted <> activity) AS tree_wrong,
           forest_wrong / n_windows AS forest_error_rate, tree_wrong / n_windows AS tree_error_rate
    FROM ({sql.with_predictions(sql.TRAINING_EXAMPLES)}) GROUP BY imei"""

MODEL_NODE_TRAFFIC = f"""
    SELECT *, 1 - (n_0 * n_0 + n_1 * n_1 + n_2 * n_2) / nullif((n_0 + n_1 + n_2) ** 2, 0) AS gini
    FROM (SELECT model_name, tree_no, node_no, floor(log2(node_no))::INTEGER AS depth,
                 feature_index = -1 AS is_leaf,
                 count(*) FILTER (item.activity = 0) AS n_0,
                 count(*) FILTER (item.activity = 1) AS n_1,
                 count(*) FILTER (item.activity = 2) AS n_2
          FROM model_nodes LEFT JOIN ({sql.decision_paths(sql.TRAINING_EXAMPLES)})
            ON model_name = node.model_name AND tree_no = node.tree_no AND node_no = node.node_no
          GROUP BY ALL)"""
