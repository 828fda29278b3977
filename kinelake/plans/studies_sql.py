"""DuckDB SQL equivalents of the deterministic queries in ``studies``."""

from __future__ import annotations

from kinelake.plans import shared_sql as sql
from kinelake.schemas import FEATURES

LABELED_VECTORS = f"""
    SELECT imei, timestamp_start, timestamp_stop, activity::DOUBLE AS label,
           [{sql.FEATURE_LIST}] AS features
    FROM ({sql.TRAINING_EXAMPLES})"""

FEATURE_SUMMARY_BY_ACTIVITY = f"""
    SELECT activity, feature_name, feature_index::INTEGER AS feature_index, count(*) AS n_windows,
           avg(amount) AS mean_value, coalesce(var_samp(amount), 0) AS variance_value,
           min(amount) AS min_value, max(amount) AS max_value
    FROM (SELECT activity, unnest({list(FEATURES)}) AS feature_name,
                 unnest(range({len(FEATURES)})) AS feature_index,
                 unnest([{sql.FEATURE_LIST}]) AS amount
          FROM stored_features)
    GROUP BY ALL"""
