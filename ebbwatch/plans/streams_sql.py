"""Expected streaming results, as DuckDB SQL batch queries over the full input."""

from ebbwatch.plans.ingestion_sql import CLEAN_EVENTS, INGEST_JSON_LOG
from ebbwatch.plans.monitoring_sql import SLIDING_WINDOWS, psi_terms_sql

STREAM_INGEST_JSON = INGEST_JSON_LOG

STREAM_SESSIONS = f"""
SELECT user_id, session_id, min(ts_dt) AS started_at, max(ts_dt) AS ended_at,
    (max(ts) - min(ts)) / 60000 AS session_len_min, count(*) AS event_count,
    coalesce(sum(length), 0) / 60 AS play_time_min
FROM ({CLEAN_EVENTS}) WHERE session_id IS NOT NULL AND ts_dt IS NOT NULL GROUP BY ALL"""

STREAM_ACCOUNT_STATE = f"""
SELECT user_id, last_event, levels[-1] AS current_level,
    coalesce(len([i FOR i IN range(1, len(levels)) IF levels[i] <> levels[i + 1]]), 0) AS level_changes,
    time_as_paid_days
FROM (
    SELECT user_id, max(ts_dt) AS last_event,
        list(level ORDER BY ts_dt, session_id, item_in_session, level) FILTER (level IS NOT NULL) AS levels,
        coalesce((max(ts) FILTER (level = 'paid') - min(ts) FILTER (level = 'paid')) // 86400000 + 1, 0)
            AS time_as_paid_days
    FROM ({CLEAN_EVENTS}) WHERE ts_dt IS NOT NULL GROUP BY 1)"""

STREAM_LATEST_SCORES = """
SELECT user_id, timestamp_utc, request_id, model_version, churn_probability, churn_label
FROM prediction_log WHERE model_stage = 'Production' AND NOT isnan(churn_probability)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY timestamp_utc DESC, request_id) = 1"""

STREAM_CATEGORY_DRIFT = f"""
SELECT period AS last_day, feature, sum(current_count)::BIGINT AS current_rows, max(psi) AS psi,
    CASE WHEN max(psi) >= 0.25 THEN 'drift' ELSE 'ok' END AS status
FROM ({psi_terms_sql("SELECT * FROM feature_snapshot", SLIDING_WINDOWS)}) GROUP BY 1, 2"""
