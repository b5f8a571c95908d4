"""Scoring and prediction log queries in DuckDB SQL."""

from ebbwatch.plans.calendar import REFRESH_CUTOFF, REPORT_TIME
from ebbwatch.plans.features_sql import FEATURE_LIST, scoped_features_sql, timestamp
from ebbwatch.plans.ingestion_sql import (
    CLEAN_EVENTS,
    INGEST_JSON_LOG,
    REQUEST_EVENTS,
    number,
)
from ebbwatch.schema import FEATURE_TYPES

_PARSED_PREDICTION_LOG = """(
    SELECT *, CASE WHEN json_type(try_cast(features_json AS JSON)) = 'OBJECT' THEN features_json::JSON END AS doc
    FROM prediction_log)"""


def _logged_feature_sql(name: str, dtype: str) -> str:
    text_expr = f"(doc ->> '$.{name}')"
    value_expr = (
        f"CASE WHEN json_type(doc, '$.{name}') = 'VARCHAR' THEN {text_expr} END"
        if dtype == "string"
        else number(text_expr)
    )
    return f"{value_expr} AS {name}"


def score_features_sql(features_sql: str) -> str:
    """Build SQL to score the rows of ``features_sql`` with the production model."""
    when_clauses = {"string": "", "number": ""}
    for name, dtype in FEATURE_TYPES.items():
        when_clauses[
            "string" if dtype == "string" else "number"
        ] += f" WHEN '{name}' THEN users.{name}"
    return f"""
    WITH users AS ({features_sql}),
    terms AS (
        SELECT list(model_terms) AS model FROM model_terms
        WHERE version = (SELECT max(version) FROM model_versions WHERE model_alias = 'production'))
    SELECT *, (churn_proba > 0.5)::BIGINT AS churn_pred
    FROM (
        SELECT * EXCLUDE (term, x), 1 / (1 + exp(-sum(
            term.weight * (CASE WHEN isfinite(x) THEN x ELSE term.fill END - term.center)
            / CASE WHEN term.spread = 0 THEN 1 ELSE term.spread END))) AS churn_proba
        FROM (
            SELECT *, CASE WHEN term.category IS NULL THEN (CASE term.feature {when_clauses["number"]} END)::DOUBLE
                           ELSE ((CASE term.feature {when_clauses["string"]} END) = term.category)::DOUBLE END AS x
            FROM (SELECT *, unnest((SELECT model FROM terms)) AS term FROM users) AS users)
        GROUP BY ALL)"""


SCORE_FEATURE_TABLE = score_features_sql("SELECT * FROM feature_snapshot")

_REQUEST_FEATURES = scoped_features_sql(
    f"SELECT *, request_id AS scope, received_at AS cutoff FROM ({REQUEST_EVENTS})"
)

SCORE_REQUEST_LOGS = score_features_sql(
    f"SELECT scope AS request_id, user_id, {FEATURE_LIST} FROM ({_REQUEST_FEATURES})"
)

_ALL_EVENTS = f"(FROM ({CLEAN_EVENTS}) UNION ALL BY NAME FROM ({INGEST_JSON_LOG}))"

REFRESH_CHURN_SCORES = score_features_sql(
    f"""
SELECT user_id, event_count, {FEATURE_LIST}
FROM ({scoped_features_sql(f"SELECT *, 0 AS scope, {timestamp(REFRESH_CUTOFF)} AS cutoff FROM {_ALL_EVENTS}")})
    JOIN (SELECT user_id, count(*) AS event_count FROM {_ALL_EVENTS} GROUP BY 1) USING (user_id)"""
)

LOGGED_FEATURES = f"""
SELECT request_id, user_id, timestamp_utc::TIMESTAMP AS timestamp_utc,
    {", ".join(_logged_feature_sql(name, dtype) for name, dtype in FEATURE_TYPES.items())}, churn_label AS churn
FROM {_PARSED_PREDICTION_LOG}"""

RECENT_LOGGED_FEATURES = f"""
SELECT * EXCLUDE (churn) FROM ({LOGGED_FEATURES}) WHERE timestamp_utc >= {timestamp(REPORT_TIME)} - INTERVAL 7 DAY"""

RETRAIN_DATASET = f"SELECT * FROM ({LOGGED_FEATURES}) WHERE churn IN (0, 1)"

_LOGGED_FEATURE_ENTRIES = f"""(
    SELECT *, {number("content")} AS parsed
    FROM (
        SELECT request_id, user_id, timestamp_utc, unnest(json_keys(doc)) AS feature,
            unnest(json_type(doc, '$.*')) AS kind, unnest(doc ->> '$.*') AS content
        FROM {_PARSED_PREDICTION_LOG}))"""

INFER_LOGGED_TYPES = f"""
SELECT feature, count(parsed) FILTER (kind <> 'VARCHAR') AS number_count,
    count(*) FILTER (kind = 'VARCHAR') AS string_count, count(parsed) AS parsed_count,
    count(parsed) / max(log_rows) AS parse_rate,
    CASE WHEN number_count > 0 AND string_count = 0 OR parse_rate > 0.8 THEN 'numeric' ELSE 'categorical' END AS role
FROM (SELECT *, (SELECT count(*) FROM prediction_log) AS log_rows FROM {_LOGGED_FEATURE_ENTRIES}) GROUP BY 1"""

DISCOVERED_LOGGED_VALUES = f"""
SELECT request_id, user_id, timestamp_utc, feature,
    CASE WHEN role = 'numeric' THEN parsed END AS number_value,
    CASE WHEN role <> 'numeric' AND (kind = 'VARCHAR' OR content <> 'NaN') THEN content END AS text_value
FROM {_LOGGED_FEATURE_ENTRIES} JOIN ({INFER_LOGGED_TYPES}) USING (feature)"""
