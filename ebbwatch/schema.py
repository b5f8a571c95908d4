"""Schemas of the tables shared between jobs."""

from collections.abc import Mapping

EVENT_TYPES = {
    "ts": "bigint",
    "user_id": "string",
    "session_id": "bigint",
    "item_in_session": "bigint",
    "page": "string",
    "auth": "string",
    "status": "bigint",
    "level": "string",
    "gender": "string",
    "registration": "bigint",
    "first_name": "string",
    "last_name": "string",
    "location": "string",
    "user_agent": "string",
    "artist": "string",
    "song": "string",
    "length": "double",
}

# Maps event columns to client JSON keys where the names differ.
JSON_KEYS = {
    "user_id": "userId",
    "session_id": "sessionId",
    "item_in_session": "itemInSession",
    "first_name": "firstName",
    "last_name": "lastName",
    "user_agent": "userAgent",
}

ACTIVITY_LOG_TYPES = {**EVENT_TYPES, "load_date": "date"}

# Columns derived during cleaning.
DERIVED_EVENT_TYPES = {
    "ts_dt": "timestamp",
    "registration_dt": "timestamp",
    "os": "string",
    "browser": "string",
    "device": "string",
    "city": "string",
    "region": "string",
    "country": "string",
}

# Clean event table schema. file_name is set only for events ingested from files, load_date only for daily loads.
CLEAN_EVENT_TYPES = {"file_name": "string", **ACTIVITY_LOG_TYPES, **DERIVED_EVENT_TYPES}

FEATURE_BLOCKS = {
    "demographic": {
        "gender": "string",
        "region": "string",
        "device": "string",
        "tenure_days": "bigint",
        "signup_cohort": "string",
        "account_age_group": "string",
    },
    "engagement": {
        "recency_days": "bigint",
        "freq_7d": "bigint",
        "freq_30d": "bigint",
        "freq_90d": "bigint",
        "active_days_ratio": "double",
        "longest_gap_days": "bigint",
        "weekend_ratio": "double",
        "night_ratio": "double",
    },
    "consistency": {
        "weekly_mean": "double",
        "weekly_std": "double",
        "weekly_var": "double",
        "activity_slope": "double",
        "momentum_ratio": "double",
    },
    "session": {
        "total_sessions": "bigint",
        "avg_session_len_min": "double",
        "std_session_len_min": "double",
        "total_play_time_min": "double",
        "sessions_per_active_day": "double",
    },
    "diversity": {
        "unique_pages": "bigint",
        "unique_songs": "bigint",
        "unique_artists": "bigint",
        "diversity_ratio": "double",
    },
    "account": {
        "current_level": "string",
        "level_changes": "bigint",
        "time_as_paid_days": "bigint",
    },
    "derived": {
        "engagement_ratio": "double",
        "diversity_per_session": "double",
        "session_len_change_pct": "double",
    },
}

FEATURE_TYPES = {
    name: dtype for block in FEATURE_BLOCKS.values() for name, dtype in block.items()
}
FEATURES = list(FEATURE_TYPES)

REQUEST_TYPES = {"request_id": "string", "received_at": "timestamp", "body": "string"}

PREDICTION_LOG_TYPES = {
    "timestamp_utc": "timestamp",
    "request_id": "string",
    "model_name": "string",
    "model_stage": "string",
    "model_version": "string",
    "model_uri": "string",
    "user_id": "string",
    "churn_probability": "double",
    "churn_label": "bigint",
    "features_json": "string",
    "raw_payload_json": "string",
}

DRIFT_REPORT_TYPES = {
    "report_ts": "timestamp",
    "feature": "string",
    "type": "string",
    "metric": "string",
    "value": "double",
    "p_value": "double",
    "status": "string",
    "notes": "string",
}

RUN_TYPES = {
    "run_id": "string",
    "experiment": "string",
    "model_name": "string",
    "started_at": "timestamp",
    "params_json": "string",
    "test_auc": "double",
    "test_f1": "double",
    "test_accuracy": "double",
    "artifact_uri": "string",
    "other_metrics_json": "string",
    "job_id": "string",
}

VERSION_TYPES = {
    "registered_name": "string",
    "version": "bigint",
    "run_id": "string",
    "model_uri": "string",
    "created_at": "timestamp",
    "model_alias": "string",
    "job_id": "string",
}

TERM_TYPES = {
    "version": "bigint",
    "feature": "string",
    "category": "string",
    "fill": "double",
    "center": "double",
    "spread": "double",
    "weight": "double",
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {dtype}" for name, dtype in column_types.items()
    )
