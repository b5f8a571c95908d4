"""The evaluation queries in DuckDB SQL."""

from ebbwatch.plans.calendar import CUTOFF
from ebbwatch.plans.features_sql import timestamp
from ebbwatch.plans.ingestion_sql import CLEAN_EVENTS

_HOLDOUT_SCORES = """(
    SELECT DISTINCT user_id, version, churn_proba, churn, (churn_proba > 0.5)::BIGINT AS predicted
    FROM holdout_scores JOIN churn_labels USING (user_id) WHERE NOT isnan(churn_proba))"""


def _metrics_sql(source: str, group_keys: str) -> str:
    """Build SQL for accuracy, F1 and ROC AUC per group. AUC uses the churners' rank sum, with mean ranks for ties."""
    return f"""
    SELECT {group_keys}, count(*) AS users, sum(churn)::BIGINT AS churners,
        avg(((churn_proba > 0.5)::INT = churn)::INT) AS accuracy,
        coalesce(2 * count(*) FILTER (churn = 1 AND churn_proba > 0.5)
            / nullif(churners + count(*) FILTER (churn_proba > 0.5), 0), 0) AS f1,
        (sum(churn * mean_rank) - churners * (churners + 1) / 2) / nullif(churners * (users - churners), 0) AS auc
    FROM (
        SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
        FROM {source} WINDOW by_score AS (PARTITION BY {group_keys} ORDER BY churn_proba))
    GROUP BY {group_keys}"""


HOLDOUT_METRICS = _metrics_sql(_HOLDOUT_SCORES, "version")

ROC_CURVE = f"""
SELECT version, row_number() OVER downwards - 1 AS point_no, threshold,
    (sum(churners) OVER downwards)::BIGINT AS true_positives, (sum(retained) OVER downwards)::BIGINT AS false_positives,
    true_positives / nullif(sum(churners) OVER (PARTITION BY version), 0) AS tpr,
    false_positives / nullif(sum(retained) OVER (PARTITION BY version), 0) AS fpr
FROM (
    SELECT version, churn_proba AS threshold, sum(churn) AS churners, sum(1 - churn) AS retained
    FROM {_HOLDOUT_SCORES} GROUP BY 1, 2
    UNION ALL SELECT DISTINCT version, NULL, 0, 0 FROM {_HOLDOUT_SCORES})
WINDOW downwards AS (PARTITION BY version ORDER BY threshold DESC NULLS FIRST)"""

CONFUSION_MATRIX = f"""
SELECT version, cell // 2 AS actual, cell & 1 AS predicted, count(*) FILTER (2 * churn + guess = cell) AS users
FROM (SELECT version, churn, predicted AS guess, unnest(range(4)) AS cell FROM {_HOLDOUT_SCORES}) GROUP BY version, cell"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT version, class::VARCHAR AS report_row,
        coalesce(avg((churn = class)::INT) FILTER (predicted = class), 0) AS precision_score,
        coalesce(avg((predicted = class)::INT) FILTER (churn = class), 0) AS recall_score,
        coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
        count(*) FILTER (churn = class) AS support
    FROM (SELECT *, unnest([0, 1]) AS class FROM {_HOLDOUT_SCORES}) GROUP BY version, class)
SELECT * FROM classes
UNION ALL
SELECT version, 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT
FROM classes GROUP BY 1
UNION ALL
SELECT version, 'weighted avg', sum(precision_score * support) / sum(support),
    sum(recall_score * support) / sum(support), sum(f1_score * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY 1"""

CHAMPION_CHALLENGER = f"""
WITH pair AS (
    SELECT max(version) FILTER (model_alias = 'production') AS old_version, max(version) AS new_version
    FROM model_versions),
shared AS (
    SELECT * FROM {_HOLDOUT_SCORES}
    WHERE version IN (SELECT unnest([old_version, new_version]) FROM pair)
    QUALIFY count(*) OVER (PARTITION BY user_id) = (SELECT list_unique([old_version, new_version]) FROM pair)),
quality AS ({_metrics_sql("shared", "version")})
SELECT old_version, new_version, coalesce(challenger.users, 0) AS users, champion.auc AS old_auc,
    challenger.auc AS new_auc, champion.f1 AS old_f1, challenger.f1 AS new_f1,
    old_version IS NULL OR coalesce(challenger.auc - champion.auc > 0.05, false) AS accepted
FROM pair LEFT JOIN quality AS champion ON champion.version = old_version
    LEFT JOIN quality AS challenger ON challenger.version = new_version"""

_SERVED_PREDICTIONS = f"""(
    SELECT model_stage, model_version, churn_probability AS churn_proba,
        (last_event < {timestamp(CUTOFF)} + INTERVAL 2 DAY)::INT AS churn
    FROM prediction_log
        JOIN (SELECT user_id, max(ts_dt) AS last_event FROM ({CLEAN_EVENTS}) GROUP BY 1) USING (user_id)
    WHERE timestamp_utc::TIMESTAMP <= {timestamp(CUTOFF)} AND NOT isnan(churn_probability) AND last_event IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY model_stage, model_version, user_id ORDER BY timestamp_utc DESC, request_id) = 1)"""

LIVE_MODEL_PERFORMANCE = _metrics_sql(_SERVED_PREDICTIONS, "model_stage, model_version")
