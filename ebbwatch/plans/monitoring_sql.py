"""Drift queries in DuckDB SQL. DuckDB can't compute exact p-values, so some queries return only the statistic."""

from ebbwatch.plans.calendar import BASELINE_CUTOFF, CUTOFF
from ebbwatch.plans.features_sql import features_at_cutoffs_sql
from ebbwatch.plans.preparation_sql import numbers, texts
from ebbwatch.plans.serving_sql import LOGGED_FEATURES, RECENT_LOGGED_FEATURES


def _sample_ctes_sql(baseline_sql: str, current_sql: str) -> str:
    return f"""
    periods AS MATERIALIZED ({current_sql}),
    sides AS (
        SELECT *, unnest((SELECT list(DISTINCT period) FROM periods)) AS period, 0 AS is_current FROM ({baseline_sql})
        UNION ALL BY NAME SELECT *, 1 AS is_current FROM periods)"""


def ks_statistics_sql(
    baseline_sql: str, current_sql: str, value_expr: str = "value"
) -> str:
    """Build SQL for the sample sizes and KS statistic per numeric feature and ``period`` of ``current_sql``."""
    return f"""
    WITH {_sample_ctes_sql(baseline_sql, current_sql)}
    SELECT period, feature, max(n)::BIGINT AS baseline_count, max(m)::BIGINT AS current_count,
        max(abs(baseline_rank / n - current_rank / m)) FILTER (least(n, m) >= 2) AS ks_stat
    FROM (
        SELECT *, sum(1 - is_current) OVER upwards AS baseline_rank, sum(is_current) OVER upwards AS current_rank,
            sum(1 - is_current) OVER whole AS n, sum(is_current) OVER whole AS m
        FROM {numbers("sides", "period", "is_current")} WHERE value IS NOT NULL
        WINDOW whole AS (PARTITION BY period, feature), upwards AS (PARTITION BY period, feature ORDER BY {value_expr}))
    GROUP BY 1, 2"""


def psi_terms_sql(baseline_sql: str, current_sql: str) -> str:
    """Build SQL for each category's counts, PSI contribution and feature PSI per ``period`` of ``current_sql``."""
    return f"""
    WITH {_sample_ctes_sql(baseline_sql, current_sql)},
    shares AS (
        SELECT period, feature, coalesce(category, '__NA__') AS category,
            sum(1 - is_current)::BIGINT AS baseline_count, sum(is_current)::BIGINT AS current_count,
            baseline_count / sum(baseline_count) OVER whole AS t, current_count / sum(current_count) OVER whole AS p
        FROM {texts("sides", "period", "is_current")} GROUP BY 1, 2, 3 WINDOW whole AS (PARTITION BY period, feature))
    SELECT * EXCLUDE (t, p), (t - p) * ln((t + 1e-6) / (p + 1e-6)) AS contribution,
        sum(contribution) OVER (PARTITION BY period, feature) AS psi
    FROM shares"""


def _drift_values_sql(
    baseline_sql: str, current_sql: str, value_expr: str = "value"
) -> str:
    return f"""
    SELECT period, feature, 'KS' AS metric, ks_stat AS value, baseline_count, current_count
    FROM ({ks_statistics_sql(baseline_sql, current_sql, value_expr)})
    UNION ALL SELECT DISTINCT period, feature, 'PSI', psi, NULL, NULL FROM ({psi_terms_sql(baseline_sql, current_sql)})"""


_BASELINE = "SELECT * FROM feature_snapshot"
_LAST_WEEK = f"SELECT *, 0 AS period FROM ({RECENT_LOGGED_FEATURES})"

SLIDING_WINDOWS = f"""
SELECT * FROM (SELECT *, timestamp_utc::DATE + unnest(range(7))::INT AS period FROM ({LOGGED_FEATURES}))
QUALIFY count(*) OVER (PARTITION BY period) >= 2"""

PSI_DRIFT = f"SELECT * EXCLUDE (period) FROM ({psi_terms_sql(_BASELINE, _LAST_WEEK)})"

LAST_WEEK_DRIFT_VALUES = _drift_values_sql(_BASELINE, _LAST_WEEK)

WEEKLY_KS_STATISTICS = ks_statistics_sql(
    _BASELINE,
    f"SELECT *, date_trunc('week', timestamp_utc)::DATE AS period FROM ({LOGGED_FEATURES})",
)

DAILY_DRIFT_VALUES = _drift_values_sql(
    _BASELINE,
    f"SELECT * FROM ({SLIDING_WINDOWS}) WHERE period IN (SELECT timestamp_utc::DATE FROM prediction_log)",
)

CUTOFF_DRIFT_VALUES = _drift_values_sql(
    features_at_cutoffs_sql([BASELINE_CUTOFF]),
    f"SELECT *, 0 AS period FROM ({features_at_cutoffs_sql([CUTOFF])})",
    "round(value, 9)",
)

DRIFT_SUMMARY = """
SELECT report_ts, count(*) AS feature_count, count(*) FILTER (status = 'drift') AS drifted,
    count(*) FILTER (status = 'drift' AND type = 'numeric') AS drifted_numeric,
    count(*) FILTER (status = 'drift' AND type = 'categorical') AS drifted_categorical
FROM drift_reports GROUP BY 1"""

RETRAIN_TRIGGER = """
SELECT max(report_ts) AS report_ts, count(*) FILTER (status = 'drift') AS drifted, drifted >= 3 AS should_retrain
FROM drift_reports WHERE report_ts = (SELECT max(report_ts) FROM drift_reports)"""
