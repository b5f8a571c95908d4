"""The session, feature and label queries in DuckDB SQL."""

from collections.abc import Sequence
from datetime import datetime

from ebbwatch.plans.calendar import CUTOFF, MONTH_END_CUTOFFS
from ebbwatch.plans.ingestion_sql import CLEAN_EVENTS
from ebbwatch.schema import FEATURE_BLOCKS, FEATURES

FEATURE_LIST = ", ".join(FEATURES)


def timestamp(moment: datetime) -> str:
    """Format a UTC datetime as a SQL timestamp literal."""
    return f"TIMESTAMP '{moment:%Y-%m-%d %H:%M:%S}'"


def scoped_features_sql(scoped_events: str) -> str:
    """Build SQL for features per ``scope``, ``cutoff`` and ``user_id`` from cleaned events with those columns."""
    return f"""
    WITH known AS (SELECT * FROM ({scoped_events}) WHERE ts_dt <= cutoff),
    spans AS (SELECT scope, date_diff('day', min(ts_dt)::DATE, max(cutoff)::DATE) + 1 AS span FROM known GROUP BY 1),
    users AS (
        SELECT scope, cutoff, user_id, min(registration_dt) AS signup, max(ts_dt) AS last_event,
            count(DISTINCT ts_dt::DATE) AS active_days, coalesce(sum(length), 0) / 60 AS total_play_time_min,
            count(DISTINCT page) AS unique_pages, count(DISTINCT song) AS unique_songs,
            count(DISTINCT artist) AS unique_artists, count(song) FILTER (page = 'NextSong') AS plays,
            coalesce((max(ts) FILTER (level = 'paid') - min(ts) FILTER (level = 'paid')) // 86400000 + 1, 0)
                AS time_as_paid_days
        FROM known GROUP BY ALL),
    usual AS (
        SELECT scope, user_id,
            first(value ORDER BY n DESC, value) FILTER (attribute = 'gender') AS gender,
            first(value ORDER BY n DESC, value) FILTER (attribute = 'region') AS region,
            first(value ORDER BY n DESC, value) FILTER (attribute = 'device') AS device
        FROM (
            SELECT scope, user_id, attribute, value, count(*) AS n
            FROM known UNPIVOT (value FOR attribute IN (gender, region, device)) GROUP BY ALL)
        GROUP BY ALL),
    gaps AS (
        SELECT scope, user_id, max(gap) AS longest_gap
        FROM (
            SELECT *, day - lag(day) OVER (PARTITION BY scope, user_id ORDER BY day) AS gap
            FROM (SELECT DISTINCT scope, user_id, ts_dt::DATE AS day FROM known))
        GROUP BY ALL),
    sessions AS (
        SELECT scope, cutoff, user_id, session_id, min(ts_dt) AS began, (max(ts) - min(ts)) / 60000 AS minutes
        FROM known WHERE session_id IS NOT NULL GROUP BY ALL),
    habits AS (
        SELECT scope, user_id, count(*) AS total_sessions,
            count(*) FILTER (began >= cutoff - INTERVAL 7 DAY) AS freq_7d,
            count(*) FILTER (began >= cutoff - INTERVAL 30 DAY) AS freq_30d,
            count(*) FILTER (began >= cutoff - INTERVAL 90 DAY) AS freq_90d,
            avg((isodow(began) >= 6)::INT) AS weekend_ratio,
            avg((hour(began) >= 20 OR hour(began) < 6)::INT) AS night_ratio,
            avg(minutes) AS avg_session_len_min, coalesce(stddev_samp(minutes), 0) AS std_session_len_min
        FROM sessions GROUP BY ALL),
    weeks AS (
        SELECT *, row_number() OVER (PARTITION BY scope, user_id ORDER BY week) AS week_no
        FROM (SELECT scope, user_id, date_trunc('week', began) AS week, count(*) AS n FROM sessions GROUP BY ALL)),
    trends AS (
        SELECT scope, user_id, avg(n) AS weekly_mean, coalesce(stddev_samp(n), 0) AS weekly_std,
            coalesce(var_samp(n), 0) AS weekly_var,
            CASE WHEN count(*) > 1 THEN regr_slope(n, week_no) ELSE 0 END AS activity_slope,
            list_reverse(list(n ORDER BY week DESC)[:4]) AS last_four
        FROM weeks GROUP BY ALL),
    levels AS (
        SELECT scope, user_id, arg_max(level, place) AS current_level, count(*) FILTER (level <> before) AS changes
        FROM (
            SELECT *, row_number() OVER in_order AS place, lag(level) OVER in_order AS before
            FROM known WHERE level IS NOT NULL
            WINDOW in_order AS (PARTITION BY scope, user_id ORDER BY ts_dt, session_id, item_in_session, level))
        GROUP BY ALL)
    SELECT scope, cutoff, user_id, {FEATURE_LIST}
    FROM (
        SELECT *,
            CASE WHEN signup > cutoff THEN 0 ELSE (epoch_us(cutoff) - epoch_us(signup)) // 86400000000 END
                AS tenure_days,
            strftime(signup, '%Y-%m') AS signup_cohort,
            CASE WHEN tenure_days < 30 THEN '<1m' WHEN tenure_days < 90 THEN '1–3m'
                 WHEN tenure_days < 180 THEN '3–6m' WHEN tenure_days < 365 THEN '6–12m'
                 WHEN tenure_days >= 365 THEN '1y+' ELSE 'unknown' END AS account_age_group,
            (epoch_us(cutoff) - epoch_us(last_event)) // 86400000000 AS recency_days,
            active_days / span AS active_days_ratio,
            coalesce(longest_gap, span) AS longest_gap_days,
            CASE WHEN len(last_four) <= 2 THEN 1 ELSE
                round_even((last_four[-1] + last_four[-2]) / (last_four[1] + last_four[2]) * 1000, 0) / 1000
            END AS momentum_ratio,
            coalesce(total_sessions / active_days, 0) AS sessions_per_active_day,
            CASE WHEN plays = 0 THEN 0 ELSE least(unique_songs / plays, 1) END AS diversity_ratio,
            coalesce(changes, 0) AS level_changes,
            coalesce(freq_30d, 0) / active_days_ratio AS engagement_ratio,
            coalesce(unique_songs / total_sessions, 0) AS diversity_per_session,
            0::DOUBLE AS session_len_change_pct
        FROM users JOIN spans USING (scope)
            LEFT JOIN usual USING (scope, user_id) LEFT JOIN gaps USING (scope, user_id)
            LEFT JOIN habits USING (scope, user_id) LEFT JOIN trends USING (scope, user_id)
            LEFT JOIN levels USING (scope, user_id))"""


def features_at_cutoffs_sql(cutoffs: Sequence[datetime]) -> str:
    """Build SQL that computes features from the activity log as of each cutoff."""
    cutoff_expr = f"unnest([{', '.join(map(timestamp, cutoffs))}])"
    return scoped_features_sql(
        f"SELECT *, cutoff AS scope FROM (SELECT *, {cutoff_expr} AS cutoff FROM ({CLEAN_EVENTS}))"
    )


def _training_sets_sql(cutoffs: Sequence[datetime]) -> str:
    return f"""
    SELECT cutoff, user_id, {FEATURE_LIST}, (last_event < cutoff + INTERVAL 2 DAY)::BIGINT AS churn
    FROM ({features_at_cutoffs_sql(cutoffs)})
        JOIN (SELECT user_id, max(ts_dt) AS last_event FROM ({CLEAN_EVENTS}) GROUP BY 1) USING (user_id)"""


def _feature_block_sql(name: str) -> str:
    return f"SELECT user_id, {', '.join(FEATURE_BLOCKS[name])} FROM ({features_at_cutoffs_sql([CUTOFF])})"


EVENTS_UNTIL_CUTOFF = (
    f"SELECT * FROM ({CLEAN_EVENTS}) WHERE ts_dt <= {timestamp(CUTOFF)}"
)

MONTH_CUTOFF = f"""(
    SELECT (CASE WHEN day = last_day(day) THEN date_trunc('month', day)
                 ELSE date_trunc('month', day) - INTERVAL 1 MONTH END - INTERVAL 1 DAY)::TIMESTAMP
    FROM (SELECT max(ts_dt)::DATE AS day FROM ({CLEAN_EVENTS})))"""

BUILD_FEATURE_MATRIX = f"""
SELECT user_id, cutoff, {FEATURE_LIST}
FROM ({scoped_features_sql(f"SELECT *, 0 AS scope, {MONTH_CUTOFF} AS cutoff FROM ({CLEAN_EVENTS})")})"""

LABEL_CHURN = f"""
WITH events AS ({CLEAN_EVENTS})
SELECT user_id, coalesce(max(ts_dt) < (SELECT min(ts_dt)::DATE + 32 FROM events), false)::BIGINT AS churn
FROM events GROUP BY 1"""

LABEL_WINDOWS = f"""
SELECT *, first_day + 30 AS cutoff_day, first_day + 31 AS target_start, first_day + 61 AS target_end,
    first_day + 61 > last_day AS incomplete
FROM (SELECT min(ts_dt)::DATE AS first_day, max(ts_dt)::DATE AS last_day FROM ({CLEAN_EVENTS}))"""

TRAINING_TABLE = f"SELECT * EXCLUDE (cutoff) FROM ({_training_sets_sql([CUTOFF])})"

BACKFILL_TRAINING_SETS = _training_sets_sql(MONTH_END_CUTOFFS)

UPSERT_LATE_FEATURES = f"""
SELECT user_id, {FEATURE_LIST}, late_events, is_new
FROM ({features_at_cutoffs_sql([CUTOFF])}) JOIN (
    SELECT user_id, count(*) FILTER (load_date >= {timestamp(CUTOFF)}) AS late_events,
        min(load_date) >= {timestamp(CUTOFF)} AS is_new
    FROM ({EVENTS_UNTIL_CUTOFF}) GROUP BY 1) USING (user_id)"""

USER_SESSIONS = f"""
SELECT user_id, session_id, min(ts_dt) AS started_at, max(ts_dt) AS ended_at,
    (max(ts) - min(ts)) / 60000 AS session_len_min, count(*) AS event_count
FROM ({EVENTS_UNTIL_CUTOFF}) WHERE session_id IS NOT NULL GROUP BY ALL"""

WEEKLY_SESSIONS = f"""
SELECT user_id, date_trunc('week', started_at)::DATE AS week_start, count(*) AS sessions_per_week
FROM ({USER_SESSIONS}) GROUP BY ALL"""

DEMOGRAPHIC_FEATURES = _feature_block_sql("demographic")
ENGAGEMENT_FEATURES = _feature_block_sql("engagement")
CONSISTENCY_FEATURES = _feature_block_sql("consistency")
SESSION_FEATURES = _feature_block_sql("session")
DIVERSITY_FEATURES = _feature_block_sql("diversity")
ACCOUNT_FEATURES = _feature_block_sql("account")
DERIVED_FEATURES = _feature_block_sql("derived")
