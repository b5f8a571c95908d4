"""The exploration queries in DuckDB SQL."""

from ebbwatch.plans.calendar import CUTOFF
from ebbwatch.plans.features_sql import (
    EVENTS_UNTIL_CUTOFF,
    MONTH_CUTOFF,
    USER_SESSIONS,
    timestamp,
)
from ebbwatch.plans.ingestion_sql import CLEAN_EVENTS
from ebbwatch.plans.preparation_sql import LABELLED_FEATURES, NUMERIC, numbers, texts
from ebbwatch.schema import DERIVED_EVENT_TYPES, EVENT_TYPES

_CUTOFF = timestamp(CUTOFF)
_COLUMNS = {**EVENT_TYPES, **DERIVED_EVENT_TYPES}
_EVENTS_CTE = (
    f"events AS MATERIALIZED (SELECT * EXCLUDE (load_date) FROM ({CLEAN_EVENTS}))"
)
_NUMERIC_VALUES = (
    f"(SELECT * FROM {numbers('feature_snapshot', 'user_id')} WHERE value IS NOT NULL)"
)
_CHURN_RATES = """count(*) AS users, sum(churn)::BIGINT AS churned,
    100 * avg(churn) AS churned_pct, 100 * avg(1 - churn) AS retained_pct"""
_QUARTILES = "quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2, quantile_cont(value, 0.75) AS q3"


def _column_profile_sql(column: str, dtype: str) -> str:
    mode_sql = f"FROM events WHERE {column} IS NOT NULL GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1"
    if dtype == "string":
        stats = f"'text' AS kind, (SELECT {column} {mode_sql}) AS top_value, (SELECT count(*) {mode_sql}) AS top_count"
    elif dtype == "timestamp":
        stats = f"""'time' AS kind,
            epoch_ms(min({column}))::DOUBLE AS min_value, epoch_ms(max({column}))::DOUBLE AS max_value"""
    else:
        stats = f"""'number' AS kind, count(*) FILTER ({column} = 0) AS zero_count, min({column})::DOUBLE AS min_value,
            max({column})::DOUBLE AS max_value, avg({column}) AS mean,
            stddev_samp({column}::DOUBLE - (SELECT min({column}) FROM events)) AS std"""
    return f"""
    SELECT '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count,
        count(DISTINCT {column}) AS distinct_count, {stats}
    FROM events"""


PROFILE_CLEAN_LOG = f"""
WITH {_EVENTS_CTE}
SELECT column_name, kind, row_count, null_count, distinct_count, zero_count, min_value, max_value, mean, std,
    top_value, top_count, row_count - (SELECT count(*) FROM (SELECT DISTINCT * FROM events)) AS duplicate_rows
FROM ({" UNION ALL BY NAME ".join(_column_profile_sql(column, dtype) for column, dtype in _COLUMNS.items())})"""

MISSING_VALUE_PATTERNS = f"""
WITH {_EVENTS_CTE}
SELECT concat_ws(',', {", ".join(f"CASE WHEN {name} IS NULL THEN '{name}' END" for name in _COLUMNS)})
        AS missing_columns,
    count(*) AS row_count, count(*) / (SELECT count(*) FROM events) AS share
FROM events GROUP BY 1"""

TEXT_COLUMN_STATISTICS = rf"""
WITH {_EVENTS_CTE}
SELECT column_name, min(len(text)) AS min_length, avg(len(text)) AS mean_length, max(len(text)) AS max_length,
    avg(len(regexp_extract_all(text, '[^\t-\r\x{{85}}\p{{Z}}]+'))) AS mean_words, avg((text = '')::INT) AS empty_share,
    sum(len(regexp_extract_all(text, '\p{{L}}'))) / sum(len(text)) AS letter_share,
    sum(len(regexp_extract_all(text, '\p{{Nd}}'))) / sum(len(text)) AS digit_share,
    sum(len(regexp_extract_all(text, '[^[:ascii:]]'))) / sum(len(text)) AS non_ascii_share
FROM events UNPIVOT (text FOR column_name IN ({", ".join(name for name in _COLUMNS if _COLUMNS[name] == "string")}))
GROUP BY 1"""

LOG_COVERAGE = f"""
SELECT min(ts_dt) AS first_ts, max(ts_dt) AS last_ts, max(month_end) AS cutoff,
    CASE WHEN first_ts <= cutoff THEN cutoff::DATE - first_ts::DATE + 1 END AS span_days,
    count(*) AS event_count, count(DISTINCT user_id) AS users,
    count(DISTINCT user_id) FILTER (ts_dt <= month_end) AS users_before,
    count(DISTINCT user_id) FILTER (ts_dt > month_end) AS users_after
FROM (SELECT *, {MONTH_CUTOFF} AS month_end FROM ({CLEAN_EVENTS}))"""

STALEST_USERS = f"""
SELECT row_number() OVER (ORDER BY max(ts_dt), user_id) AS place, user_id, max(ts_dt) AS last_event
FROM ({CLEAN_EVENTS}) GROUP BY user_id QUALIFY place <= 10"""

USER_PROFILE_STUDY = f"""
SELECT user_id, signup AS registration_dt, gender, region, device,
    floor((epoch_ms({_CUTOFF}) - epoch_ms(signup)) / 86400000)::BIGINT AS tenure_days, churn
FROM (
    SELECT user_id,
        first(registration_dt ORDER BY ts_dt, session_id, item_in_session, registration_dt)
            FILTER (registration_dt IS NOT NULL) AS signup,
        first(gender ORDER BY ts_dt, session_id, item_in_session, gender) FILTER (gender IS NOT NULL) AS gender,
        first(region ORDER BY region_rows DESC, region) AS region,
        first(device ORDER BY device_rows DESC, device) AS device,
        coalesce(max(ts_dt) < {_CUTOFF} + INTERVAL 2 DAY, false)::BIGINT AS churn
    FROM (
        SELECT *, count(region) OVER (PARTITION BY user_id, region) AS region_rows,
            count(device) OVER (PARTITION BY user_id, device) AS device_rows
        FROM ({CLEAN_EVENTS}))
    GROUP BY 1)"""

ENGAGEMENT_STUDY = f"""
WITH known AS ({EVENTS_UNTIL_CUTOFF}),
users AS (
    SELECT user_id, max(ts_dt) AS last_activity, (epoch_ms({_CUTOFF}) - max(ts)) // 86400000 AS recency_days,
        count(DISTINCT session_id) FILTER (ts_dt >= {_CUTOFF} - INTERVAL 7 DAY) AS freq_7d,
        count(DISTINCT session_id) FILTER (ts_dt >= {_CUTOFF} - INTERVAL 30 DAY) AS freq_30d,
        count(DISTINCT session_id) FILTER (ts_dt >= {_CUTOFF} - INTERVAL 90 DAY) AS freq_90d
    FROM known GROUP BY 1),
weeks AS (
    SELECT user_id, avg(n) AS weekly_mean, stddev_samp(n) AS weekly_std, var_samp(n) AS weekly_var,
        CASE WHEN count(*) > 1 THEN regr_slope(n, -age) FILTER (age <= 4) ELSE 0 END AS activity_slope
    FROM (
        SELECT user_id, count(DISTINCT session_id) AS n,
            row_number() OVER (PARTITION BY user_id ORDER BY date_trunc('week', ts_dt) DESC) AS age
        FROM known GROUP BY user_id, date_trunc('week', ts_dt))
    GROUP BY 1),
lengths AS (
    SELECT user_id, avg(session_len_min) AS avg_session_len, stddev_samp(session_len_min) AS std_session_len
    FROM ({USER_SESSIONS}) GROUP BY 1),
content AS (
    SELECT user_id, count(DISTINCT page) AS unique_pages, count(DISTINCT song) AS unique_songs,
        count(DISTINCT artist) AS unique_artists
    FROM known GROUP BY 1)
SELECT * FROM users JOIN weeks USING (user_id) LEFT JOIN lengths USING (user_id) JOIN content USING (user_id)
    JOIN (SELECT user_id, churn FROM ({USER_PROFILE_STUDY})) USING (user_id)"""

CHURN_CROSSTAB = f"""
SELECT dimension, category, {_CHURN_RATES}
FROM ({USER_PROFILE_STUDY}) UNPIVOT (category FOR dimension IN (gender, region, device))
GROUP BY 1, 2
QUALIFY dimension <> 'region' OR row_number() OVER (PARTITION BY dimension ORDER BY users DESC, category) <= 10"""


def _binned_churn_sql(measure: str, source: str, edges: list[int]) -> str:
    return f"""
    SELECT '{measure}' AS measure, list_max([edge FOR edge IN {edges} IF edge < {measure}])::BIGINT AS lower_edge,
        list_min([edge FOR edge IN {edges} IF edge >= {measure}])::BIGINT AS upper_edge, {_CHURN_RATES}
    FROM ({source}) WHERE {measure} > {edges[0]} AND {measure} <= {edges[-1]} GROUP BY 1, 2, 3"""


BINNED_CHURN_CROSSTAB = f"""
{_binned_churn_sql("tenure_days", USER_PROFILE_STUDY, [0, 30, 90, 180, 365, 9999])}
UNION ALL {_binned_churn_sql("freq_30d", ENGAGEMENT_STUDY, [0, 1, 5, 10, 20, 999])}"""

LOG_VALUE_COUNTS = f"""
WITH {_EVENTS_CTE}
SELECT column_name, value, count(*) AS event_count, count(*) / (SELECT count(*) FROM events) AS share
FROM events UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (page, auth, level, gender, os, browser, device, region, country))
GROUP BY 1, 2"""

FEATURE_VALUE_COUNTS = f"""
SELECT feature, category AS text_value, value AS number_value, count(*) AS users,
    count(*) / (SELECT count(*) FROM feature_snapshot) AS share
FROM ({texts("feature_snapshot")} UNION ALL BY NAME {numbers("feature_snapshot")}) GROUP BY 1, 2, 3"""


def _describe_sql(source: str, columns: list[str]) -> str:
    return f"""
    WITH cells AS {numbers(source, "churn", names=columns)},
    members AS (
        SELECT feature, 'all' AS user_group, value FROM cells
        UNION ALL
        SELECT feature, ['retained', 'churned'][churn + 1], value FROM cells WHERE churn IS NOT NULL
        UNION ALL
        SELECT feature, unnest(['all', 'churned', 'retained']), NULL FROM (SELECT unnest({columns}) AS feature))
    SELECT feature, user_group, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS std,
        min(value) AS min_value, {_QUARTILES}, max(value) AS max_value
    FROM members GROUP BY 1, 2"""


def _box_stats_sql(source: str, columns: list[str]) -> str:
    return f"""
    WITH cells AS (SELECT * FROM {numbers(source, "churn", names=columns)} WHERE value IS NOT NULL),
    boxes AS (SELECT feature, churn, {_QUARTILES} FROM cells GROUP BY 1, 2)
    SELECT feature, churn, count(*) AS value_count, least(min(value) FILTER (inside), q1) AS lower_whisker, q1, q2, q3,
        greatest(max(value) FILTER (inside), q3) AS upper_whisker, count(*) FILTER (NOT inside) AS outliers
    FROM (
        SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
        FROM cells JOIN boxes USING (feature, churn))
    GROUP BY feature, churn, q1, q2, q3"""


_ENGAGEMENT_MEASURES = [
    *(
        "recency_days",
        "freq_7d",
        "freq_30d",
        "freq_90d",
        "weekly_mean",
        "weekly_std",
        "weekly_var",
        "activity_slope",
    ),
    *(
        "avg_session_len",
        "std_session_len",
        "unique_pages",
        "unique_songs",
        "unique_artists",
    ),
]

DESCRIBE_FEATURES = _describe_sql(
    "(FROM feature_snapshot LEFT JOIN churn_labels USING (user_id))", NUMERIC
)
DESCRIBE_ENGAGEMENT = _describe_sql(f"({ENGAGEMENT_STUDY})", _ENGAGEMENT_MEASURES)
BOX_STATS = _box_stats_sql(LABELLED_FEATURES, NUMERIC)
ENGAGEMENT_BOX_STATS = _box_stats_sql(f"({ENGAGEMENT_STUDY})", _ENGAGEMENT_MEASURES)

FEATURE_HISTOGRAMS = f"""
WITH ranges AS (
    SELECT feature, min(value) AS lo, max(value) AS hi, avg(value) AS mean_value, median(value) AS median_value
    FROM {_NUMERIC_VALUES} GROUP BY 1),
filled AS (
    SELECT feature, CASE WHEN hi > lo THEN least(floor((20 * (value - lo)) / (hi - lo)), 19) ELSE 0 END AS bin_no,
        count(*) AS n
    FROM {_NUMERIC_VALUES} JOIN ranges USING (feature) GROUP BY 1, 2)
SELECT feature, bin_no::BIGINT AS bin_no, lo + bin_no * (hi - lo) / 20 AS lower_edge,
    lo + (bin_no + 1) * (hi - lo) / 20 AS upper_edge, coalesce(n, 0) AS users, mean_value, median_value
FROM (SELECT *, unnest(range(CASE WHEN hi > lo THEN 20 ELSE 1 END)) AS bin_no FROM ranges)
    LEFT JOIN filled USING (feature, bin_no)"""

DENSITY_CURVES = f"""
WITH grid AS (
    SELECT feature, point_no, lo + point_no * (hi - lo) / 199 AS x, bandwidth
    FROM (
        SELECT feature, min(value) AS lo, max(value) AS hi, stddev_samp(value) * pow(count(*), -0.2) AS bandwidth,
            unnest(range(200)) AS point_no
        FROM {_NUMERIC_VALUES} GROUP BY 1 HAVING hi > lo))
SELECT * REPLACE (CASE WHEN density < 1e-12 THEN 0 ELSE density END AS density)
FROM (
    SELECT feature, point_no, x, bandwidth,
        avg(exp(-pow((x - value) / bandwidth, 2) / 2)) / (bandwidth * sqrt(2 * pi())) AS density
    FROM grid JOIN {_NUMERIC_VALUES} USING (feature) GROUP BY 1, 2, 3, 4)"""

CORRELATION_MATRIX = f"""
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.value + b.value) AS pair_count,
    CASE WHEN count(DISTINCT a.value) FILTER (b.value IS NOT NULL) > 1
          AND count(DISTINCT b.value) FILTER (a.value IS NOT NULL) > 1 THEN corr(a.value, b.value) END AS correlation
FROM {numbers("feature_snapshot", "user_id")} AS a JOIN {numbers("feature_snapshot", "user_id")} AS b USING (user_id)
GROUP BY 1, 2"""
