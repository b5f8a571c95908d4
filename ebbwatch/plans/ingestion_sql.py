"""The ingestion queries in DuckDB SQL, with helpers shared by other queries."""

from ebbwatch.functions.locations import US_STATES
from ebbwatch.schema import EVENT_TYPES, JSON_KEYS

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_STATES = ", ".join(f"'{state.lower()}'" for state in US_STATES)


def trim_sql(expr: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def number(expr: str) -> str:
    """Build SQL that parses ``expr`` as a finite decimal number, returning null if it is invalid."""
    value = f"try_cast({trim_sql(expr)} AS DOUBLE)"
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"CASE WHEN regexp_full_match({trim_sql(expr)}, '{pattern}') AND isfinite({value}) THEN {value} END"


def _millis_to_timestamp_sql(millis: str) -> str:
    return f"CASE WHEN {millis} BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms({millis}) END"


def clean_events_sql(source: str) -> str:
    """Build SQL that cleans the raw events in ``source``.

    The sharp s is replaced explicitly because DuckDB's ``upper`` does not expand it to ``SS``.
    """
    return f"""
    SELECT * EXCLUDE (agent, pieces),
        {_millis_to_timestamp_sql("ts")} AS ts_dt,
        {_millis_to_timestamp_sql("registration")} AS registration_dt,
        CASE WHEN agent LIKE '%windows nt%' THEN 'Windows'
             WHEN regexp_matches(agent, 'mac os x|macintosh') THEN 'macOS'
             WHEN regexp_matches(agent, 'iphone|ipad|ios') THEN 'iOS'
             WHEN agent LIKE '%android%' THEN 'Android'
             WHEN agent LIKE '%linux%' THEN 'Linux' END AS os,
        CASE WHEN agent LIKE '%chrome/%' THEN 'Chrome'
             WHEN agent LIKE '%crios/%' THEN 'Chrome (iOS)'
             WHEN agent LIKE '%safari/%' THEN 'Safari'
             WHEN agent LIKE '%firefox/%' THEN 'Firefox'
             WHEN agent LIKE '%edg/%' THEN 'Edge' END AS browser,
        CASE WHEN regexp_matches(agent, 'iphone|android|mobile') THEN 'Mobile'
             WHEN regexp_matches(agent, 'ipad|tablet') THEN 'Tablet'
             WHEN agent <> '' THEN 'Desktop' END AS device,
        pieces[1] AS city,
        CASE WHEN regexp_full_match(pieces[2], '[A-Z]{{2}}') OR lower(pieces[2]) IN ({_STATES})
             THEN pieces[2] END AS region,
        CASE WHEN region IS NULL THEN pieces[2] ELSE 'USA' END AS country
    FROM (
        SELECT * REPLACE (
                {trim_sql("user_id")} AS user_id, {trim_sql("page")} AS page, {trim_sql("auth")} AS auth,
                lower({trim_sql("level")}) AS level, upper(replace({trim_sql("gender")}, 'ß', 'ss')) AS gender,
                {trim_sql("artist")} AS artist, {trim_sql("song")} AS song,
                {trim_sql("location")} AS location, {trim_sql("user_agent")} AS user_agent,
                CASE WHEN isfinite(length) THEN length END AS length),
            lower({trim_sql("user_agent")}) AS agent,
            [{trim_sql("piece")} FOR piece IN string_split(location, ',') IF {trim_sql("piece")} <> ''] AS pieces
        FROM {source})
    WHERE user_id <> ''"""


def _typed_field_sql(column: str, dtype: str) -> str:
    expr = f"fields['{JSON_KEYS.get(column, column)}']"
    if dtype == "bigint":
        return f"CASE WHEN {number(expr)} = floor({number(expr)}) THEN try_cast({trim_sql(expr)} AS BIGINT) END AS {column}"
    return f"{number(expr) if dtype == 'double' else expr} AS {column}"


def _raw_events_sql(source: str, passthrough_columns: str) -> str:
    return f"""
    SELECT {passthrough_columns}, {", ".join(_typed_field_sql(column, dtype) for column, dtype in EVENT_TYPES.items())}
    FROM (
        SELECT {passthrough_columns}, map([{trim_sql("key")} FOR key IN json_keys(event)], event ->> '$.*') AS fields
        FROM (SELECT {passthrough_columns}, unnest(objects) AS event FROM {source}))"""


def _json_objects_sql(array: str) -> str:
    non_objects = f"[kind FOR kind IN json_type({array}, '$[*]') IF kind <> 'OBJECT']"
    return f"CASE WHEN json_type({array}) = 'ARRAY' AND len({non_objects}) = 0 THEN json_extract({array}, '$[*]') END"


_LINES = f"""(
    SELECT file_name, line, CASE WHEN json_type(doc) = 'OBJECT' THEN [doc] ELSE {_json_objects_sql("doc")} END AS objects
    FROM (SELECT *, try_cast(line AS JSON) AS doc FROM log_lines))"""

_REQUESTS = f"""(
    SELECT request_id, received_at::TIMESTAMP AS received_at, {_json_objects_sql("logs")} AS objects
    FROM (SELECT *, try_cast(body AS JSON) -> '$.logs' AS logs FROM score_requests))"""

CLEAN_EVENTS = clean_events_sql("activity_log")

INGEST_JSON_LOG = clean_events_sql(f"({_raw_events_sql(_LINES, 'file_name')})")

REQUEST_EVENTS = clean_events_sql(
    f"({_raw_events_sql(_REQUESTS, 'request_id, received_at')})"
)

MERGE_DAILY_LOADS = f"""
SELECT ts_dt::DATE AS event_date, count(*) AS event_count, count(DISTINCT user_id) AS users,
    count(DISTINCT load_date) AS loads, count(*) FILTER (load_date > ts_dt::DATE) AS late_events
FROM ({CLEAN_EVENTS}) GROUP BY 1"""

AUDIT_JSON_FILES = f"""
WITH lines AS (
    SELECT file_name, count(*) AS line_count, count(*) FILTER ({trim_sql("line")} = '') AS blank_lines,
        count(*) FILTER (objects IS NULL AND {trim_sql("line")} <> '') AS bad_lines,
        coalesce(sum(len(objects)), 0)::BIGINT AS event_count
    FROM {_LINES} GROUP BY 1),
events AS (
    SELECT file_name, count(*) AS kept, count(*) - count(ts_dt) AS no_time, count(*) - count(session_id) AS no_session
    FROM ({INGEST_JSON_LOG}) GROUP BY 1)
SELECT lines.*, event_count - coalesce(kept, 0) AS no_user, coalesce(kept, 0) AS kept,
    coalesce(no_time, 0) AS no_time, coalesce(no_session, 0) AS no_session
FROM lines LEFT JOIN events USING (file_name)"""

VALIDATE_REQUESTS = f"""
WITH events AS (
    SELECT request_id, count(*) AS with_user, count(*) - count(ts_dt) AS untimed,
        count(*) FILTER (ts_dt > received_at) AS late, count(*) FILTER (ts_dt <= received_at) AS usable,
        count(DISTINCT user_id) FILTER (ts_dt <= received_at) AS people
    FROM ({REQUEST_EVENTS}) GROUP BY 1)
SELECT request_id, objects IS NOT NULL AS accepted, len(objects) AS event_count,
    len(objects) - coalesce(with_user, 0) AS no_user,
    CASE WHEN accepted THEN coalesce(untimed, 0) END AS no_time,
    CASE WHEN accepted THEN coalesce(late, 0) END AS after_cutoff,
    CASE WHEN accepted THEN coalesce(usable, 0) END AS kept,
    CASE WHEN accepted THEN coalesce(people, 0) END AS users
FROM {_REQUESTS} LEFT JOIN events USING (request_id)"""

PARSE_USER_AGENTS = f"""
SELECT user_agent, os, browser, device, count(*) AS event_count, count(DISTINCT user_id) AS users
FROM ({CLEAN_EVENTS}) GROUP BY ALL"""

SPLIT_LOCATIONS = f"""
SELECT location, city, region, country, count(*) AS event_count, count(DISTINCT user_id) AS users
FROM ({CLEAN_EVENTS}) GROUP BY ALL"""

ORDER_EVENTS = f"""
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_no) AS user_event_no
FROM (
    SELECT row_number() OVER (ORDER BY ts_dt, user_id, session_id, item_in_session, level) AS event_no,
        ts_dt, user_id, session_id, item_in_session, level
    FROM ({CLEAN_EVENTS}))"""
