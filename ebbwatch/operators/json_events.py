"""Parse JSON text into typed events and audit the records that are dropped or incomplete."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    array_size,
    col,
    count_if,
    posexplode_outer,
    struct,
    transform,
    when,
)

from ebbwatch.functions.binding import evaluate_once
from ebbwatch.functions.json_text import parse_objects, parse_objects_under
from ebbwatch.functions.numbers import parse_long
from ebbwatch.functions.text import has_content, trim_whitespace
from ebbwatch.functions.times import from_epoch_millis, utc_date
from ebbwatch.operators.cleaning import clean_events, conform_to_schema
from ebbwatch.schema import EVENT_TYPES, JSON_KEYS

# Read every field as a string to accept both quoted and unquoted numbers. Duplicate keys resolve to the last value.
JSON_EVENT_TYPE = f"struct<{', '.join(f'{JSON_KEYS.get(name, name)}: string' for name in EVENT_TYPES)}>"
_EVENT_OUTCOMES = ["no_user", "no_time", "after_cutoff", "kept"]


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Replace ``line`` with its raw ``events``, keeping malformed non-blank lines in ``bad_line``."""
    line = col("line")
    parsed_df = lines_df.withColumn("events", parse_objects(line, JSON_EVENT_TYPE))
    is_parsed = col("events").isNotNull()
    return parsed_df.withColumns(
        {"is_read": is_parsed, "bad_line": when(~is_parsed & has_content(line), line)}
    ).drop("line")


def bad_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines found by ``parse_lines``, with their file names."""
    return parsed_df.filter(col("bad_line").isNotNull()).select(
        "file_name", col("bad_line").alias("line")
    )


def parse_requests(requests_df: DataFrame) -> DataFrame:
    """Parse each ``{"logs": [...]}`` body into raw ``events``, setting ``body`` to null for ``accepted`` requests."""
    parsed_df = requests_df.withColumn(
        "events", parse_objects_under(col("body"), "logs", JSON_EVENT_TYPE)
    )
    is_accepted = col("events").isNotNull()
    return parsed_df.withColumns(
        {"accepted": is_accepted, "body": when(~is_accepted, col("body"))}
    )


def first_event_day() -> Column:
    """Return the date of a parsed request's earliest event that has a user ID and a timestamp."""

    def get_event_time(event: Column) -> Column:
        has_user = has_content(event[JSON_KEYS["user_id"]])
        return when(has_user, evaluate_once(parse_long(event["ts"]), from_epoch_millis))

    return evaluate_once(array_min(transform("events", get_event_time)), utc_date)


def get_rejected_requests(parsed_df: DataFrame) -> DataFrame:
    """Return the requests that ``parse_requests`` could not parse."""
    return parsed_df.filter(~col("accepted")).drop("events", "accepted")


def _explode_raw_events(parsed_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode ``events`` into one row per event, with a zero-based ``event_no`` and the ``keep`` columns.

    An input row without events produces one row with a null ``event_no`` and null event columns.
    """
    exploded_events = posexplode_outer("events").alias("event_no", "event")
    return conform_to_schema(
        parsed_df.select(*keep, exploded_events).select(*keep, "event_no", "event.*")
    )


def clean_json_events(parsed_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Extract and clean the events from parsed lines or requests, placing the ``keep`` columns first."""
    events_df = clean_events(_explode_raw_events(parsed_df, keep).drop("event_no"))
    return events_df.select(
        *keep, *(name for name in events_df.columns if name not in keep)
    )


def audit_files(lines_df: DataFrame) -> DataFrame:
    """Count each file's blank and malformed lines, and its events missing a user, timestamp or session."""
    parsed_df = parse_lines(lines_df).withColumn("is_bad", col("bad_line").isNotNull())
    is_event = col("event_no").isNotNull()
    has_user = has_content(col("user_id"))
    return (
        _explode_raw_events(parsed_df, ["file_name", "is_bad", "is_read"])
        .groupBy("file_name")
        .agg(
            count_if(~is_event | (col("event_no") == 0)).alias("line_count"),
            count_if(~col("is_bad") & ~col("is_read")).alias("blank_lines"),
            count_if("is_bad").alias("bad_lines"),
            count_if(is_event).alias("event_count"),
            count_if(is_event & ~has_user).alias("no_user"),
            count_if(has_user).alias("kept"),
            count_if(has_user & from_epoch_millis(col("ts")).isNull()).alias("no_time"),
            count_if(has_user & col("session_id").isNull()).alias("no_session"),
        )
    )


def audit_requests(requests_df: DataFrame) -> DataFrame:
    """Report whether each request is well-formed and, if so, count the events scoring would drop, by reason.

    Each request is validated within its own row, so no shuffle is needed.
    """

    def classify_timestamp(epoch_millis: Column) -> Column:
        event_time = from_epoch_millis(epoch_millis)
        return (
            when(event_time.isNull(), "no_time")
            .when(event_time > col("received_at"), "after_cutoff")
            .otherwise("kept")
        )

    def classify_event(event: Column) -> Column:
        user_id = event[JSON_KEYS["user_id"]]
        outcome = when(
            has_content(user_id),
            evaluate_once(parse_long(event["ts"]), classify_timestamp),
        ).otherwise("no_user")
        return struct(outcome.alias("fate"), trim_whitespace(user_id).alias("user"))

    def filter_by_outcome(outcome: str) -> Column:
        return F.filter("outcomes", lambda x: x["fate"] == outcome)

    return (
        parse_requests(requests_df)
        .withColumn("outcomes", transform("events", classify_event))
        .select(
            "request_id",
            "accepted",
            array_size("outcomes").cast("bigint").alias("event_count"),
            *(
                array_size(filter_by_outcome(outcome)).cast("bigint").alias(outcome)
                for outcome in _EVENT_OUTCOMES
            ),
            array_size(array_distinct(filter_by_outcome("kept")["user"]))
            .cast("bigint")
            .alias("users"),
        )
    )
