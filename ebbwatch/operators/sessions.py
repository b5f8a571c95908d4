"""Session aggregates and weekly session counts. Session IDs are used as is, with no inactivity timeout."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from ebbwatch.functions.times import minutes, utc_week


def play_time_minutes() -> Column:
    """Return an aggregate expression for total song and advert play time in minutes, or 0 if there is none."""
    return coalesce(F.sum("length"), lit(0.0)) / 60


def build_sessions(events: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Aggregate events into one row per user and session ID.

    Events with a null timestamp or session ID are dropped. Supports both batch and streaming DataFrames.
    """
    start, end = F.min("ts_dt"), F.max("ts_dt")
    return (
        events.filter(col("session_id").isNotNull() & col("ts_dt").isNotNull())
        .groupBy(*keys, "session_id")
        .agg(
            start.alias("started_at"),
            end.alias("ended_at"),
            minutes(start, end).alias("session_len_min"),
            count("*").alias("event_count"),
            play_time_minutes().alias("play_time_min"),
        )
    )


def count_weekly_sessions(
    sessions: DataFrame, keys: Sequence[str] = ("user_id",), also: Sequence[Column] = ()
) -> DataFrame:
    """Count sessions by start week (Monday to Sunday), with any additional aggregates given in ``also``."""
    week_start = utc_week(col("started_at")).alias("week_start")
    return sessions.groupBy(*keys, week_start).agg(
        count("*").alias("sessions_per_week"), *also
    )
