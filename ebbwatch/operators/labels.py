"""Cutoffs, label windows and the churn label."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    date_sub,
    lit,
    trunc,
    unix_micros,
    when,
)

from ebbwatch.functions.times import DAY_MICROS, instant, utc_date
from ebbwatch.operators.features import compute_feature_matrix
from ebbwatch.operators.history import EventHistory
from ebbwatch.schema import FEATURES

FEATURE_DAYS = 31
TARGET_DAYS = 31


def get_log_date_range(events_df: DataFrame) -> DataFrame:
    """Return one row with the earliest and latest event dates as ``first_day`` and ``last_day``."""
    return events_df.agg(
        utc_date(F.min("ts_dt")).alias("first_day"),
        utc_date(F.max("ts_dt")).alias("last_day"),
    )


def month_cutoff_day(last_day: Column) -> Column:
    """Return the day before the last complete month begins. A month is complete once the log reaches its last day."""
    incomplete_month_start = trunc(date_add(last_day, 1), "month")
    return date_sub(add_months(incomplete_month_start, -1), 1)


def compute_label_windows(
    events_df: DataFrame,
    feature_days: int = FEATURE_DAYS,
    target_days: int = TARGET_DAYS,
    cutoff_day: date | None = None,
) -> DataFrame:
    """Return one row with the feature and target window bounds, flagged ``incomplete`` if the log ends too early.

    The feature window starts on the log's first day and spans ``feature_days``, or ends on ``cutoff_day`` if given.
    """
    if min(feature_days, target_days) < 1:
        raise ValueError(
            "The feature window and the target window need at least one day each"
        )
    last_feature_day = (
        lit(cutoff_day) if cutoff_day else date_add("first_day", feature_days - 1)
    )
    target_end = date_add(last_feature_day, target_days)
    return get_log_date_range(events_df).withColumns(
        {
            "cutoff_day": last_feature_day,
            "target_start": date_add(last_feature_day, 1),
            "target_end": target_end,
            "incomplete": target_end > col("last_day"),
        }
    )


def get_last_event_times(events_df: DataFrame) -> DataFrame:
    """Return each user's latest timestamp as ``last_event``, or null if none of their events has one."""
    return events_df.groupBy("user_id").agg(F.max("ts_dt").alias("last_event"))


def churned(last_event_time: Column, cutoff: Column) -> Column:
    """Return 1 if the user's last event precedes the end of the first target day, which starts a day after the cutoff.

    Users without any timestamp get 0, since there is no evidence that they churned.
    """
    return (
        when(unix_micros(last_event_time) < unix_micros(cutoff) + 2 * DAY_MICROS, 1)
        .otherwise(0)
        .cast("bigint")
    )


def churn_labels(events_df: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Return ``user_id`` and the ``churn`` label for every user in the log."""
    return get_last_event_times(events_df).select(
        "user_id", churned(col("last_event"), instant(cutoff)).alias("churn")
    )


def build_training_rows(events_df: DataFrame, history: EventHistory) -> DataFrame:
    """Join point-in-time features from ``history`` to ``churn`` labels derived from the full log in ``events_df``."""
    return (
        compute_feature_matrix(history)
        .join(get_last_event_times(events_df), "user_id")
        .select(
            *history.keys,
            *FEATURES,
            churned(col("last_event"), history.cutoff).alias("churn")
        )
    )
