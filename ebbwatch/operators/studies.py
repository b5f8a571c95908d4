"""Exploratory analysis of the cleaned event log: user demographics, engagement and churn."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    datediff,
    desc,
    isnull,
    lit,
    regr_slope,
    row_number,
    stddev_samp,
    struct,
    var_samp,
    when,
)

from ebbwatch.functions.times import (
    instant,
    utc_midnight,
    utc_date,
    utc_week,
    full_days_between,
)
from ebbwatch.operators.features import (
    CONTENT_COLUMNS,
    FREQUENCY_WINDOWS,
    is_within_days,
    compute_modes,
)
from ebbwatch.operators.history import filter_events_until
from ebbwatch.operators.labels import (
    churned,
    get_last_event_times,
    get_log_date_range,
    month_cutoff_day,
)
from ebbwatch.operators.sessions import build_sessions
from ebbwatch.sources.storage import materialise


def aggregate_traffic(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count events and distinct users, grouped by ``columns``."""
    return events.groupBy(*columns).agg(
        F.count("*").alias("event_count"), count_distinct("user_id").alias("users")
    )


def compute_log_coverage(events: DataFrame) -> DataFrame:
    """Return one row with the log's time range, its month cutoff and active user counts before and after the cutoff."""
    cutoff_day = (
        get_log_date_range(events).select(month_cutoff_day(col("last_day"))).first()[0]
    )
    cutoff_ts = instant(cutoff_day and utc_midnight(cutoff_day))
    user_activity = events.groupBy("user_id").agg(
        F.min("ts_dt").alias("first_event"),
        F.max("ts_dt").alias("last_event"),
        F.count("*").alias("events"),
    )
    first_ts = F.min("first_event")
    return user_activity.agg(
        first_ts.alias("first_ts"),
        F.max("last_event").alias("last_ts"),
        cutoff_ts.alias("cutoff"),
        when(
            first_ts <= cutoff_ts, datediff(utc_date(cutoff_ts), utc_date(first_ts)) + 1
        )
        .cast("bigint")
        .alias("span_days"),
        coalesce(F.sum("events"), lit(0)).alias("event_count"),
        F.count("*").alias("users"),
        count_if(col("first_event") <= cutoff_ts).alias("users_before"),
        count_if(col("last_event") > cutoff_ts).alias("users_after"),
    )


def stalest_users(events: DataFrame, count: int = 10) -> DataFrame:
    """Return the ``count`` users who have been inactive the longest, with their rank in the ``place`` column."""
    sort_keys = [asc_nulls_last("last_event"), "user_id"]
    rank = row_number().over(Window.orderBy(*sort_keys)).cast("bigint")
    return (
        get_last_event_times(events)
        .orderBy(*sort_keys)
        .limit(count)
        .select(rank.alias("place"), "user_id", "last_event")
    )


def _earliest_non_null(column_name: str) -> Column:
    """Return an aggregate expression for the column's earliest non-null value.

    Events are ordered by timestamp, session ID and position in the session, with nulls last.
    """
    sort_keys = [
        expr
        for key in ("ts_dt", "session_id", "item_in_session")
        for expr in (isnull(key), col(key))
    ]
    return F.min(when(col(column_name).isNotNull(), struct(*sort_keys, column_name)))[
        column_name
    ].alias(column_name)


def build_user_profiles(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Derive each user's attributes from the full log, with tenure at the cutoff and the churn label.

    For analysis only: this uses events after the cutoff, so using it as model input would cause data leakage.
    """
    users = events.groupBy("user_id").agg(
        _earliest_non_null("registration_dt"),
        _earliest_non_null("gender"),
        churned(F.max("ts_dt"), instant(cutoff)).alias("churn"),
    )
    tenure = full_days_between(col("registration_dt"), instant(cutoff)).alias(
        "tenure_days"
    )
    modes = compute_modes(
        events.withColumn("count", lit(1)), ["user_id"], ["region", "device"]
    )
    return users.join(modes, "user_id", "left").select(
        "user_id", "registration_dt", "gender", "region", "device", tenure, "churn"
    )


def _compute_weekly_session_stats(events: DataFrame, trend_weeks: int) -> DataFrame:
    """Compute the mean, standard deviation, variance and recent slope of each user's sessions per active week."""
    weekly_counts = events.groupBy("user_id", utc_week(col("ts_dt")).alias("week")).agg(
        count_distinct("session_id").alias("sessions")
    )
    recency_rank = col("age")
    slope = regr_slope(
        when(recency_rank <= trend_weeks, col("sessions")), -recency_rank
    )
    return (
        weekly_counts.withColumn(
            "age",
            row_number().over(Window.partitionBy("user_id").orderBy(desc("week"))),
        )
        .groupBy("user_id")
        .agg(
            avg("sessions").alias("weekly_mean"),
            stddev_samp("sessions").alias("weekly_std"),
            var_samp("sessions").alias("weekly_var"),
            coalesce(slope, lit(0.0)).alias("activity_slope"),
        )
    )


def build_engagement_profiles(
    events: DataFrame, cutoff: datetime, trend_weeks: int = 4
) -> DataFrame:
    """Compute each user's engagement metrics as of the cutoff, with the churn label.

    Unlike in the model features, a session is counted in every window and week in which it has events.
    """
    past_events = filter_events_until(events, cutoff)
    cutoff_ts = instant(cutoff)
    users = events.groupBy("user_id").agg(
        F.max(when(col("ts_dt") <= cutoff_ts, col("ts_dt"))).alias("last_activity"),
        churned(F.max("ts_dt"), cutoff_ts).alias("churn"),
    )
    frequency_exprs = [
        count_if(is_within_days(col("ended_at"), days, cutoff_ts)).alias(name)
        for name, days in FREQUENCY_WINDOWS.items()
    ]
    distinct_count_exprs = (
        count_distinct(name).alias(f"unique_{name}s") for name in CONTENT_COLUMNS
    )
    session_length = col("session_len_min")
    session_stats = (
        build_sessions(past_events)
        .groupBy("user_id")
        .agg(
            *frequency_exprs,
            avg(session_length).alias("avg_session_len"),
            stddev_samp(session_length).alias("std_session_len"),
        )
    )
    return (
        users.filter(col("last_activity").isNotNull())
        .join(session_stats, "user_id", "left")
        .join(
            _compute_weekly_session_stats(past_events, trend_weeks), "user_id", "left"
        )
        .join(
            past_events.groupBy("user_id").agg(*distinct_count_exprs), "user_id", "left"
        )
        .select(
            "user_id",
            "last_activity",
            full_days_between(col("last_activity"), cutoff_ts).alias("recency_days"),
            *(coalesce(name, lit(0)).alias(name) for name in FREQUENCY_WINDOWS),
            *(
                "weekly_mean",
                "weekly_std",
                "weekly_var",
                "activity_slope",
                "avg_session_len",
                "std_session_len",
            ),
            *("unique_pages", "unique_songs", "unique_artists", "churn"),
        )
    )


def _compute_churn_rates(users: DataFrame, keys: Sequence[str]) -> DataFrame:
    user_count = F.count("*")
    churned_count = F.sum("churn")
    return users.groupBy(*keys).agg(
        user_count.alias("users"),
        churned_count.alias("churned"),
        (100 * churned_count / user_count).alias("churned_pct"),
        (100 * (user_count - churned_count) / user_count).alias("retained_pct"),
    )


def compute_churn_by_category(
    users: DataFrame, dimensions: Mapping[str, int | None]
) -> DataFrame:
    """Compute churn rates for each non-null category of each dimension.

    ``dimensions`` maps each column to the number of top categories to keep by user count, or None to keep all.
    """
    unpivoted = users.unpivot(
        "churn", list(dimensions), "dimension", "category"
    ).filter(col("category").isNotNull())
    rates = materialise(_compute_churn_rates(unpivoted, ["dimension", "category"]))
    dimension_dfs = []
    for dimension, top_n in dimensions.items():
        dimension_df = rates.filter(col("dimension") == dimension)
        dimension_dfs.append(
            dimension_df
            if top_n is None
            else dimension_df.orderBy(desc("users"), "category").limit(top_n)
        )
    return reduce(DataFrame.unionByName, dimension_dfs)


def compute_churn_by_bin(
    users: DataFrame, measure: str, edges: Sequence[int]
) -> DataFrame:
    """Compute churn rates per bin of an integer ``measure``. Bins exclude the lower edge and include the upper."""
    value = col(measure)
    bin_exprs = [
        when((value > low) & (value <= high), lit([low, high]))
        for low, high in pairwise(edges)
    ]
    bin_bounds = coalesce(*bin_exprs).cast("array<bigint>")
    binned_users = users.filter(bin_bounds.isNotNull()).withColumns(
        {
            "measure": lit(measure),
            "lower_edge": bin_bounds[0],
            "upper_edge": bin_bounds[1],
        }
    )
    return _compute_churn_rates(binned_users, ["measure", "lower_edge", "upper_edge"])


def summarise_arrivals_by_date(stored_events: DataFrame) -> DataFrame:
    """Count events, distinct users, distinct load dates and late-arriving events per event date."""
    return stored_events.groupBy("event_date").agg(
        F.count("*").alias("event_count"),
        count_distinct("user_id").alias("users"),
        count_distinct("load_date").alias("loads"),
        count_if(col("load_date") > col("event_date")).alias("late_events"),
    )
