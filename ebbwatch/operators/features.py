"""The 34 point-in-time user features.

The event log is scanned three times, each with a narrow projection: once to pre-aggregate events into visits,
which feed the daily, session and mode features; once for distinct content counts; and once for the few hours in
which a user's level changed. Every aggregation rolls up from finer-grained keys to spread skewed accounts over
many tasks, and the results are joined on the partitioning they already share.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    datediff,
    greatest,
    lag,
    least,
    lit,
    posexplode,
    regr_slope,
    rint,
    row_number,
    sqrt,
    struct,
    unix_micros,
    var_pop,
    var_samp,
    weekday,
    when,
)

from ebbwatch.functions.numbers import ratio_or_zero
from ebbwatch.functions.times import (
    DAY_MICROS,
    epoch_day,
    epoch_hour,
    minutes,
    utc_date,
    utc_hour,
    utc_month,
    full_days_between,
)
from ebbwatch.operators.history import EventHistory
from ebbwatch.operators.levels import (
    merge_level_summaries,
    summarise_levels,
    paid_days,
    summarise_levels_by_sort,
)
from ebbwatch.operators.sessions import play_time_minutes, count_weekly_sessions
from ebbwatch.schema import FEATURE_BLOCKS, FEATURES
from ebbwatch.sources.storage import materialise

FREQUENCY_WINDOWS = {"freq_7d": 7, "freq_30d": 30, "freq_90d": 90}
NIGHT_START_HOUR, NIGHT_END_HOUR = 20, 6
# Minimum tenure, in days, for each account age group.
AGE_GROUPS = {"<1m": 0, "1–3m": 30, "3–6m": 90, "6–12m": 180, "1y+": 365}
MODE_COLUMNS = ["gender", "region", "device"]
CONTENT_COLUMNS = ["page", "song", "artist"]
_SATURDAY = 5


def is_play() -> Column:
    """Check whether an event is a song play with a non-null song."""
    return (col("page") == "NextSong") & col("song").isNotNull()


def is_within_days(timestamp: Column, days: int, cutoff: Column) -> Column:
    """Check whether ``timestamp`` is at most ``days`` 24-hour days before ``cutoff``."""
    return unix_micros(timestamp) >= unix_micros(cutoff) - days * DAY_MICROS


def diversity_ratio() -> Column:
    """Return ``unique_songs`` divided by ``plays``, capped at 1 because songs also appear in non-play events."""
    return least(ratio_or_zero(col("unique_songs"), col("plays")), lit(1.0))


def _prepare_event_counts(history: EventHistory, pre_aggregate: bool) -> DataFrame:
    """Return events with ``count``, first and last timestamps, earliest ``signup``, ``plays`` and ``length``.

    With ``pre_aggregate``, materialise one row per visit: a session's events in one hour with the same level and attributes.
    """
    grain = [
        *history.event_keys,
        epoch_hour(col("ts_dt")).alias("hour"),
        "session_id",
        "level",
        *MODE_COLUMNS,
    ]
    measures = {
        "count": (F.sum, lit(1)),
        "first_event": (F.min, col("ts_dt")),
        "last_event": (F.max, col("ts_dt")),
        "signup": (F.min, col("registration_dt")),
        "plays": (F.sum, when(is_play(), 1).otherwise(0)),
        "length": (F.sum, col("length")),
    }
    if not pre_aggregate:
        return history.events.select(
            *grain, *(value.alias(name) for name, (_, value) in measures.items())
        )
    agg_exprs = (
        agg_func(value).alias(name) for name, (agg_func, value) in measures.items()
    )
    return materialise(history.events.groupBy(*grain).agg(*agg_exprs))


def compute_modes(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute each string column's non-null mode per group, weighted by ``count``. Ties go to the smallest value."""
    counts_df = (
        df.select(
            *keys, "count", posexplode(array(*columns)).alias("position", "value")
        )
        .filter(col("value").isNotNull())
        .groupBy(*keys, "position", "value")
        .agg(F.sum("count").alias("count"))
    )
    sort_key = struct(-col("count"), "value")
    return counts_df.groupBy(*keys).agg(
        *(
            F.min(when(col("position") == i, sort_key))["value"].alias(name)
            for i, name in enumerate(columns)
        )
    )


def _compute_activity_features(
    history: EventHistory, visits_df: DataFrame
) -> DataFrame:
    """Compute activity features per user, aggregating by day first to find the gaps between active days."""
    keys = history.keys
    day = col("day")
    signup = F.min("signup")
    is_paid = col("level") == "paid"
    daily_df = (
        visits_df.groupBy(*keys, epoch_day(col("first_event")).alias("day"))
        .agg(
            signup.alias("signup"),
            F.max("last_event").alias("last_event"),
            F.sum("plays").alias("plays"),
            play_time_minutes().alias("minutes"),
            F.min(when(is_paid, col("first_event"))).alias("first_paid"),
            F.max(when(is_paid, col("last_event"))).alias("last_paid"),
        )
        .withColumn("gap", day - lag(day).over(Window.partitionBy(*keys).orderBy(day)))
    )
    users_df = daily_df.groupBy(*keys).agg(
        when(signup > history.cutoff, 0)
        .otherwise(full_days_between(signup, history.cutoff))
        .alias("tenure_days"),
        utc_month(signup).alias("signup_cohort"),
        full_days_between(F.max("last_event"), history.cutoff).alias("recency_days"),
        F.count("*").alias("active_days"),
        F.max("gap").alias("longest_gap_days"),
        F.sum("plays").alias("plays"),
        F.sum("minutes").alias("total_play_time_min"),
        paid_days(F.min("first_paid"), F.max("last_paid")).alias("time_as_paid_days"),
    )
    age_group_cases = [
        when(col("tenure_days") >= min_days, group)
        for group, min_days in reversed(AGE_GROUPS.items())
    ]
    return users_df.withColumn(
        "account_age_group", coalesce(*age_group_cases, lit("unknown"))
    )


def _compute_session_features(history: EventHistory, visits_df: DataFrame) -> DataFrame:
    """Compute session features per user, pre-aggregating so that window functions process one row per week."""
    keys = history.keys
    start = col("started_at")
    length = col("session_len_min")
    first_event = F.min("first_event")
    last_event = F.max("last_event")
    by_session = visits_df.filter(col("session_id").isNotNull()).groupBy(
        *keys, "session_id"
    )
    weekly_df = count_weekly_sessions(
        by_session.agg(
            first_event.alias("started_at"),
            minutes(first_event, last_event).alias("session_len_min"),
        ),
        keys,
        also=[
            *(
                count_if(is_within_days(start, days, history.cutoff)).alias(name)
                for name, days in FREQUENCY_WINDOWS.items()
            ),
            count_if(weekday(utc_date(start)) >= _SATURDAY).alias("on_weekend"),
            count_if(
                ~utc_hour(start).between(NIGHT_END_HOUR, NIGHT_START_HOUR - 1)
            ).alias("at_night"),
            F.sum(length).alias("minutes"),
            var_pop(length).alias("variance"),
        ],
    )

    ordered_window = Window.partitionBy(*keys).orderBy("week_start")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count = col("sessions_per_week")
    week_no = col("week_no")
    week_count = col("week_count")
    series_df = weekly_df.withColumns(
        {
            "week_no": row_number().over(ordered_window),
            "week_count": F.count("*").over(unbounded_window),
            "mean_length": F.sum("minutes").over(unbounded_window)
            / F.sum(count).over(unbounded_window),
        }
    )

    total_sessions = F.sum(count)
    # Within-week plus between-week sum of squares.
    sum_of_squares = F.sum(
        count * (col("variance") + (col("minutes") / count - col("mean_length")) ** 2)
    )
    recent_week_no = week_no - greatest(week_count - 4, lit(0))
    momentum = F.sum(when(week_no >= week_count - 1, count)) / F.sum(
        when(recent_week_no.between(1, 2), count)
    )
    weekly_variance = coalesce(var_samp(count), lit(0.0))
    return series_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in FREQUENCY_WINDOWS),
        (F.sum("on_weekend") / total_sessions).alias("weekend_ratio"),
        (F.sum("at_night") / total_sessions).alias("night_ratio"),
        avg(count).alias("weekly_mean"),
        sqrt(weekly_variance).alias("weekly_std"),
        weekly_variance.alias("weekly_var"),
        coalesce(regr_slope(count, week_no), lit(0.0)).alias("activity_slope"),
        (rint(momentum * 1000) / 1000).alias("momentum_ratio"),
        total_sessions.alias("total_sessions"),
        F.max("mean_length").alias("avg_session_len_min"),
        sqrt(ratio_or_zero(sum_of_squares, total_sessions - 1)).alias(
            "std_session_len_min"
        ),
    )


def _count_distinct_content(history: EventHistory) -> DataFrame:
    """Count distinct pages, songs and artists exactly. Each value counts from the first cutoff that includes it."""
    keys = history.event_keys
    values_df = history.events.select(
        *keys, posexplode(array(*CONTENT_COLUMNS)).alias("position", "value")
    )
    values_df = values_df.filter(col("value").isNotNull())
    if history.nested_cutoffs:
        distinct_df = values_df.groupBy("user_id", "position", "value").agg(
            F.min("since").alias("since")
        )
    else:
        distinct_df = values_df.distinct()
    counts = (
        count_if(col("position") == i).alias(f"unique_{name}s")
        for i, name in enumerate(CONTENT_COLUMNS)
    )
    return history.in_each(distinct_df).groupBy(*history.keys).agg(*counts)


def _compute_level_features(history: EventHistory, visits_df: DataFrame) -> DataFrame:
    """Summarise subscription levels per history. For nested cutoffs, merge the summaries of the intervals between them."""
    if history.grouped:
        return summarise_levels_by_sort(history.events, history.keys)
    summaries_df = summarise_levels(history.events, history.event_keys, visits_df)
    return (
        merge_level_summaries(history.in_each(summaries_df), history.keys, ["since"])
        if history.nested_cutoffs
        else summaries_df
    )


def with_span_features(
    users_df: DataFrame, first_day: Column, cutoff: Column
) -> DataFrame:
    """Set the three features that depend on the observation span, and therefore on other users' events.

    Only ``active_days`` and the other features are required, so a stored table can be updated for a new
    span without rescanning the event log.
    """
    span = col("span_days")
    active_days = col("active_days")
    active_ratio = active_days / span
    return users_df.withColumn(
        "span_days", (datediff(utc_date(cutoff), first_day) + 1).cast("bigint")
    ).withColumns(
        {
            "active_days_ratio": active_ratio,
            "longest_gap_days": when(
                active_days > 1, col("longest_gap_days")
            ).otherwise(span),
            "engagement_ratio": ratio_or_zero(col("freq_30d"), active_ratio),
        }
    )


def compute_user_features(
    history: EventHistory, store_visits: bool = True
) -> DataFrame:
    """Compute the features of every user in ``history``, plus the underlying ``active_days`` and ``span_days``.

    With ``store_visits=False`` the plan stays lazy, so Spark can prune work that no selected feature needs.
    """
    keys = history.keys
    visits_df = _prepare_event_counts(history, store_visits and not history.grouped)
    expanded_df = history.in_each(visits_df)
    users_df = _compute_activity_features(history, expanded_df)
    modes_df = compute_modes(expanded_df, keys, MODE_COLUMNS)
    for partial_df in (
        modes_df,
        _count_distinct_content(history),
        _compute_session_features(history, expanded_df),
        _compute_level_features(history, visits_df),
    ):
        # All inputs scale with the user count and are already partitioned by the join keys: no broadcast or extra shuffle.
        users_df = users_df.join(partial_df.hint("merge"), keys, "left")
    users_df = users_df.fillna(
        0, ["level_changes", *(f"unique_{name}s" for name in CONTENT_COLUMNS)]
    ).withColumns(
        {
            "current_level": col("last_level"),
            "sessions_per_active_day": ratio_or_zero(
                col("total_sessions"), col("active_days")
            ),
            "diversity_ratio": diversity_ratio(),
            "diversity_per_session": ratio_or_zero(
                col("unique_songs"), col("total_sessions")
            ),
            # Placeholder column that saved models expect.
            "session_len_change_pct": lit(0.0),
        }
    )
    features_df = with_span_features(users_df, history.first_day, history.cutoff)
    return features_df.select(*keys, *FEATURES, "active_days", "span_days")


def compute_feature_matrix(history: EventHistory) -> DataFrame:
    """Return one row per user in ``history`` with all 34 features. Session features are null for users with no sessions."""
    return compute_user_features(history).select(*history.keys, *FEATURES)


def compute_feature_block(history: EventHistory, block: str) -> DataFrame:
    """Compute one block from ``FEATURE_BLOCKS`` without evaluating the others."""
    return compute_user_features(history, store_visits=False).select(
        *history.keys, *FEATURE_BLOCKS[block]
    )
