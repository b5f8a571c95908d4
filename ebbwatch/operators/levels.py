"""Summarise each user's subscription level over time.

Counting level changes requires ordered events, but the log may be heavily skewed towards one user.
History is therefore reduced to partial summaries: first level, last level and number of changes.
Adjacent summaries can be merged. Hours with a single level are summarised without sorting;
in other hours, each event sort covers at most one second of one user's events.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count_if,
    getbit,
    lag,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    unix_seconds,
    when,
    xxhash64,
)

from ebbwatch.functions.times import epoch_hour, full_days_between

# The trailing columns break ties between events with the same timestamp.
LEVEL_ORDER = ["ts_dt", "session_id", "item_in_session", "level"]
# Number of 64-bit words in the bitmap that flags mixed-level hours, independent of the log size.
BITMAP_WORDS = 1 << 20


def merge_level_summaries(
    summaries_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Merge partial level summaries, sorted by ``order_by``, into one summary per ``keys`` group."""
    window = Window.partitionBy(*keys).orderBy(
        *(asc_nulls_last(name) for name in order_by)
    )
    numbered_df = summaries_df.withColumns(
        {
            "_place": row_number().over(window),
            "_previous": lag("last_level").over(window),
        }
    )
    is_unchanged = col("first_level").eqNullSafe(col("_previous")) & (
        col("level_changes") == 0
    )
    changes_df = numbered_df.filter(~is_unchanged)
    return changes_df.groupBy(*keys).agg(
        min_by("first_level", "_place").alias("first_level"),
        max_by("last_level", "_place").alias("last_level"),
        (
            F.sum("level_changes") + count_if(col("first_level") != col("_previous"))
        ).alias("level_changes"),
    )


def _single_level_summary(level: str) -> dict[str, Column]:
    return {
        "first_level": col(level),
        "last_level": col(level),
        "level_changes": lit(0).cast("bigint"),
    }


def _select_level_events(events_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    level_events_df = events_df.filter(col("level").isNotNull())
    return level_events_df.select(
        *keys, epoch_hour(col("ts_dt")).alias("hour"), *LEVEL_ORDER
    )


def summarise_levels_by_sort(events_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like ``summarise_levels``, but sort each group in full. Use when each group is already in one partition."""
    return merge_level_summaries(
        _select_level_events(events_df, keys).withColumns(
            _single_level_summary("level")
        ),
        keys,
        LEVEL_ORDER,
    )


def summarise_levels(
    events_df: DataFrame, keys: Sequence[str], hourly_df: DataFrame | None = None
) -> DataFrame:
    """Compute ``first_level``, ``last_level`` and ``level_changes`` for each ``keys`` group with a non-null level.

    Only events in hours flagged by the bitmap are shuffled; a hash collision only costs an unnecessary sort.
    Pass ``hourly_df``, any aggregate of the events by ``keys``, ``hour`` and ``level``, to save a scan.
    """
    level_events_df = _select_level_events(events_df, keys)
    hour_keys = [*keys, "hour"]
    levels_df = (
        level_events_df
        if hourly_df is None
        else hourly_df.filter(col("level").isNotNull())
    )
    hourly_bounds_df = levels_df.groupBy(*hour_keys).agg(
        F.min("level").alias("lowest"), F.max("level").alias("highest")
    )
    word_index = pmod(xxhash64(*hour_keys), lit(BITMAP_WORDS))
    bit_index = pmod(F.hash(*hour_keys), lit(64))
    bitmask = bit_or(
        call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    ).alias("marks")
    is_single_level = col("lowest") == col("highest")
    bitmap_df = broadcast(
        hourly_bounds_df.filter(~is_single_level)
        .groupBy(word_index.alias("word"))
        .agg(bitmask)
    )

    flagged_df = level_events_df.join(
        bitmap_df,
        (word_index == col("word")) & (getbit("marks", bit_index) == 1),
        "left_semi",
    ).distinct()
    event_summaries_df = flagged_df.withColumns(
        {"second": unix_seconds("ts_dt"), **_single_level_summary("level")}
    )
    mixed_level_df = merge_level_summaries(
        merge_level_summaries(event_summaries_df, [*hour_keys, "second"], LEVEL_ORDER),
        hour_keys,
        ["second"],
    )
    single_level_df = (
        hourly_bounds_df.filter(is_single_level)
        .withColumns(_single_level_summary("lowest"))
        .select(*mixed_level_df.columns)
    )
    return merge_level_summaries(
        single_level_df.union(mixed_level_df.filter(col("level_changes") > 0)),
        keys,
        ["hour"],
    )


def paid_event_time() -> Column:
    """Return the event's timestamp if its level is ``paid``, otherwise null."""
    return when(col("level") == "paid", col("ts_dt"))


def paid_days(first_paid_time: Column, last_paid_time: Column) -> Column:
    """Count the days from the first to the last paid event, inclusive, or return 0 if the user never paid."""
    return coalesce(full_days_between(first_paid_time, last_paid_time) + 1, lit(0))
