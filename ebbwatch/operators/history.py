"""Point-in-time views of the cleaned event log that exclude everything after a cutoff."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, when

from ebbwatch.functions.times import as_utc, epoch_millis, instant, utc_date

# The event columns that features are built from.
FEATURE_INPUTS = [
    *("user_id", "ts_dt", "session_id", "item_in_session", "registration_dt", "level"),
    *("gender", "region", "device", "page", "song", "artist", "length"),
]


@dataclass(frozen=True)
class EventHistory:
    """Events up to a cutoff.

    One instance can hold multiple histories, identified by the ``scope`` columns. ``cutoff`` and
    ``first_day``, the observation start date, are constant within a history.

    Histories for ``nested_cutoffs`` share their earlier events. Each event appears once, with ``since`` set to
    the earliest cutoff that includes it, so that it can be aggregated before being replicated per cutoff.

    If ``grouped`` is set, events are already partitioned by ``keys``, so aggregations need no shuffle.
    """

    events: DataFrame
    cutoff: Column
    first_day: Column
    scope: tuple[str, ...] = ()
    nested_cutoffs: tuple[datetime, ...] = ()
    grouped: bool = False

    @property
    def keys(self) -> list[str]:
        """The columns that identify a user within a history."""
        return [*self.scope, "user_id"]

    @property
    def event_keys(self) -> list[str]:
        """The grouping keys that an event aggregation must retain for ``in_each``."""
        return ["user_id", "since"] if self.nested_cutoffs else self.keys

    def in_each(self, df: DataFrame) -> DataFrame:
        """Replicate events, or aggregates that retain ``since``, for every history they belong to."""
        if not self.nested_cutoffs:
            return df
        exploded_cutoffs = explode(array(*map(instant, self.nested_cutoffs)))
        return df.withColumn("cutoff", exploded_cutoffs).filter(
            col("since") <= col("cutoff")
        )


def filter_events_until(events_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return events at or before ``cutoff``, dropping those with a null timestamp."""
    # The filters on stored columns are redundant, but enable row group skipping and partition pruning.
    filtered_df = events_df.filter(
        (col("ts_dt") <= instant(cutoff)) & (col("ts") <= epoch_millis(cutoff))
    )
    return (
        filtered_df.filter(col("event_date") <= as_utc(cutoff).date())
        if "event_date" in events_df.columns
        else filtered_df
    )


def build_history(
    events_df: DataFrame, cutoff: datetime, first_day: date | None = None
) -> EventHistory:
    """Build the history as of ``cutoff``. Observation starts on ``first_day``, by default the earliest event date."""
    filtered_df = filter_events_until(events_df, cutoff)
    start_date = (
        lit(first_day)
        if first_day
        else filtered_df.select(utc_date(F.min("ts_dt"))).scalar()
    )
    return EventHistory(filtered_df, instant(cutoff), start_date)


def build_histories(events_df: DataFrame, cutoffs: Sequence[datetime]) -> EventHistory:
    """Build one history per cutoff from a shared scan, keyed by the ``cutoff`` column."""
    sorted_cutoffs = tuple(sorted(set(map(as_utc, cutoffs))))
    latest_history = build_history(events_df, sorted_cutoffs[-1])
    first_cutoff = coalesce(
        *(
            when(col("ts_dt") <= cutoff, cutoff)
            for cutoff in map(instant, sorted_cutoffs)
        )
    )
    return EventHistory(
        latest_history.events.withColumn("since", first_cutoff),
        col("cutoff"),
        latest_history.first_day,
        ("cutoff",),
        sorted_cutoffs,
    )


def build_request_histories(events_df: DataFrame) -> EventHistory:
    """Build one history per ``request_id`` from its events up to ``received_at``, observed from its ``first_day``.

    A request arrives as a single row, so its events always fit in one task. Cache them to preserve their partitioning.
    """
    scope = ("request_id", "received_at", "first_day")
    filtered_df = events_df.filter(col("ts_dt") <= col("received_at")).select(
        *scope, *FEATURE_INPUTS
    )
    return EventHistory(
        filtered_df.repartition(*scope, "user_id"),
        col("received_at"),
        col("first_day"),
        scope,
        grouped=True,
    )
