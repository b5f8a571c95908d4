"""Jobs that build feature and label tables from the activity log.

``log_path`` may point to the raw log or to the clean event table, which is cheaper to read.
"""

import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, every, lit

from ebbwatch.functions.times import EPOCH, as_utc, instant, utc_midnight, utc_date
from ebbwatch.jobs.ingest import read_events
from ebbwatch.operators.features import (
    compute_feature_matrix,
    with_span_features,
    compute_user_features,
)
from ebbwatch.operators.history import (
    FEATURE_INPUTS,
    EventHistory,
    filter_events_until,
    build_histories,
    build_history,
)
from ebbwatch.operators.joins import broadcast_if_small
from ebbwatch.operators.labels import (
    FEATURE_DAYS,
    TARGET_DAYS,
    churn_labels,
    compute_label_windows,
    get_log_date_range,
    month_cutoff_day,
    build_training_rows,
)
from ebbwatch.schema import FEATURES
from ebbwatch.sources.feature_table import keyed_feature_table
from ebbwatch.sources.storage import new_scratch_path
from ebbwatch.sources.tables import store, store_partitions

log = logging.getLogger(__name__)


def build_features(
    spark: SparkSession,
    log_path: str,
    features_path: str,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Overwrite the feature table with every user's features as of the cutoff.

    The cutoff defaults to the day before the log's last complete month, reserving that month for labels.
    """
    events = read_events(spark, log_path)
    first_day = None
    if cutoff is None:
        first_day, cutoff_day = (
            get_log_date_range(events)
            .select("first_day", month_cutoff_day(col("last_day")))
            .first()
        )
        # A log without timestamps yields no rows, regardless of the cutoff.
        cutoff = utc_midnight(cutoff_day) if cutoff_day else EPOCH
    features = compute_feature_matrix(build_history(events, cutoff, first_day))
    return store(
        features.select("user_id", instant(cutoff).alias("cutoff"), *FEATURES),
        features_path,
    )


def label_users(
    spark: SparkSession,
    log_path: str,
    labels_path: str,
    feature_days: int = FEATURE_DAYS,
    target_days: int = TARGET_DAYS,
    cutoff: date | None = None,
) -> DataFrame:
    """Overwrite the label table and log the class counts.

    The feature window runs for ``feature_days`` from the log's first day, or up to ``cutoff``. For training,
    pass the same cutoff as for the features: an earlier one causes label leakage.
    """
    events = read_events(spark, log_path)
    windows = compute_label_windows(events, feature_days, target_days, cutoff).first()
    if windows.incomplete:
        log.warning(
            "The target window runs to %s, but the log ends on %s",
            windows.target_end,
            windows.last_day,
        )
    labels = store(
        churn_labels(events, windows.cutoff_day and utc_midnight(windows.cutoff_day)),
        labels_path,
    )
    class_counts = dict(labels.groupBy("churn").count().collect())
    log.info(
        "Labelled %d users as churned and %d as retained",
        class_counts.get(1, 0),
        class_counts.get(0, 0),
    )
    return labels


def build_training_table(
    spark: SparkSession, log_path: str, table_path: str, cutoff: datetime
) -> DataFrame:
    """Overwrite the training table with features as of the cutoff and labels for subsequent churn."""
    events = read_events(spark, log_path)
    return store(build_training_rows(events, build_history(events, cutoff)), table_path)


def backfill_training_sets(
    spark: SparkSession, log_path: str, table_path: str, cutoffs: Sequence[datetime]
) -> DataFrame:
    """Write one training table partition per cutoff, leaving other partitions unchanged."""
    events = read_events(spark, log_path)
    return store_partitions(
        build_training_rows(events, build_histories(events, cutoffs)),
        table_path,
        ["cutoff"],
    )


def start_feature_table(
    spark: SparkSession,
    log_path: str,
    table_path: str,
    cutoff: datetime,
    loaded_before: date,
) -> DataFrame:
    """Initialize a feature table from loads before ``loaded_before``, for ``apply_late_events`` to update later."""
    events = read_events(spark, log_path).filter(col("load_date") < loaded_before)
    table = keyed_feature_table(spark, table_path)
    audit_defaults = {"late_events": lit(0).cast("bigint"), "is_new": lit(False)}
    table.replace(
        compute_user_features(build_history(events, cutoff)).withColumns(audit_defaults)
    )
    return table.read()


def apply_late_events(
    spark: SparkSession,
    log_path: str,
    table_path: str,
    cutoff: datetime,
    loaded_from: date,
) -> DataFrame:
    """Update the table from ``start_feature_table`` with pre-cutoff events loaded on or after ``loaded_from``.

    Only users with such ``late_events`` are recomputed from the log. If a late event predates all others,
    the observation span grows, and the remaining users' features are rescaled from their stored rows.
    """
    table = keyed_feature_table(spark, table_path)
    is_late = col("load_date") >= loaded_from
    stored_features = table.read()
    events = filter_events_until(read_events(spark, log_path), cutoff)
    late_by_user = events.filter(is_late).groupBy("user_id")
    late_users = broadcast_if_small(
        late_by_user.agg(utc_date(F.min("ts_dt")).alias("first_day"))
    )
    first_late_day = late_users.agg(F.min("first_day")).first()[0]
    if first_late_day is None:
        return stored_features
    old_span = stored_features.agg(F.max("span_days")).first()[0] or 0
    old_first_day = as_utc(cutoff).date() - timedelta(old_span - 1)
    first_day = lit(min(old_first_day, first_late_day))

    user_events = events.select(*FEATURE_INPUTS, "load_date").join(
        late_users, "user_id", "left_semi"
    )
    user_events = store(user_events, new_scratch_path(spark, "late-events"))
    audit_df = user_events.groupBy("user_id").agg(
        count_if(is_late).alias("late_events"), every(is_late).alias("is_new")
    )
    updates = compute_user_features(
        EventHistory(user_events, instant(cutoff), first_day)
    ).join(audit_df, "user_id")
    if first_late_day < old_first_day:
        rescaled = with_span_features(
            stored_features.join(late_users, "user_id", "left_anti"),
            first_day,
            instant(cutoff),
        )
        updates = updates.unionByName(rescaled)
    table.upsert(updates)
    return table.read()
