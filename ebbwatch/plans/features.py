"""Sessions, user features and churn labels."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.jobs import features as jobs
from ebbwatch.operators import labels, sessions
from ebbwatch.operators.features import compute_feature_block
from ebbwatch.operators.history import filter_events_until, build_history
from ebbwatch.operators.sketches import estimate_distinct_content
from ebbwatch.plans.calendar import CUTOFF, MONTH_END_CUTOFFS
from ebbwatch.plans.inputs import load_clean_events
from ebbwatch.sources.storage import new_scratch_path
from ebbwatch.sources.tables import table_path


def build_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and write all 34 features per user, as of the day before the log's last complete month."""
    return jobs.build_features(
        spark, table_path(data_dir, "activity_log"), new_scratch_path(spark, "features")
    )


def label_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and write each user's churn label, with windows anchored to the log's first day."""
    return jobs.label_users(
        spark, table_path(data_dir, "activity_log"), new_scratch_path(spark, "labels")
    )


def label_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature and target windows used for labelling, and whether the log covers them."""
    return labels.compute_label_windows(load_clean_events(spark, data_dir))


def training_table(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Write a training table with features as of the cutoff and churn labels from the period after it."""
    log_path = table_path(data_dir, "activity_log")
    return jobs.build_training_table(
        spark, log_path, new_scratch_path(spark, "training-table"), cutoff
    )


def backfill_training_sets(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = MONTH_END_CUTOFFS
) -> DataFrame:
    """Backfill training sets for multiple cutoffs into one table partitioned by cutoff."""
    log_path = table_path(data_dir, "activity_log")
    return jobs.backfill_training_sets(
        spark, log_path, new_scratch_path(spark, "training-sets"), cutoffs
    )


def upsert_late_features(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Write features from events loaded before the cutoff date, then upsert corrections for late-arriving events."""
    log_path = table_path(data_dir, "activity_log")
    features_path = new_scratch_path(spark, "features")
    jobs.start_feature_table(
        spark, log_path, features_path, cutoff, loaded_before=cutoff.date()
    )
    updated_features = jobs.apply_late_events(
        spark, log_path, features_path, cutoff, loaded_from=cutoff.date()
    )
    return updated_features.drop("active_days", "span_days")


def user_sessions(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the start time, end time, duration and event count of each session up to the cutoff."""
    return sessions.build_sessions(
        filter_events_until(load_clean_events(spark, data_dir), cutoff)
    ).drop("play_time_min")


def weekly_sessions(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Count the sessions each user started per active week."""
    return sessions.count_weekly_sessions(user_sessions(spark, data_dir, cutoff))


def _build_feature_block(
    spark: SparkSession, data_dir: str, cutoff: datetime, name: str
) -> DataFrame:
    return compute_feature_block(
        build_history(load_clean_events(spark, data_dir), cutoff), name
    )


def demographic_features(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Compute each user's account age and most frequent gender, region and device."""
    return _build_feature_block(spark, data_dir, cutoff, "demographic")


def engagement_features(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Compute the recency, frequency and timing of each user's activity."""
    return _build_feature_block(spark, data_dir, cutoff, "engagement")


def consistency_features(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Compute the mean, variability, trend and momentum of each user's weekly session counts."""
    return _build_feature_block(spark, data_dir, cutoff, "consistency")


def session_features(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Compute each user's session count, session duration statistics and total play time."""
    return _build_feature_block(spark, data_dir, cutoff, "session")


def diversity_features(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Compute each user's distinct page, song and artist counts and play diversity ratio."""
    return _build_feature_block(spark, data_dir, cutoff, "diversity")


def account_features(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Compute each user's subscription level, number of level changes and time as a paid subscriber."""
    return _build_feature_block(spark, data_dir, cutoff, "account")


def derived_features(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Compute ratios derived from the engagement, session and diversity features."""
    return _build_feature_block(spark, data_dir, cutoff, "derived")


def approx_unique_content(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Estimate each user's distinct song and artist counts in bounded memory."""
    return estimate_distinct_content(
        filter_events_until(load_clean_events(spark, data_dir), cutoff)
    )
