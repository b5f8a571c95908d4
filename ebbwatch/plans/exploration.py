"""Data profiling of the cleaned log, churn analysis and feature summary statistics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from ebbwatch.functions.times import utc_month
from ebbwatch.jobs.monitoring import profile_log, profiled_events, report_log_quality
from ebbwatch.operators import profiling, studies, summaries
from ebbwatch.operators.sketches import estimate_profile
from ebbwatch.plans.calendar import CUTOFF
from ebbwatch.plans.inputs import load_clean_events, load_labelled_features
from ebbwatch.sources.storage import materialise, new_scratch_path
from ebbwatch.sources.tables import read_table, table_path

LOG_CATEGORIES = [
    "page",
    "auth",
    "level",
    "gender",
    "os",
    "browser",
    "device",
    "region",
    "country",
]
TENURE_EDGES = [0, 30, 90, 180, 365, 9999]
FREQUENCY_EDGES = [0, 1, 5, 10, 20, 999]


def profile_clean_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and write an exact profile of each column in the cleaned log."""
    return profile_log(
        spark, table_path(data_dir, "activity_log"), new_scratch_path(spark, "profile")
    )


def profile_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned log's data quality alerts, column associations, missing-value patterns and text statistics."""
    return report_log_quality(
        spark, table_path(data_dir, "activity_log"), new_scratch_path(spark, "quality")
    )


def missing_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the cleaned log for each combination of null columns."""
    return profiling.compute_missing_patterns(
        profiled_events(spark, table_path(data_dir, "activity_log"))
    )


def text_column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute length, word count and character class statistics for the cleaned log's text columns."""
    return profiling.compute_text_statistics(
        profiled_events(spark, table_path(data_dir, "activity_log"))
    )


def approx_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, null and approximate distinct counts for each column, per month and overall, in a single pass."""
    events = profiled_events(spark, table_path(data_dir, "activity_log"))
    month = coalesce(utc_month(col("ts_dt")), lit("none"))
    return estimate_profile(events.withColumn("event_month", month), "event_month")


def log_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log's time range, month-end cutoff and user counts before and after the cutoff."""
    return studies.compute_log_coverage(load_clean_events(spark, data_dir))


def stalest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten users who have been inactive the longest."""
    return studies.stalest_users(load_clean_events(spark, data_dir))


def user_profile_study(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return each user's first-seen and most frequent attributes, tenure and churn label."""
    return studies.build_user_profiles(load_clean_events(spark, data_dir), cutoff)


def engagement_study(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return each user's engagement metrics and churn label. Sessions count in every window and week they overlap."""
    return studies.build_engagement_profiles(load_clean_events(spark, data_dir), cutoff)


def describe_engagement(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Compute exact summary statistics of the engagement metrics for all, churned and retained users."""
    return summaries.describe_by_outcome(
        materialise(engagement_study(spark, data_dir, cutoff))
    )


def engagement_box_stats(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Compute box plot statistics for each engagement metric by churn class."""
    return summaries.compute_box_plot_statistics(
        materialise(engagement_study(spark, data_dir, cutoff))
    )


def churn_crosstab(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Compute churn rates by gender, by device and for the ten regions with the most users."""
    user_profiles = user_profile_study(spark, data_dir, cutoff)
    return studies.compute_churn_by_category(
        user_profiles, {"gender": None, "region": 10, "device": None}
    )


def binned_churn_crosstab(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Compute churn rates binned by tenure and by session count in the last 30 days."""
    events = load_clean_events(spark, data_dir)
    by_tenure = studies.compute_churn_by_bin(
        studies.build_user_profiles(events, cutoff), "tenure_days", TENURE_EDGES
    )
    by_frequency = studies.compute_churn_by_bin(
        studies.build_engagement_profiles(events, cutoff), "freq_30d", FREQUENCY_EDGES
    )
    return by_tenure.unionByName(by_frequency)


def log_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts and proportions for the cleaned log's categorical columns."""
    counts = summaries.count_feature_values(
        load_clean_events(spark, data_dir).select(*LOG_CATEGORIES)
    )
    return counts.drop("number_value").toDF(
        "column_name", "value", "event_count", "share"
    )


def feature_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts and proportions for each feature."""
    return summaries.count_feature_values(
        read_table(spark, data_dir, "feature_snapshot")
    )


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics of the numeric features for all, churned and retained users."""
    features = read_table(spark, data_dir, "feature_snapshot")
    labels = read_table(spark, data_dir, "churn_labels")
    return summaries.describe_by_outcome(
        materialise(features.join(labels, "user_id", "left"))
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each numeric feature by churn class."""
    return summaries.compute_box_plot_statistics(
        materialise(load_labelled_features(spark, data_dir))
    )


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bin histogram, mean and median for each numeric feature."""
    return summaries.histograms(read_table(spark, data_dir, "feature_snapshot"))


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate for each numeric feature."""
    return summaries.density_curves(read_table(spark, data_dir, "feature_snapshot"))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric features."""
    return summaries.compute_correlations(
        read_table(spark, data_dir, "feature_snapshot")
    )


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles for each numeric feature in a single pass."""
    return summaries.estimate_quartiles(read_table(spark, data_dir, "feature_snapshot"))
