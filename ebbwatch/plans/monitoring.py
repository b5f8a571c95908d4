"""Feature drift monitoring and drift-triggered retraining."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ebbwatch.functions.times import instant, utc_week
from ebbwatch.jobs import monitoring, retraining
from ebbwatch.operators import drift
from ebbwatch.operators.columns import Roles, infer_feature_roles
from ebbwatch.operators.features import compute_feature_matrix
from ebbwatch.operators.history import build_histories
from ebbwatch.operators.predictions import parse_logged_features
from ebbwatch.plans.calendar import BASELINE_CUTOFF, CUTOFF, REPORT_TIME
from ebbwatch.plans.inputs import load_clean_events, copy_model_store
from ebbwatch.sources.drift_reports import write_reports
from ebbwatch.sources.prediction_log import read_predictions
from ebbwatch.sources.storage import materialise, new_scratch_path
from ebbwatch.sources.tables import read_table, spread, table_path


def _load_last_week_features(
    spark: SparkSession, data_dir: str, as_of: datetime, roles: Roles
) -> DataFrame:
    recent_df = read_predictions(
        spark,
        table_path(data_dir, "prediction_log"),
        as_of - timedelta(drift.WINDOW_DAYS),
    )
    return parse_logged_features(spread(recent_df), roles, keep=[])


def ks_drift(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Run a Kolmogorov-Smirnov test per numeric feature, comparing the last seven days with the baseline."""
    baseline_df = read_table(spark, data_dir, "feature_snapshot")
    numeric_cols = infer_feature_roles(baseline_df).numeric
    return drift.run_ks_tests(
        baseline_df,
        _load_last_week_features(spark, data_dir, as_of, Roles([], numeric_cols)),
        numeric_cols,
    )


def psi_drift(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Compute each categorical feature's PSI over the last seven days, with per-category contributions."""
    baseline_df = read_table(spark, data_dir, "feature_snapshot")
    text_cols = infer_feature_roles(baseline_df).text
    return drift.compute_psi_contributions(
        baseline_df,
        _load_last_week_features(spark, data_dir, as_of, Roles(text_cols, [])),
        text_cols,
    )


def approx_ks_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Kolmogorov-Smirnov statistic per numeric feature and week of the prediction log."""
    baseline_df = read_table(spark, data_dir, "feature_snapshot")
    numeric_cols = infer_feature_roles(baseline_df).numeric
    log_df = read_table(spark, data_dir, "prediction_log").withColumn(
        "week_start", utc_week(col("timestamp_utc"))
    )
    current_df = parse_logged_features(
        spread(log_df), Roles([], numeric_cols), keep=["week_start"]
    )
    return drift.estimate_ks_by_period(
        baseline_df, current_df, numeric_cols, "week_start"
    )


def monitor_drift(
    spark: SparkSession, data_dir: str, report_time: datetime = REPORT_TIME
) -> DataFrame:
    """Publish the drift report for the last seven days."""
    work_dir = new_scratch_path(spark, "drift")
    return monitoring.monitor_drift(
        spark,
        table_path(data_dir, "prediction_log"),
        reports_path=f"{work_dir}/reports",
        counts_path=f"{work_dir}/counts",
        baseline_path=table_path(data_dir, "training_baseline"),
        features_path=table_path(data_dir, "feature_snapshot"),
        report_time=report_time,
    )


def monitor_plain_log(
    spark: SparkSession, data_dir: str, report_time: datetime = REPORT_TIME
) -> DataFrame:
    """Write a flattened prediction log and report drift in all its features over the last seven days."""
    work_dir = new_scratch_path(spark, "drift")
    monitoring.flatten_log(
        spark, table_path(data_dir, "prediction_log"), f"{work_dir}/log"
    )
    return monitoring.monitor_log(
        spark, f"{work_dir}/log", f"{work_dir}/reports", report_time
    ).drop("report_ts", "notes")


def rolling_drift_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a rolling seven-day drift report for each day in the prediction log, to show when drift began."""
    input_paths = table_path(data_dir, "prediction_log"), table_path(
        data_dir, "feature_snapshot"
    )
    return monitoring.backfill_drift(
        spark, *input_paths, new_scratch_path(spark, "rolling-drift")
    )


def drift_between_cutoffs(
    spark: SparkSession,
    data_dir: str,
    earlier: datetime = BASELINE_CUTOFF,
    later: datetime = CUTOFF,
) -> DataFrame:
    """Build the features at two cutoffs and report which of them drifted in between."""
    histories_df = build_histories(load_clean_events(spark, data_dir), [earlier, later])
    features_df = materialise(compute_feature_matrix(histories_df))
    snapshots = (
        features_df.filter(col("cutoff") == instant(cutoff))
        for cutoff in (earlier, later)
    )
    return drift.build_drift_report(*snapshots, ignore_noise=True)


def drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the drifted features in each stored report, in total and by type."""
    return drift.count_drifted_features(read_table(spark, data_dir, "drift_reports"))


def _publish_stored_reports(spark: SparkSession, data_dir: str) -> str:
    reports_path = new_scratch_path(spark, "drift-reports")
    write_reports(read_table(spark, data_dir, "drift_reports"), reports_path)
    return reports_path


def retrain_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored reports as CSV files and check whether the latest one triggers retraining."""
    return retraining.check_retraining(spark, _publish_stored_reports(spark, data_dir))


def retrain_on_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain if triggered by the latest report, and promote the new model if it outperforms production."""
    predictions_path = table_path(data_dir, "prediction_log")
    reports_path = _publish_stored_reports(spark, data_dir)
    store_path = copy_model_store(spark, data_dir)
    return retraining.retrain_on_drift(
        spark, predictions_path, reports_path, store_path, standard_features_only=True
    )


def retrain_on_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on all logged features and observed churn, then score users with the old and new models."""
    input_paths = table_path(data_dir, "prediction_log"), table_path(
        data_dir, "activity_log"
    )
    return retraining.retrain_on_outcomes(
        spark, *input_paths, copy_model_store(spark, data_dir)
    )
