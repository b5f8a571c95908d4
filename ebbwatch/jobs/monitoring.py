"""Monitoring jobs: drift detection for served features and data quality profiling for the cleaned event log."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_micros

from ebbwatch.functions.times import instant, utc_midnight, utc_date
from ebbwatch.jobs.ingest import read_events
from ebbwatch.operators.columns import infer_feature_roles
from ebbwatch.operators.drift import (
    MIN_ROWS,
    WINDOW_DAYS,
    DriftThresholds,
    count_drifted_features,
    build_drift_report,
    build_rolling_drift_reports,
    build_untyped_drift_report,
)
from ebbwatch.operators.predictions import (
    parse_logged_features,
    get_flat_feature_columns,
    require_features,
    materialise_logged_features,
    flatten_logged_features,
)
from ebbwatch.operators.profiling import (
    PROFILE_COLUMNS,
    compute_column_statistics,
    build_quality_report,
)
from ebbwatch.schema import DRIFT_REPORT_TYPES, FEATURES
from ebbwatch.sources.drift_reports import write_reports
from ebbwatch.sources.feature_table import read_features
from ebbwatch.sources.prediction_log import read_predictions, overwrite_predictions
from ebbwatch.sources.storage import exists, materialise, new_scratch_path
from ebbwatch.sources.tables import (
    overwrite_partitions,
    spread,
    store,
    store_partitions,
)


def read_baseline(
    spark: SparkSession, baseline_path: str | None, features_path: str | None
) -> DataFrame:
    """Read the saved training rows, falling back to the feature table. Raise if neither exists."""
    for path in (baseline_path, features_path):
        if path and exists(spark, path):
            return read_features(spark, path)
    raise FileNotFoundError(
        f"There is neither a baseline at {baseline_path} nor a feature table at {features_path}"
    )


def read_recent_features(
    spark: SparkSession,
    predictions_path: str,
    as_of: datetime,
    lookback_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Read the features logged since ``lookback_days`` before ``as_of`` and parse them into typed columns."""
    recent = read_predictions(
        spark, predictions_path, since=as_of - timedelta(lookback_days)
    )
    require_features(recent, FEATURES, MIN_ROWS)
    return parse_logged_features(spread(recent)).select(
        "request_id", "user_id", "timestamp_utc", *FEATURES
    )


def _publish(
    drift_results: DataFrame, report_time: datetime, reports_path: str
) -> DataFrame:
    timestamped = drift_results.withColumns(
        {"report_ts": instant(report_time), "notes": lit("")}
    )
    report = materialise(timestamped.select(*DRIFT_REPORT_TYPES))
    write_reports(report, reports_path)
    return report


def monitor_drift(
    spark: SparkSession,
    predictions_path: str,
    reports_path: str,
    counts_path: str,
    baseline_path: str | None = None,
    features_path: str | None = None,
    report_time: datetime | None = None,
    lookback_days: int = WINDOW_DAYS,
    ks_threshold: float = DriftThresholds.ks,
    p_threshold: float = DriftThresholds.p_value,
    psi_threshold: float = DriftThresholds.psi,
) -> DataFrame:
    """Compare the recently logged features with the baseline and publish a drift report.

    The report is added to the existing reports in ``reports_path``, and its drifted feature counts
    are written to the table at ``counts_path``.
    """
    report_time = report_time or datetime.now(UTC)
    baseline = read_baseline(spark, baseline_path, features_path)
    recent = read_predictions(
        spark, predictions_path, since=report_time - timedelta(lookback_days)
    )
    roles = infer_feature_roles(baseline)
    require_features(recent, [*roles.text, *roles.numeric], MIN_ROWS)
    current = materialise_logged_features(spread(recent), roles)

    drift_results = build_drift_report(
        baseline, current, DriftThresholds(ks_threshold, p_threshold, psi_threshold)
    )
    report = _publish(drift_results, report_time, reports_path)
    counts = count_drifted_features(report).withColumn(
        "report_micros", unix_micros("report_ts")
    )
    overwrite_partitions(counts, counts_path, ["report_micros"])
    return report


def flatten_log(spark: SparkSession, predictions_path: str, output_path: str) -> None:
    """Write a copy of the prediction log with one string column per feature, so readers can skip JSON parsing."""
    overwrite_predictions(
        flatten_logged_features(spread(read_predictions(spark, predictions_path))),
        output_path,
    )


def monitor_log(
    spark: SparkSession,
    predictions_path: str,
    reports_path: str,
    report_time: datetime | None = None,
    lookback_days: int = WINDOW_DAYS,
    ks_threshold: float = DriftThresholds.ks,
    p_threshold: float = DriftThresholds.p_value,
    psi_threshold: float = DriftThresholds.psi,
) -> DataFrame:
    """Publish a drift report comparing recent predictions with all earlier ones, across all logged features.

    No baseline or feature list is needed: features are inferred from the log's flat columns, or else its JSON keys.
    """
    report_time = report_time or datetime.now(UTC)
    predictions = flatten_logged_features(read_predictions(spark, predictions_path))
    is_recent = col("timestamp_utc") >= instant(report_time - timedelta(lookback_days))
    features = get_flat_feature_columns(predictions)
    thresholds = DriftThresholds(ks_threshold, p_threshold, psi_threshold)
    require_features(predictions.filter(is_recent), features, MIN_ROWS)
    drift_results = build_untyped_drift_report(
        predictions.filter(~is_recent),
        predictions.filter(is_recent),
        features,
        thresholds,
    )
    return _publish(drift_results, report_time, reports_path)


def backfill_drift(
    spark: SparkSession,
    predictions_path: str,
    baseline_path: str,
    reports_path: str,
    days: Sequence[date] | None = None,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Write a sliding-window drift report for each day with predictions, optionally restricted to ``days``.

    Partitions for other days are left unchanged.
    """
    baseline = read_features(spark, baseline_path)
    since = utc_midnight(min(days) - timedelta(window_days - 1)) if days else None
    until = utc_midnight(max(days) + timedelta(1)) if days else None
    predictions = read_predictions(spark, predictions_path, since, until).withColumn(
        "day", utc_date(col("timestamp_utc"))
    )
    filtered_predictions = (
        predictions.filter(col("day").isin(list(days))) if days else predictions
    )
    report_days = filtered_predictions.select(col("day").alias("report_day")).distinct()
    current = parse_logged_features(
        spread(predictions), infer_feature_roles(baseline), keep=["day"]
    )
    return store_partitions(
        build_rolling_drift_reports(baseline, current, report_days, window_days),
        reports_path,
        ["report_day"],
    )


def profiled_events(spark: SparkSession, log_path: str) -> DataFrame:
    """Read the cleaned events, dropping ingestion metadata and partition columns."""
    return read_events(spark, log_path).drop(
        "file_name", "load_date", "event_date", "delivery"
    )


def profile_log(spark: SparkSession, log_path: str, profile_path: str) -> DataFrame:
    """Overwrite the profile table with per-column statistics: nulls, distinct values, range, moments and mode."""
    return store(
        compute_column_statistics(profiled_events(spark, log_path)).select(
            *PROFILE_COLUMNS
        ),
        profile_path,
    )


def report_log_quality(
    spark: SparkSession, log_path: str, report_path: str
) -> DataFrame:
    """Overwrite the data quality report: alerts, column associations, missing-value patterns and text statistics."""
    # The report scans the events several times, so materialise them to avoid repeating the cleaning.
    events = store(
        profiled_events(spark, log_path), new_scratch_path(spark, "profiled-events")
    )
    return store(build_quality_report(events), report_path)
