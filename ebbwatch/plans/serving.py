"""Production model scoring and prediction log processing."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.jobs import end_to_end, scoring
from ebbwatch.jobs.monitoring import read_recent_features
from ebbwatch.operators import predictions
from ebbwatch.plans.calendar import FIRST_DAILY_LOAD, REFRESH_CUTOFF, REPORT_TIME
from ebbwatch.plans.inputs import copy_model_store, get_training_paths
from ebbwatch.sources.event_files import write_lines
from ebbwatch.sources.prediction_log import import_predictions, read_predictions
from ebbwatch.sources.storage import new_scratch_path
from ebbwatch.sources.tables import read_table, spread, table_path


def score_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every user with the production model and write the features and scores."""
    features_path = table_path(data_dir, "feature_snapshot")
    return scoring.score_features(
        spark, features_path, data_dir, new_scratch_path(spark, "scores")
    )


def score_request_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each pending request from the raw events in its payload, and log the predictions."""
    work_dir = new_scratch_path(spark, "requests")
    requests_path = table_path(data_dir, "score_requests")
    output_paths = (
        f"{work_dir}/scores",
        f"{work_dir}/predictions",
        f"{work_dir}/rejected",
    )
    return scoring.score_requests(spark, requests_path, data_dir, *output_paths).drop(
        "received_at"
    )


def refresh_churn_scores(
    spark: SparkSession, data_dir: str, cutoff: datetime = REFRESH_CUTOFF
) -> DataFrame:
    """Ingest a bulk load, daily loads and incoming JSON files into one event table, then score every user."""
    work_dir = new_scratch_path(spark, "refresh")
    log_path = table_path(data_dir, "activity_log")
    write_lines(read_table(spark, data_dir, "log_lines"), f"{work_dir}/arrivals")
    return end_to_end.refresh_scores(
        spark,
        log_path,
        f"{work_dir}/arrivals",
        work_dir,
        data_dir,
        cutoff,
        FIRST_DAILY_LOAD,
    )


def serve_refitted_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the most accurate candidate on all labelled users, promote it to production and score all requests."""
    work_dir = new_scratch_path(spark, "serving")
    input_paths = (
        *get_training_paths(data_dir),
        table_path(data_dir, "score_requests"),
    )
    return end_to_end.train_and_serve(
        spark,
        *input_paths,
        work_dir,
        copy_model_store(spark, data_dir),
        f"{work_dir}/predictions",
    )


def append_prediction_log(
    spark: SparkSession, data_dir: str, scored_at: datetime = REPORT_TIME
) -> DataFrame:
    """Return a copy of the prediction log with the scored feature table appended as one batch."""
    work_dir = new_scratch_path(spark, "batch")
    features_path = table_path(data_dir, "feature_snapshot")
    scores_path = f"{work_dir}/scores"
    log_path = f"{work_dir}/predictions"
    import_predictions(read_table(spark, data_dir, "prediction_log"), log_path)
    scoring.score_features(spark, features_path, data_dir, scores_path)
    scoring.log_scores(
        spark,
        features_path,
        scores_path,
        log_path,
        f"batch-{scored_at:%Y-%m-%d}",
        scored_at,
    )
    return read_predictions(spark, log_path)


def recent_logged_features(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the features served in the last seven days as typed columns."""
    return read_recent_features(spark, table_path(data_dir, "prediction_log"), as_of)


def infer_logged_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer whether each feature in the prediction log is numeric or categorical."""
    return predictions.infer_logged_types(
        spread(read_table(spark, data_dir, "prediction_log"))
    )


def discovered_logged_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed values from the prediction log's JSON without a fixed schema, so new features are included."""
    return predictions.extract_typed_values(
        spread(read_table(spark, data_dir, "prediction_log"))
    )


def retrain_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training rows from the full prediction log, using the logged prediction as the target."""
    return predictions.build_training_rows_from_log(
        spread(read_table(spark, data_dir, "prediction_log"))
    )
