"""Streaming jobs run over stored tables that are replayed as file sources."""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.schema import DERIVED_EVENT_TYPES, EVENT_TYPES
from ebbwatch.sources.event_files import write_lines
from ebbwatch.sources.event_table import read_event_table
from ebbwatch.sources.prediction_log import read_predictions
from ebbwatch.sources.storage import new_scratch_path
from ebbwatch.sources.tables import read_table, table_path
from ebbwatch.streaming import events, predictions
from ebbwatch.streaming.runner import files_per_batch, replay_as_files

BATCHES = 3


def _prepare_replay(
    spark: SparkSession, data_dir: str, table: str, arrival: str
) -> tuple[str, int]:
    """Stage the table in ``arrivals`` under a new directory; return that directory and the files per micro-batch."""
    work_dir = new_scratch_path(spark, "stream")
    return work_dir, replay_as_files(
        read_table(spark, data_dir, table), f"{work_dir}/arrivals", [arrival], BATCHES
    )


def stream_ingest_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw JSON files and return the clean event table."""
    work_dir = new_scratch_path(spark, "stream")
    write_lines(read_table(spark, data_dir, "log_lines"), f"{work_dir}/arrivals")
    max_files = files_per_batch(spark, f"{work_dir}/arrivals/*/part-*", BATCHES)
    events.stream_json(
        spark,
        f"{work_dir}/arrivals",
        f"{work_dir}/events",
        f"{work_dir}/quarantine",
        max_files,
    )
    return read_event_table(spark, f"{work_dir}/events").select(
        "file_name", *EVENT_TYPES, *DERIVED_EVENT_TYPES
    )


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full activity log and return the session table."""
    work_dir, max_files = _prepare_replay(spark, data_dir, "activity_log", "load_date")
    events.stream_sessions(
        spark, f"{work_dir}/arrivals", f"{work_dir}/sessions", max_files
    )
    return events.session_table(spark, f"{work_dir}/sessions").read()


def stream_account_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full activity log and return each user's last activity and subscription state."""
    work_dir, max_files = _prepare_replay(spark, data_dir, "activity_log", "load_date")
    events.stream_accounts(
        spark, f"{work_dir}/arrivals", f"{work_dir}/accounts", max_files
    )
    return events.account_table(spark, f"{work_dir}/accounts").read()


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream and score all pending requests, and return the new prediction log."""
    work_dir, max_files = _prepare_replay(
        spark, data_dir, "score_requests", "received_at"
    )
    predictions.stream_requests(
        spark,
        f"{work_dir}/arrivals",
        data_dir,
        f"{work_dir}/log",
        f"{work_dir}/rejected",
        max_files,
    )
    return read_predictions(spark, f"{work_dir}/log")


def stream_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full prediction log and return each user's latest production score."""
    work_dir, max_files = _prepare_replay(
        spark, data_dir, "prediction_log", "timestamp_utc"
    )
    predictions.stream_latest_scores(
        spark, f"{work_dir}/arrivals", f"{work_dir}/scores", max_files=max_files
    )
    return predictions.score_table(spark, f"{work_dir}/scores").read()


def stream_category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full prediction log and return categorical feature drift per sliding seven-day window."""
    work_dir, max_files = _prepare_replay(
        spark, data_dir, "prediction_log", "timestamp_utc"
    )
    baseline_path = table_path(data_dir, "feature_snapshot")
    predictions.stream_category_drift(
        spark,
        f"{work_dir}/arrivals",
        baseline_path,
        f"{work_dir}/drift",
        max_files=max_files,
    )
    return predictions.category_drift_table(spark, f"{work_dir}/drift").read()
