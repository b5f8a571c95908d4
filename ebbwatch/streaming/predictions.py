"""Streaming jobs for the prediction log: request scoring, latest scores and categorical drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from ebbwatch.functions.times import utc_date
from ebbwatch.jobs.scoring import log_request_scores, score_parsed_requests
from ebbwatch.ml.store import PRODUCTION_ALIAS, ModelStore
from ebbwatch.operators.columns import Roles, infer_feature_roles
from ebbwatch.operators.drift import (
    MIN_ROWS,
    WINDOW_DAYS,
    DriftThresholds,
    categories,
    compute_category_shares,
    drift_status,
    compute_psi_by_period,
    explode_window_end_dates,
)
from ebbwatch.operators.json_events import parse_requests, get_rejected_requests
from ebbwatch.operators.predictions import (
    ServedModel,
    get_latest_predictions,
    parse_logged_features,
)
from ebbwatch.schema import PREDICTION_LOG_TYPES, REQUEST_TYPES, to_ddl
from ebbwatch.sources.feature_table import read_features
from ebbwatch.sources.keyed_table import KeyedTable
from ebbwatch.sources.storage import cached, materialise
from ebbwatch.sources.tables import overwrite_partitions, spread
from ebbwatch.streaming.runner import upsert_stream, run_micro_batches, read_file_stream


def stream_requests(
    spark: SparkSession,
    input_path: str,
    store_path: str,
    predictions_path: str,
    rejected_path: str,
    max_files: int | None = None,
    follow: bool = False,
) -> None:
    """Score incoming request files, log each prediction exactly once and quarantine malformed requests.

    The production model is loaded once, when the stream starts.
    """
    model = ModelStore(spark, store_path).load(PRODUCTION_ALIAS)

    def process_batch(requests: DataFrame, batch_id: int) -> None:
        with cached(parse_requests(spread(requests))) as parsed_df:
            rejected_df = get_rejected_requests(parsed_df).withColumn(
                "batch_id", lit(batch_id)
            )
            overwrite_partitions(rejected_df, rejected_path, ["batch_id"])
            log_request_scores(
                score_parsed_requests(parsed_df, model), predictions_path
            )

    request_stream = read_file_stream(
        spark, input_path, "parquet", to_ddl(REQUEST_TYPES), max_files
    )
    run_micro_batches(request_stream, process_batch, predictions_path, follow)


def _read_prediction_stream(
    spark: SparkSession, path: str, max_files: int | None
) -> DataFrame:
    return read_file_stream(
        spark, path, "parquet", to_ddl(PREDICTION_LOG_TYPES), max_files
    )


def score_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by ``stream_latest_scores``."""
    return KeyedTable(spark, path, ["user_id"])


def stream_latest_scores(
    spark: SparkSession,
    predictions_path: str,
    table_path: str,
    model_stage: str = ServedModel.stage,
    max_files: int | None = None,
    follow: bool = False,
) -> None:
    """Upsert each user's latest logged score for ``model_stage``, ignoring older scores that arrive late."""
    stage_df = _read_prediction_stream(spark, predictions_path, max_files).filter(
        col("model_stage") == model_stage
    )
    latest_df = get_latest_predictions(
        stage_df, ["user_id"], ["model_version", "churn_probability", "churn_label"]
    )
    upsert_stream(latest_df, score_table(spark, table_path), follow)


def category_drift_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by ``stream_category_drift``."""
    return KeyedTable(spark, path, ["last_day", "feature"])


def stream_category_drift(
    spark: SparkSession,
    predictions_path: str,
    baseline_path: str,
    table_path: str,
    window_days: int = WINDOW_DAYS,
    psi_threshold: float = DriftThresholds.psi,
    max_files: int | None = None,
    follow: bool = False,
) -> None:
    """Maintain the population stability index (PSI) of each categorical feature over a window that slides daily.

    The stream aggregates daily category counts. After each batch, windows that include an updated day are
    recomputed from those counts.
    """
    baseline = read_features(spark, baseline_path)
    features = infer_feature_roles(baseline).text
    baseline_shares = compute_category_shares(baseline, features)
    drift_table = category_drift_table(spark, table_path)
    daily_table = KeyedTable(
        spark, f"{table_path}/_daily", ["day", "feature", "category"]
    )
    window_end = explode_window_end_dates(col("day"), window_days).alias("last_day")

    def process_batch(updated_counts: DataFrame, batch_id: int) -> None:
        updated_counts = materialise(updated_counts)
        daily_table.upsert(updated_counts, batch_id)
        # Safe to broadcast: at most one row per calendar day.
        affected_windows = broadcast(updated_counts.select(window_end).distinct())
        windowed_df = (
            daily_table.read()
            .select("*", window_end)
            .join(affected_windows, "last_day", "left_semi")
        )
        counts = windowed_df.groupBy("last_day", "feature", "category").agg(
            F.sum("count").alias("current")
        )
        psi_df = compute_psi_by_period(baseline_shares, counts, "last_day").filter(
            col("current_rows") >= MIN_ROWS
        )
        drift_table.upsert(
            psi_df.withColumn("status", drift_status(col("psi") >= psi_threshold)),
            batch_id,
        )

    log_df = _read_prediction_stream(spark, predictions_path, max_files).withColumn(
        "day", utc_date(col("timestamp_utc"))
    )
    category_df = categories(
        parse_logged_features(log_df, Roles(features, []), keep=["day"]),
        features,
        keep=["day"],
    )
    run_micro_batches(
        category_df.groupBy("day", "feature", "category").count(),
        process_batch,
        table_path,
        follow,
    )
