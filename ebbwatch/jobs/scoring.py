"""Jobs that score users and write to the prediction log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ebbwatch.functions.times import instant
from ebbwatch.ml.models import Model
from ebbwatch.ml.store import PRODUCTION_ALIAS, ModelStore
from ebbwatch.operators.features import compute_feature_matrix
from ebbwatch.operators.history import build_request_histories
from ebbwatch.operators.json_events import (
    clean_json_events,
    first_event_day,
    parse_requests,
    get_rejected_requests,
)
from ebbwatch.operators.predictions import (
    ServedModel,
    attach_scores,
    build_prediction_log_rows,
)
from ebbwatch.schema import REQUEST_TYPES, to_ddl
from ebbwatch.sources.feature_table import read_features
from ebbwatch.sources.prediction_log import append_predictions
from ebbwatch.sources.storage import cached, materialise
from ebbwatch.sources.tables import spread, store, write_table


def score_features(
    spark: SparkSession,
    features_path: str,
    store_path: str,
    scores_path: str,
    version: int | str = PRODUCTION_ALIAS,
    model_name: str = ServedModel.name,
) -> DataFrame:
    """Score a feature table with the given model version or alias and overwrite the score table."""
    model = ModelStore(spark, store_path, model_name).load(version)
    return store(model.score(read_features(spark, features_path)), scores_path)


def log_scores(
    spark: SparkSession,
    features_path: str,
    scores_path: str,
    predictions_path: str,
    request_id: str,
    timestamp: datetime,
    model_name: str = ServedModel.name,
    model_stage: str = ServedModel.stage,
    model_version: str = ServedModel.version,
) -> None:
    """Append a scored batch to the prediction log as a single request. Retries are idempotent."""
    scored = attach_scores(
        read_features(spark, features_path), spark.read.parquet(scores_path)
    )
    served_model = ServedModel(model_name, model_stage, model_version)
    append_predictions(
        build_prediction_log_rows(
            scored, lit(request_id), instant(timestamp), served_model
        ),
        predictions_path,
    )


def score_parsed_requests(parsed_requests: DataFrame, model: Model) -> DataFrame:
    """Compute features and scores per request and user, using only that request's events as of its arrival time."""
    with_first_day = parsed_requests.withColumn("first_day", first_event_day())
    histories = build_request_histories(
        clean_json_events(with_first_day, ["request_id", "received_at", "first_day"])
    )
    with cached(histories.events) as events:
        # Spark only uses a cached DataFrame's partitioning once the cache is materialised.
        events.count()
        return model.score(
            materialise(compute_feature_matrix(histories).drop("first_day"))
        )


def log_request_scores(
    scored: DataFrame, predictions_path: str, served_model: ServedModel = ServedModel()
) -> None:
    """Append the output of ``score_parsed_requests`` to the prediction log, timestamped by request arrival."""
    log_rows = build_prediction_log_rows(
        scored, col("request_id"), col("received_at"), served_model
    )
    # A rescored request keeps its timestamp, so deduplication does not need to scan other days.
    append_predictions(log_rows, predictions_path, times_are_fixed=True)


def score_requests(
    spark: SparkSession,
    requests_path: str,
    store_path: str,
    scores_path: str,
    predictions_path: str,
    rejected_path: str,
    log_version: bool = False,
) -> DataFrame:
    """Score requests containing raw events with the production model and log each prediction exactly once.

    Overwrites ``scores_path`` with the scores and ``rejected_path`` with the malformed requests.
    If ``log_version`` is set, the model version is logged along with its stage.
    """
    model_store = ModelStore(spark, store_path)
    version = model_store.require_version(PRODUCTION_ALIAS).version
    model = model_store.load(version)
    served_model = ServedModel(version=str(version) if log_version else "")
    requests = spread(spark.read.schema(to_ddl(REQUEST_TYPES)).parquet(requests_path))
    with cached(parse_requests(requests)) as parsed_requests:
        write_table(
            get_rejected_requests(parsed_requests).hint("rebalance"), rejected_path
        )
        scored = store(score_parsed_requests(parsed_requests, model), scores_path)
    log_request_scores(scored, predictions_path, served_model)
    return scored
