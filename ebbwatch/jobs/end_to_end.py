"""Resumable end-to-end pipelines, each run as a single job."""

import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, struct

from ebbwatch.functions.times import epoch_millis
from ebbwatch.jobs.features import build_features
from ebbwatch.jobs.ingest import clean_log, merge_loads
from ebbwatch.jobs.scoring import score_features, score_requests
from ebbwatch.jobs.training import (
    EXPERIMENT,
    run_model_selection,
    read_labelled,
    run_trials,
    score_splits,
)
from ebbwatch.ml.recipes import CANDIDATE_RECIPES, GRADIENT_BOOSTING, Recipe
from ebbwatch.ml.splitting import SEED, stratified_split
from ebbwatch.ml.store import PRODUCTION_ALIAS, ModelStore
from ebbwatch.operators.features import compute_feature_matrix
from ebbwatch.operators.history import build_history
from ebbwatch.operators.labels import churn_labels
from ebbwatch.sources.event_table import read_event_table
from ebbwatch.sources.storage import is_complete
from ebbwatch.sources.tables import write_table
from ebbwatch.streaming.events import stream_json

log = logging.getLogger(__name__)


def train_from_log(
    spark: SparkSession,
    log_path: str,
    work_path: str,
    store_path: str,
    cutoff: datetime,
    recipe: Recipe = GRADIENT_BOOSTING,
    *,
    experiment: str = EXPERIMENT,
    seed: int = SEED,
    max_fit_rows: int | None = None,
    fit_tasks: int | None = None,
) -> DataFrame:
    """Clean the log, build features and labels at one cutoff, train, publish the model and score all users.

    Each stage writes its output under ``work_path`` for the next stage to read. Rerunning with the
    same ``work_path`` skips completed stages, so use a new path for a new log.
    """
    events_path = f"{work_path}/events"
    cutoff_dir = f"{work_path}/cutoff-{epoch_millis(cutoff)}"
    features_path = f"{cutoff_dir}/features"
    labels_path = f"{cutoff_dir}/labels"
    run_dir = f"{cutoff_dir}/{recipe.name}-{seed}"
    split_path = f"{run_dir}/split"
    scores_path = f"{run_dir}/scores"

    def run_stage(path: str, write: Callable[[], object]) -> None:
        if is_complete(spark, path):
            log.info("Keeping the finished stage %s", path)
        else:
            write()

    run_stage(events_path, lambda: clean_log(spark, log_path, events_path))
    run_stage(
        features_path, lambda: build_features(spark, events_path, features_path, cutoff)
    )
    run_stage(
        labels_path,
        lambda: write_table(
            churn_labels(spark.read.parquet(events_path), cutoff), labels_path
        ),
    )
    run_stage(
        split_path,
        lambda: write_table(
            stratified_split(
                read_labelled(spark, features_path, labels_path), seed=seed
            ),
            split_path,
        ),
    )

    model_store = ModelStore(spark, store_path)
    split_df = spark.read.parquet(split_path)
    if not model_store.runs_of(run_dir):
        run_trials(
            split_df,
            [recipe.sized(max_fit_rows, fit_tasks)],
            model_store,
            experiment,
            seed,
            job_id=run_dir,
        )
    run = model_store.runs_of(run_dir)[recipe.run_name]
    version = model_store.register(
        run.run_id, run.model_name, job_id=run_dir, alias=PRODUCTION_ALIAS
    )

    run_stage(
        scores_path,
        lambda: write_table(
            score_splits(model_store.load(version), split_df), scores_path
        ),
    )
    return spark.read.parquet(scores_path)


def refresh_scores(
    spark: SparkSession,
    log_path: str,
    input_path: str,
    work_path: str,
    store_path: str,
    cutoff: datetime,
    bulk_before: date | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Update the clean event table from all sources, then build features and scores for every user.

    The first run bulk loads the activity log, limited to loads before ``bulk_before`` if set. Every run then ingests
    new daily loads and new JSON files from ``input_path``. The ``events``, ``quarantine``, ``features`` and ``scores``
    tables are written under ``work_path``. ``event_count`` includes all of a user's events, regardless of timestamp.
    """
    events_path = f"{work_path}/events"
    features_path = f"{work_path}/features"
    if not is_complete(spark, events_path):
        clean_log(spark, log_path, events_path, bulk_before)
    merge_loads(spark, log_path, events_path)
    stream_json(spark, input_path, events_path, f"{work_path}/quarantine", max_files)

    events = read_event_table(spark, events_path)
    write_table(compute_feature_matrix(build_history(events, cutoff)), features_path)
    scores = score_features(spark, features_path, store_path, f"{work_path}/scores")
    return (
        events.groupBy("user_id")
        .agg(count("*").alias("event_count"))
        .join(scores, "user_id")
    )


def train_and_serve(
    spark: SparkSession,
    features_path: str,
    labels_path: str,
    requests_path: str,
    work_path: str,
    store_path: str,
    predictions_path: str,
    *,
    experiment: str = EXPERIMENT,
    seed: int = SEED,
    recipes: Sequence[Recipe] = CANDIDATE_RECIPES,
    max_fit_rows: int | None = None,
    fit_tasks: int | None = None,
) -> DataFrame:
    """Refit the most accurate candidate on all labelled users, promote it to production and score requests with it.

    Each served score is returned alongside the in-memory model's score to verify training/serving parity.
    Rerunning with the same ``work_path`` is idempotent: it registers no second version and logs no request twice.
    """
    model_store, recipes = ModelStore(spark, store_path), [
        recipe.sized(max_fit_rows, fit_tasks) for recipe in recipes
    ]
    split_df = stratified_split(
        read_labelled(spark, features_path, labels_path), seed=seed
    )
    selection = run_model_selection(
        split_df, recipes, model_store, experiment, seed, job_id=work_path
    )
    version = model_store.register(
        selection.refit_run_id,
        selection.winner.run_name,
        job_id=work_path,
        alias=PRODUCTION_ALIAS,
    )

    output_paths = f"{work_path}/scores", predictions_path, f"{work_path}/rejected"
    served = score_requests(
        spark, requests_path, store_path, *output_paths, log_version=True
    )
    responses = served.withColumn("served", struct("churn_proba", "churn_pred")).drop(
        "churn_proba", "churn_pred"
    )
    return selection.refit.score(responses).select(
        "request_id",
        "user_id",
        lit(selection.winner.name).alias("best_model"),
        lit(split_df.count()).cast("bigint").alias("refit_rows"),
        lit(version).cast("bigint").alias("version"),
        col("churn_proba").alias("proba_fitted"),
        "served.*",
    )
