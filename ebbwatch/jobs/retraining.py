"""Jobs that retrain on the prediction log when served features drift or ground-truth labels become available."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_micros

from ebbwatch.jobs.ingest import read_events
from ebbwatch.jobs.training import (
    RETRAIN_EXPERIMENT,
    select_best_recipe,
    get_or_run_trials,
)
from ebbwatch.ml.recipes import CANDIDATE_RECIPES, Recipe
from ebbwatch.ml.splitting import SEED, class_sizes, filter_split, stratified_split
from ebbwatch.ml.store import PRODUCTION_ALIAS, ModelStore
from ebbwatch.operators.drift import MIN_DRIFTED_FEATURES, evaluate_retrain_trigger
from ebbwatch.operators.labels import TARGET_DAYS, get_last_event_times
from ebbwatch.operators.metrics import MIN_AUC_GAIN, compare_scores
from ebbwatch.operators.ordering import count_duplicates, expand_duplicates
from ebbwatch.operators.predictions import (
    STANDARD_ROLES,
    infer_logged_roles,
    parse_logged_features,
    join_predictions_to_outcomes,
    require_features,
    build_training_rows_from_log,
)
from ebbwatch.sources.drift_reports import read_latest_report
from ebbwatch.sources.prediction_log import read_predictions
from ebbwatch.sources.storage import is_complete, materialise
from ebbwatch.sources.tables import create_small_df, spread, write_table

log = logging.getLogger(__name__)

_USER_SCORE_TYPES = {
    "user_id": "string",
    "request_id": "string",
    "churn": "bigint",
    "split": "string",
    "feature_count": "bigint",
    "old_proba": "double",
    "new_proba": "double",
    "best_model": "string",
    "promoted": "boolean",
}
_OUTCOME_TYPES = {
    "triggered": "boolean",
    "train_rows": "bigint",
    "test_rows": "bigint",
    "best_model": "string",
    "old_version": "bigint",
    "new_version": "bigint",
    "old_auc": "double",
    "new_auc": "double",
    "old_f1": "double",
    "new_f1": "double",
    "promoted": "boolean",
}


def check_retraining(
    spark: SparkSession, reports_path: str, min_drifted: int = MIN_DRIFTED_FEATURES
) -> DataFrame:
    """Check whether the latest drift report triggers retraining."""
    return evaluate_retrain_trigger(
        read_latest_report(spark, reports_path), min_drifted
    )


def _read_nonempty_prediction_log(
    spark: SparkSession, predictions_path: str
) -> DataFrame:
    predictions = read_predictions(spark, predictions_path)
    if predictions.isEmpty():
        raise ValueError(f"The prediction log at {predictions_path} is empty")
    return predictions


def _train_and_evaluate_challenger(
    split_df: DataFrame,
    champion_inputs: DataFrame,
    model_store: ModelStore,
    recipes: Sequence[Recipe],
    job_id: str,
    min_gain: float,
    seed: int,
) -> dict:
    """Train the recipes, register the best by ROC AUC and compare it with the production model on the test set.

    ``champion_inputs`` holds the same rows as ``split_df``, with the features the production model expects.
    """
    runs = get_or_run_trials(
        split_df, recipes, model_store, RETRAIN_EXPERIMENT, seed, job_id
    )
    best_name = select_best_recipe(runs, "test_auc")
    production = model_store.find_version(PRODUCTION_ALIAS)
    version = model_store.register(
        runs[best_name].run_id, runs[best_name].model_name, job_id
    )
    champion_scores = (
        model_store.load(production.version).score(
            filter_split(champion_inputs, "test")
        )
        if production
        else None
    )
    comparison = compare_scores(
        champion_scores,
        model_store.load(version).score(filter_split(split_df, "test")),
        min_gain,
    ).first()
    return {
        **comparison.asDict(),
        "triggered": True,
        "train_rows": filter_split(split_df, "train").count(),
        "test_rows": comparison.users,
        "best_model": best_name,
        "old_version": production and production.version,
        "new_version": version,
        "promoted": comparison.accepted,
    }


def _resolve_promotion(
    model_store: ModelStore, job_id: str, decide_promotion: Callable[[], dict]
) -> DataFrame:
    """Decide whether to promote the new version and update the alias if so. Idempotent across job restarts."""
    spark = model_store.spark
    decision_path = f"{model_store.root}/{job_id}/decided"
    applied_path = f"{model_store.root}/{job_id}/applied"
    if not is_complete(spark, decision_path):
        write_table(
            create_small_df(spark, [decide_promotion()], _OUTCOME_TYPES), decision_path
        )
    # Record that the decision was applied so that a rerun cannot undo a rollback.
    if not is_complete(spark, applied_path):
        outcome = spark.read.parquet(decision_path).first()
        if outcome.promoted:
            model_store.promote(outcome.new_version)
        log.info(
            "Version %d %s production",
            outcome.new_version,
            "takes over" if outcome.promoted else "does not beat",
        )
        write_table(spark.read.parquet(decision_path), applied_path)
    return spark.read.parquet(applied_path)


def retrain_on_drift(
    spark: SparkSession,
    predictions_path: str,
    reports_path: str,
    store_path: str,
    labels_path: str | None = None,
    *,
    min_drifted: int = MIN_DRIFTED_FEATURES,
    min_gain: float = MIN_AUC_GAIN,
    seed: int = SEED,
    recipes: Sequence[Recipe] = CANDIDATE_RECIPES,
    max_fit_rows: int | None = None,
    fit_tasks: int | None = None,
    standard_features_only: bool = False,
) -> DataFrame:
    """Retrain on the prediction log if the latest drift report triggers it; promote the model if it beats production.

    Non-standard features are inferred from the log. The target is the logged prediction, unless ``labels_path``
    provides ground-truth labels. Each report produces at most one new version: a rerun resumes from the
    recorded state and returns the same outcome.
    """
    predictions = _read_nonempty_prediction_log(spark, predictions_path)
    decision = check_retraining(spark, reports_path, min_drifted)
    should_retrain, report_micros = decision.select(
        "should_retrain", unix_micros("report_ts")
    ).first()
    if not should_retrain:
        return create_small_df(
            spark, [{"triggered": False, "promoted": False}], _OUTCOME_TYPES
        )
    model_store = ModelStore(spark, store_path)
    job_id = f"retraining/{report_micros}"

    def train_and_evaluate() -> dict:
        labels = (
            spark.read.parquet(labels_path).select("user_id", "churn")
            if labels_path
            else None
        )
        roles = (
            STANDARD_ROLES
            if standard_features_only
            else STANDARD_ROLES.extended(infer_logged_roles(predictions))
        )
        labelled = build_training_rows_from_log(predictions, labels, roles)
        split_df = stratified_split(
            expand_duplicates(count_duplicates(labelled)), seed=seed
        )
        sized_recipes = [recipe.sized(max_fit_rows, fit_tasks) for recipe in recipes]
        return _train_and_evaluate_challenger(
            split_df, split_df, model_store, sized_recipes, job_id, min_gain, seed
        )

    return _resolve_promotion(model_store, job_id, train_and_evaluate)


def retrain_on_outcomes(
    spark: SparkSession,
    predictions_path: str,
    log_path: str,
    store_path: str,
    *,
    wait_days: int = TARGET_DAYS,
    min_gain: float = MIN_AUC_GAIN,
    seed: int = SEED,
    recipes: Sequence[Recipe] = CANDIDATE_RECIPES,
    max_fit_rows: int | None = None,
    fit_tasks: int | None = None,
) -> DataFrame:
    """Retrain on all logged features with churn labels from the activity log; promote the model if it beats production.

    Uses each user's latest prediction that is at least ``wait_days`` old, and returns the old and new model
    scores per user. Skips training and returns an empty DataFrame unless the training set has both classes.
    Rerunning on the same predictions does not register another version.
    """
    predictions = _read_nonempty_prediction_log(spark, predictions_path)
    model_store = ModelStore(spark, store_path)
    roles = infer_logged_roles(spread(predictions))
    require_features(predictions, [*roles.text, *roles.numeric], min_rows=1)
    labelled = join_predictions_to_outcomes(
        predictions, get_last_event_times(read_events(spark, log_path)), wait_days
    )
    labelled = stratified_split(labelled, seed=seed)
    keep_columns = ["user_id", "request_id", "churn", "split"]
    if not all(class_sizes(filter_split(labelled, "train"))):
        return create_small_df(spark, [], _USER_SCORE_TYPES)

    split_df = materialise(parse_logged_features(labelled, roles, keep_columns))
    champion_inputs = parse_logged_features(
        labelled, STANDARD_ROLES.extended(roles), keep_columns
    )
    job_id = "outcomes/{}-{}".format(
        *labelled.agg(unix_micros(F.max("timestamp_utc")), count("*")).first()
    )
    sized_recipes = [recipe.sized(max_fit_rows, fit_tasks) for recipe in recipes]
    outcome = _resolve_promotion(
        model_store,
        job_id,
        lambda: _train_and_evaluate_challenger(
            split_df,
            champion_inputs,
            model_store,
            sized_recipes,
            job_id,
            min_gain,
            seed,
        ),
    ).first()

    scores = (
        model_store.load(outcome.new_version)
        .score(split_df)
        .select(*keep_columns, col("churn_proba").alias("new_proba"))
    )
    if outcome.old_version is None:
        scores = scores.withColumn("old_proba", lit(None))
    else:
        champion_scores = model_store.load(outcome.old_version).score(champion_inputs)
        scores = scores.join(
            champion_scores.select("user_id", col("churn_proba").alias("old_proba")),
            "user_id",
        )
    metadata = {
        "feature_count": sum(map(len, roles)),
        "best_model": outcome.best_model,
        "promoted": outcome.promoted,
    }
    scores = scores.withColumns({name: lit(value) for name, value in metadata.items()})
    return scores.select(
        *(col(name).cast(dtype) for name, dtype in _USER_SCORE_TYPES.items())
    )
