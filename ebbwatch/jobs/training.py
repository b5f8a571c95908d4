"""Jobs that train, record and publish models.

A job's ``max_fit_rows`` and ``fit_tasks`` arguments override the settings of its recipes; see ``Recipe``.
"""

import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc, lit

from ebbwatch.ml.models import FittedModel
from ebbwatch.ml.oversampling import oversample_minority
from ebbwatch.ml.recipes import (
    CANDIDATE_RECIPES,
    EXPLORATORY_FOREST,
    LOGISTIC_REGRESSION,
    Recipe,
)
from ebbwatch.ml.splitting import SEED, TEST_FRACTION, filter_split, stratified_split
from ebbwatch.ml.store import PRODUCTION_ALIAS, ModelStore, Registration, model_uri
from ebbwatch.ml.training import Trainer
from ebbwatch.operators.metrics import (
    class_report,
    confusion_counts,
    quality_metrics,
    roc_points,
)
from ebbwatch.operators.predictions import ServedModel
from ebbwatch.operators.runs import get_best_run, ranked_runs
from ebbwatch.session import lean_driver
from ebbwatch.sources.feature_table import read_features
from ebbwatch.sources.storage import materialise
from ebbwatch.sources.tables import append_rows, create_small_df, store, table_path

log = logging.getLogger(__name__)

EXPERIMENT = "Churn"
RETRAIN_EXPERIMENT = "churn-retrain"
_COMPARISON_TYPES = {
    "model_name": "string",
    "train_rows": "bigint",
    "test_rows": "bigint",
    "test_auc": "double",
    "test_f1": "double",
    "test_accuracy": "double",
    "is_best": "boolean",
}


class Trial(NamedTuple):
    """A recipe fitted on the training set, evaluated on the test set and recorded as a run."""

    recipe: Recipe
    run_id: str
    model: FittedModel
    quality: Row


def read_labelled(
    spark: SparkSession, features_path: str, labels_path: str
) -> DataFrame:
    """Read the features and labels and inner join them on ``user_id``."""
    labels = spark.read.parquet(labels_path).select("user_id", "churn")
    return read_features(spark, features_path).join(labels, "user_id")


def _save_model(
    model_store: ModelStore,
    model: FittedModel,
    recipe: Recipe,
    run_id: str,
    metadata: Mapping,
) -> dict:
    """Save a run's model and return the run record."""
    model.save(model_store.model_path(model_uri(run_id, recipe.run_name)))
    return {
        "run_id": run_id,
        "model_name": recipe.run_name,
        "artifact_uri": model_store.artifact_folder(run_id),
        **metadata,
    }


def record_trials(
    test_rows: DataFrame,
    recipes: Sequence[Recipe],
    fitted_models: Sequence[FittedModel],
    model_store: ModelStore,
    experiment: str,
    seed: int,
    job_id: str | None,
    started_at: datetime | None = None,
) -> list[Trial]:
    """Evaluate ``fitted_models`` on ``test_rows`` and record one run per recipe.

    Each model is saved to the store with its ``roc_points`` and ``confusion_counts``. Run records are written
    last, so a recorded run is always complete; a restarted job looks up its runs by ``job_id``.
    """
    spark = test_rows.sparkSession
    run_ids = [uuid.uuid4().hex for _ in recipes]
    scores = (
        model.score(test_rows).select(
            lit(run_id).alias("run_id"), "churn", "churn_proba"
        )
        for run_id, model in zip(run_ids, fitted_models)
    )
    # Materialise separately: in one job, the driver would serialise all models at once and every task deserialise them.
    scored = reduce(DataFrame.unionByName, map(materialise, scores))
    for name, build_report in (
        ("roc_points", roc_points),
        ("confusion_counts", confusion_counts),
    ):
        append_rows(
            build_report(scored, ["run_id"]),
            table_path(model_store.root, name),
            ["run_id"],
        )
    run_metrics = {
        row.run_id: row for row in quality_metrics(scored, ["run_id"]).collect()
    }
    class_metrics = {
        (row.run_id, row.report_row): row
        for row in class_report(scored, ["run_id"]).collect()
    }

    def save_trial(trial: Trial) -> dict:
        other_metrics = {
            "recall_class_0": class_metrics[trial.run_id, "0"].recall_score,
            "recall_class_1": class_metrics[trial.run_id, "1"].recall_score,
            "macro_f1": class_metrics[trial.run_id, "macro avg"].f1_score,
        }
        metadata = {
            "experiment": experiment,
            "started_at": started_at or datetime.now(UTC),
            "params_json": json.dumps({**trial.recipe.describe(), "seed": seed}),
            **{
                f"test_{metric}": trial.quality[metric]
                for metric in ("auc", "f1", "accuracy")
            },
            "other_metrics_json": json.dumps(other_metrics),
            "job_id": job_id,
        }
        return _save_model(
            model_store, trial.model, trial.recipe, trial.run_id, metadata
        )

    trials = [
        Trial(recipe, run_id, model, run_metrics[run_id])
        for recipe, run_id, model in zip(recipes, run_ids, fitted_models)
    ]
    # Saving also serialises each model on the driver, so save them sequentially.
    model_store.record_runs([save_trial(trial) for trial in trials])
    return trials


def run_trials(
    split_df: DataFrame,
    recipes: Sequence[Recipe],
    model_store: ModelStore,
    experiment: str,
    seed: int = SEED,
    job_id: str | None = None,
) -> list[Trial]:
    """Fit the recipes on the 'train' split, then call ``record_trials`` on the 'test' split."""
    started_at = datetime.now(UTC)
    with lean_driver(split_df.sparkSession):
        fitted_models = Trainer(filter_split(split_df, "train"), seed).fit_all(recipes)
        return record_trials(
            filter_split(split_df, "test"),
            recipes,
            fitted_models,
            model_store,
            experiment,
            seed,
            job_id,
            started_at,
        )


def get_or_run_trials(
    split_df: DataFrame,
    recipes: Sequence[Recipe],
    model_store: ModelStore,
    experiment: str,
    seed: int,
    job_id: str,
) -> dict[str, Row]:
    """Return run records keyed by recipe name, calling ``run_trials`` only if ``job_id`` has no recorded runs."""
    if not model_store.runs_of(job_id):
        run_trials(split_df, recipes, model_store, experiment, seed, job_id)
    return {
        json.loads(run.params_json)["recipe"]: run
        for run in model_store.runs_of(job_id).values()
    }


def select_best_recipe(runs: Mapping[str, Row], metric: str) -> str:
    """Return the name of the recipe with the highest ``metric``, breaking ties by ascending name."""
    return min(runs, key=lambda name: (-(runs[name][metric] or 0.0), name))


def fit_on_all_rows(
    labelled: DataFrame,
    recipe: Recipe,
    model_store: ModelStore,
    experiment: str,
    seed: int,
    job_id: str | None = None,
) -> tuple[str, FittedModel]:
    """Fit a recipe with no holdout set, record a run without test metrics, and return the run ID and model.

    If the run is already recorded for ``job_id``, its model is loaded instead.
    """
    if job_id and (run := model_store.runs_of(job_id).get(recipe.run_name)):
        return run.run_id, FittedModel.load(
            model_store.model_path(model_uri(run.run_id, recipe.run_name))
        )
    run_id = uuid.uuid4().hex
    started_at = datetime.now(UTC)
    model = Trainer(labelled, seed).fit(recipe)
    params_json = json.dumps(
        {**recipe.describe(), "seed": seed, "fitted_on": "all rows"}
    )
    metadata = {
        "experiment": experiment,
        "started_at": started_at,
        "params_json": params_json,
        "job_id": job_id,
    }
    model_store.record_runs([_save_model(model_store, model, recipe, run_id, metadata)])
    return run_id, model


def refit_experiment_name(experiment: str) -> str:
    """Return the experiment name for refit runs, which are kept separate as they have no test metrics to rank by."""
    return f"{experiment}-refit"


class ModelSelectionResult(NamedTuple):
    """Candidate runs keyed by recipe name, the best recipe, and the run ID and model of its refit on all rows."""

    runs: dict[str, Row]
    winner: Recipe
    refit_run_id: str
    refit: FittedModel


def run_model_selection(
    split_df: DataFrame,
    recipes: Sequence[Recipe],
    model_store: ModelStore,
    experiment: str,
    seed: int,
    job_id: str,
) -> ModelSelectionResult:
    """Record a run per candidate, then refit and record the most accurate one. A restart reuses recorded runs."""
    runs = get_or_run_trials(split_df, recipes, model_store, experiment, seed, job_id)
    [best_recipe] = (
        recipe
        for recipe in recipes
        if recipe.name == select_best_recipe(runs, "test_accuracy")
    )
    run_id, refit_model = fit_on_all_rows(
        split_df,
        best_recipe,
        model_store,
        refit_experiment_name(experiment),
        seed,
        f"{job_id}/refit",
    )
    log.info(
        "Refitted %s, the most accurate candidate, on all rows as run %s",
        best_recipe.name,
        run_id,
    )
    return ModelSelectionResult(runs, best_recipe, run_id, refit_model)


def train_best_model(
    spark: SparkSession,
    features_path: str,
    labels_path: str,
    store_path: str,
    baseline_path: str,
    *,
    experiment: str = EXPERIMENT,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
    recipes: Sequence[Recipe] = CANDIDATE_RECIPES,
    max_fit_rows: int | None = None,
    fit_tasks: int | None = None,
) -> DataFrame:
    """Train and record the candidates, then refit the most accurate on all rows.

    The refit is recorded as a separate run, which ``register_refit`` promotes to production. The training rows
    are written to ``baseline_path`` as the baseline for drift monitoring.
    """
    split_df = stratified_split(
        read_labelled(spark, features_path, labels_path), test_share, seed
    )
    recipes = [recipe.sized(max_fit_rows, fit_tasks) for recipe in recipes]
    selection = run_model_selection(
        split_df,
        recipes,
        ModelStore(spark, store_path),
        experiment,
        seed,
        uuid.uuid4().hex,
    )
    row_counts = {
        "train_rows": store(
            filter_split(split_df, "train").drop("split", "churn"), baseline_path
        ).count(),
        "test_rows": filter_split(split_df, "test").count(),
    }
    comparison = (
        {
            **run.asDict(),
            **row_counts,
            "model_name": name,
            "is_best": name == selection.winner.name,
        }
        for name, run in selection.runs.items()
    )
    return create_small_df(spark, comparison, _COMPARISON_TYPES)


def run_experiment(
    spark: SparkSession,
    features_path: str,
    labels_path: str,
    store_path: str,
    recipe: Recipe = EXPLORATORY_FOREST,
    *,
    experiment: str = "exploration",
    seed: int = SEED,
    max_fit_rows: int | None = None,
    fit_tasks: int | None = None,
) -> DataFrame:
    """Train, save and record one recipe, and return its scores for the training and test sets."""
    split_df = stratified_split(
        read_labelled(spark, features_path, labels_path), seed=seed
    )
    recipe = recipe.sized(max_fit_rows, fit_tasks)
    [trial] = run_trials(
        split_df, [recipe], ModelStore(spark, store_path), experiment, seed
    )
    return score_splits(trial.model, split_df)


def score_splits(model: FittedModel, split_df: DataFrame) -> DataFrame:
    """Return each user's label, train/test assignment, churn probability and prediction."""
    return model.score(split_df).select(
        "user_id", "churn", "split", "churn_proba", "churn_pred"
    )


def publish_model(
    spark: SparkSession,
    features_path: str,
    labels_path: str,
    store_path: str,
    recipe: Recipe = LOGISTIC_REGRESSION,
    *,
    experiment: str = EXPERIMENT,
    seed: int = SEED,
    max_fit_rows: int | None = None,
    fit_tasks: int | None = None,
    model_name: str = ServedModel.name,
) -> DataFrame:
    """Fit a recipe on all labelled users and register the model as the new production version.

    Returns each user's probability from the in-memory model and from the stored model, loaded both by version
    and by alias, so callers can verify that the served model matches the trained one.
    """
    model_store = ModelStore(spark, store_path, model_name)
    recipe = recipe.sized(max_fit_rows, fit_tasks)
    labelled = materialise(read_labelled(spark, features_path, labels_path))
    run_id, fitted_model = fit_on_all_rows(
        labelled, recipe, model_store, experiment, seed
    )
    version = model_store.register(
        run_id, recipe.run_name, job_id=f"publish/{run_id}", alias=PRODUCTION_ALIAS
    )
    models_by_column = {
        "proba_fitted": fitted_model,
        "proba_by_version": model_store.load(version),
        "proba_by_alias": model_store.load(PRODUCTION_ALIAS),
    }
    users = read_features(spark, features_path)
    for name, model in models_by_column.items():
        users = (
            model.score(users).withColumnRenamed("churn_proba", name).drop("churn_pred")
        )
    return users.select(
        "user_id", lit(version).cast("bigint").alias("version"), *models_by_column
    )


def register_best_run(
    spark: SparkSession,
    store_path: str,
    experiment: str = EXPERIMENT,
    job_id: str | None = None,
    model_name: str = ServedModel.name,
) -> DataFrame:
    """Register the experiment's best run by ROC AUC as the new production version and return the registry.

    Reruns are idempotent. To deliberately register the same run again, pass a new ``job_id``.
    """
    model_store = ModelStore(spark, store_path, model_name)
    run = get_best_run(model_store.runs(), experiment)
    version = model_store.register(
        run.run_id,
        run.model_name,
        job_id or f"best-run/{run.run_id}",
        alias=PRODUCTION_ALIAS,
    )
    log.info("Run %s is version %d", run.run_id, version)
    return model_store.overview()


def register_refit(
    spark: SparkSession,
    store_path: str,
    experiment: str = EXPERIMENT,
    model_name: str = ServedModel.name,
) -> DataFrame:
    """Register the experiment's latest refit run as the new production version and return the registry."""
    model_store = ModelStore(spark, store_path, model_name)
    refit_runs = model_store.runs().filter(
        col("experiment") == refit_experiment_name(experiment)
    )
    if (run := refit_runs.orderBy(desc("started_at")).first()) is None:
        raise LookupError(
            f"No winner of the experiment {experiment!r} has been refitted"
        )
    model_store.register(run.run_id, run.model_name, run.job_id, alias=PRODUCTION_ALIAS)
    return model_store.overview()


def register_experiments(
    spark: SparkSession,
    store_path: str,
    default_experiments: Sequence[str] = (EXPERIMENT, RETRAIN_EXPERIMENT),
) -> DataFrame:
    """Promote each experiment's best run by ROC AUC to production and return the registry for all model names.

    Runs from ``default_experiments`` are registered under the default model name, others under their experiment name.
    Experiments are processed in sorted order, skipping those without a ROC AUC. Reruns are idempotent.
    """
    model_store = ModelStore(spark, store_path)
    best_runs = (
        ranked_runs(model_store.runs())
        .filter("auc_place = 1 and test_auc is not null")
        .orderBy("experiment")
    )

    def build_registration(run: Row) -> Registration:
        name = (
            ServedModel.name
            if run.experiment in default_experiments
            else run.experiment
        )
        return Registration(
            name, run.run_id, run.model_name, f"best-of-experiment/{run.run_id}"
        )

    model_store.register_all(
        [build_registration(run) for run in best_runs.collect()], PRODUCTION_ALIAS
    )
    return model_store.all_versions().select(
        "registered_name", "version", "run_id", "model_uri", "model_alias"
    )


def promote_version(
    spark: SparkSession,
    store_path: str,
    version: int,
    alias: str = PRODUCTION_ALIAS,
    model_name: str = ServedModel.name,
) -> DataFrame:
    """Point an alias at a registered version, for example to roll back, and return the registry."""
    model_store = ModelStore(spark, store_path, model_name)
    model_store.promote(version, alias)
    return model_store.overview()


def oversample(
    spark: SparkSession,
    features_path: str,
    labels_path: str,
    output_path: str,
    seed: int = SEED,
) -> DataFrame:
    """Write the labelled users' encoded features, adding synthetic minority rows to balance the classes."""
    labelled = materialise(read_labelled(spark, features_path, labels_path))
    encoded = materialise(
        Trainer(labelled).inputs("dummies").points(labelled, ["user_id", "churn"])
    )
    return store(
        oversample_minority(encoded, seed).withColumnRenamed("point", "inputs"),
        output_path,
    )
