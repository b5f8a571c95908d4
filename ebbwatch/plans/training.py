"""Training, comparing and registering models."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.jobs import training as jobs
from ebbwatch.jobs.backtest import backtest
from ebbwatch.jobs.end_to_end import train_from_log
from ebbwatch.ml import recipes, training
from ebbwatch.ml.splitting import filter_split, stratified_split
from ebbwatch.ml.training import Trainer
from ebbwatch.ml.validation import cross_validate
from ebbwatch.operators.runs import ranked_runs
from ebbwatch.plans.calendar import CUTOFF, MONTH_END_CUTOFFS
from ebbwatch.plans.inputs import (
    load_labelled_features,
    copy_model_store,
    get_training_paths,
)
from ebbwatch.sources.storage import new_scratch_path
from ebbwatch.sources.tables import read_table, create_small_df, table_path


def _load_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return stratified_split(load_labelled_features(spark, data_dir))


def _train_and_score(
    spark: SparkSession, data_dir: str, recipe: recipes.Recipe
) -> DataFrame:
    split_df = _load_train_test_split(spark, data_dir)
    return jobs.score_splits(
        Trainer(filter_split(split_df, "train")).fit(recipe), split_df
    )


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a class-balanced random forest of 300 full-depth trees and score all labelled users."""
    return _train_and_score(spark, data_dir, recipes.RANDOM_FOREST)


def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train 100 shallow boosted trees and score all labelled users."""
    return _train_and_score(spark, data_dir, recipes.GRADIENT_BOOSTING)


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a class-balanced, regularised logistic regression and score all labelled users."""
    return _train_and_score(spark, data_dir, recipes.LOGISTIC_REGRESSION)


def boosting_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train 400 boosted trees on native categorical and unscaled numeric features, and score all labelled users."""
    return _train_and_score(spark, data_dir, recipes.BOOSTING_CATEGORICAL)


def boosting_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train 400 class-balanced boosted trees and score all labelled users."""
    return _train_and_score(spark, data_dir, recipes.BOOSTING_WEIGHTED)


def boosting_positive_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train 400 boosted trees with the positive class weighted by the class ratio, and score all labelled users."""
    return _train_and_score(spark, data_dir, recipes.BOOSTING_POSITIVE_WEIGHT)


def forest_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the exploratory random forest, log the run and score all labelled users."""
    return jobs.run_experiment(
        spark, *get_training_paths(data_dir), new_scratch_path(spark, "models")
    )


def train_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and log five candidate models, evaluate them on the same test set and refit the most accurate."""
    work_dir = new_scratch_path(spark, "training")
    return jobs.train_best_model(
        spark,
        *get_training_paths(data_dir),
        f"{work_dir}/models",
        f"{work_dir}/baseline",
    )


def train_from_raw_log(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Run the end-to-end pipeline on the activity log and return the published model's scores."""
    work_dir = new_scratch_path(spark, "end-to-end")
    return train_from_log(
        spark,
        table_path(data_dir, "activity_log"),
        f"{work_dir}/stages",
        f"{work_dir}/models",
        cutoff,
    )


def backtest_monthly_refresh(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = MONTH_END_CUTOFFS
) -> DataFrame:
    """Train a model on point-in-time data at each month end and return its scores with the observed outcomes."""
    work_dir = new_scratch_path(spark, "backtest")
    return backtest(
        spark,
        table_path(data_dir, "activity_log"),
        f"{work_dir}/models",
        f"{work_dir}/scores",
        cutoffs,
    )


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-fold cross-validation accuracy for four classifiers on the training set, oversampling per fold."""
    return cross_validate(
        filter_split(_load_train_test_split(spark, data_dir), "train")
    )


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a model as the next version, and score with it before saving and after loading."""
    return jobs.publish_model(
        spark, *get_training_paths(data_dir), copy_model_store(spark, data_dir)
    )


def register_best_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the best run of the 'Churn' experiment as the production version and return the registry."""
    return jobs.register_best_run(spark, copy_model_store(spark, data_dir))


def register_named_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each experiment's best run as its model's production version and return the registry."""
    return jobs.register_experiments(spark, copy_model_store(spark, data_dir))


def rank_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank training runs within each experiment by ROC AUC and by accuracy."""
    return ranked_runs(read_table(spark, data_dir, "training_runs"))


def select_by_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each input's random forest feature importance and whether it meets the selection threshold."""
    inputs = Trainer(read_table(spark, data_dir, "feature_snapshot")).inputs("one_hot")
    column_types = {
        "input_no": "bigint",
        "input_name": "string",
        "importance": "double",
        "selected": "boolean",
    }
    return create_small_df(
        spark,
        training.rank_inputs(inputs, load_labelled_features(spark, data_dir)),
        column_types,
    )


def top_importances(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the top ``count`` inputs by feature importance in the exploratory random forest."""
    trainer = Trainer(filter_split(_load_train_test_split(spark, data_dir), "train"))
    recipe = recipes.EXPLORATORY_FOREST
    importances = dict(
        zip(
            trainer.inputs(recipe.inputs).names,
            training.input_importances(trainer.fit(recipe)),
        )
    )
    top_inputs = sorted(importances, key=lambda name: (-importances[name], name))[
        :count
    ]
    rows = (
        {"place": rank, "input_name": name, "importance": importances[name]}
        for rank, name in enumerate(top_inputs, 1)
    )
    return create_small_df(
        spark, rows, {"place": "bigint", "input_name": "string", "importance": "double"}
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a class-balanced logistic regression fitted on all inputs and labelled users."""
    inputs = Trainer(read_table(spark, data_dir, "feature_snapshot")).inputs("one_hot")
    return training.logistic_coefficients(
        inputs, load_labelled_features(spark, data_dir)
    )
