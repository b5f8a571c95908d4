"""Train models from classifier recipes."""

import logging
import math
import statistics
from collections.abc import Sequence
from dataclasses import replace
from fractions import Fraction
from threading import Lock
from typing import get_args

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, log1p

from ebbwatch.concurrency import run_concurrently
from ebbwatch.ml.forest import DeepForest
from ebbwatch.ml.models import FittedModel
from ebbwatch.ml.newton import WIDEST_INPUT, LogisticSolution, solve_logistic
from ebbwatch.ml.recipes import LOGISTIC_REGRESSION, SELECTOR, InputKind, Recipe
from ebbwatch.ml.splitting import (
    SEED,
    class_sizes,
    holdout_sizes,
    value_by_class,
    stratified_sample,
)
from ebbwatch.ml.vectors import Inputs, build_input_stages
from ebbwatch.operators.columns import get_id_columns
from ebbwatch.operators.preprocessing import (
    Encoding,
    Scaling,
    fit_dummy_encoding,
    fit_one_hot_encoding,
)
from ebbwatch.session import lean_driver
from ebbwatch.sources.storage import materialise
from ebbwatch.sources.tables import create_small_df

log = logging.getLogger(__name__)

MOST_ROWS_PER_TASK = 250_000
# Boosting makes thousands of short passes. With smaller partitions, task launch overhead exceeds the scan time.
BOOSTED_ROWS_PER_TASK = 40_000
# Limit concurrency: the driver holds the query plans and partial model of every running fit.
FITS_AT_ONCE = 3


def min_training_partitions(num_rows: int) -> int:
    """Return the minimum number of partitions for a training set."""
    return max(math.ceil(num_rows / MOST_ROWS_PER_TASK), 2)


def num_training_partitions(num_rows: int, boosted: bool = False) -> int:
    """Return the default number of training partitions, used unless the recipe overrides it.

    MLlib seeds its sampling per partition, so the count is based on the number of rows rather than cluster size,
    making the model reproducible on any cluster. Each partition adds a set of histograms to every pass, so the
    count grows slowly until partitions reach their row limit.
    """
    num_tasks = math.ceil(num_rows**0.25 / 3)
    return max(
        min_training_partitions(num_rows),
        (
            min(num_tasks, math.ceil(num_rows / BOOSTED_ROWS_PER_TASK))
            if boosted
            else num_tasks
        ),
    )


def _fit(estimator: Estimator, train_df: DataFrame) -> Model:
    with lean_driver(train_df.sparkSession):
        return estimator.fit(train_df)


def fit_classifier(
    df: DataFrame,
    column: str,
    recipe: Recipe,
    seed: int = SEED,
    most_categories: int = 2,
) -> Model:
    """Fit the recipe's classifier on the feature vector ``column`` and the ``churn`` label, without preprocessing."""
    sizes = class_sizes(df)
    id_cols = get_id_columns(df)
    if not sum(sizes):
        raise ValueError("There are no labelled rows to train on")
    df = df.select(*id_cols, column, "churn")
    if recipe.max_fit_rows and recipe.max_fit_rows < sum(sizes):
        sample_sizes = holdout_sizes(sizes, Fraction(recipe.max_fit_rows, sum(sizes)))
        df = stratified_sample(df, sizes, sample_sizes, seed)
        sizes = sample_sizes
    weights = recipe.weights(sizes) if all(sizes) else (1.0, 1.0)
    partitioned_df = df.repartition(
        recipe.fit_tasks or num_training_partitions(sum(sizes), recipe.is_boosted),
        *id_cols,
    )
    label = col("churn").cast("double").alias("_label")
    weight = value_by_class(*weights).alias("_weight")
    train_df = materialise(
        partitioned_df.sortWithinPartitions(*id_cols).select(column, label, weight)
    )

    estimator = recipe.estimator(
        featuresCol=column, labelCol="_label", weightCol="_weight", **recipe.settings
    )
    if isinstance(estimator, DeepForest):
        return _fit(
            estimator.copy(
                {estimator.seed: seed, estimator.probabilityCol: "_probability"}
            ),
            train_df,
        )
    estimator.setProbabilityCol("_probability").setRawPredictionCol(
        "_margin"
    ).setPredictionCol("_prediction")
    if isinstance(estimator, LogisticRegression):
        # MLlib averages the loss, so scale regParam to match an objective of summed loss + 0.5 * ||w||^2.
        return _fit(estimator.setRegParam(1 / math.sumprod(sizes, weights)), train_df)
    estimator.setSeed(seed).setMaxBins(max(estimator.getMaxBins(), most_categories))
    # Declare both classes in the label metadata so trees output two probabilities even if trained on one class.
    return _fit(
        estimator,
        train_df.withMetadata(
            "_label", {"ml_attr": {"type": "nominal", "num_vals": 2}}
        ),
    )


class Trainer:
    """Fits recipes on one training set. Preprocessing and feature selection are fitted once and shared."""

    def __init__(self, train_df: DataFrame, seed: int = SEED):
        self.training = train_df
        self.seed = seed
        self._inputs: dict[InputKind, Inputs] = {}
        self._one_hot: Encoding | None = None
        self._locks = {step: Lock() for step in ("encoding", *get_args(InputKind))}

    @property
    def _encoding(self) -> Encoding:
        with self._locks["encoding"]:
            if self._one_hot is None:
                self._one_hot = fit_one_hot_encoding(self.training)
        return self._one_hot

    def _learn_inputs(self, kind: InputKind) -> Inputs:
        if kind == "one_hot":
            return build_input_stages(self._encoding, self.training)
        if kind == "dummies":
            return build_input_stages(
                fit_dummy_encoding(self.training, standardise=True), self.training
            )
        if kind == "categories":
            unscaled = {
                name: Scaling(scaling.fill)
                for name, scaling in self._encoding.scalings.items()
            }
            return build_input_stages(
                replace(self._encoding, scalings=unscaled),
                self.training,
                indicators=False,
            )
        importances = input_importances(
            fit_model(self.inputs("one_hot"), self.training, SELECTOR, self.seed)
        )
        selected_indices = [
            i
            for i, selected in enumerate(_select_by_median_importance(importances))
            if selected
        ]
        log.info("Selected %d of %d inputs", len(selected_indices), len(importances))
        return self.inputs("one_hot").only(selected_indices)

    def inputs(self, kind: InputKind) -> Inputs:
        """Return the fitted preprocessing stages for ``kind``.

        'one_hot' imputes, encodes and standardises; 'selected' keeps the top half of those features by importance.
        'categories' only imputes. 'dummies' imputes with 0, standardises and drops each feature's first category.
        """
        with self._locks[kind]:
            if kind not in self._inputs:
                self._inputs[kind] = self._learn_inputs(kind)
        return self._inputs[kind]

    def fit(self, recipe: Recipe) -> FittedModel:
        """Fit the recipe and return its preprocessing and classifier as one model."""
        return fit_model(self.inputs(recipe.inputs), self.training, recipe, self.seed)

    def fit_all(self, recipes: Sequence[Recipe]) -> list[FittedModel]:
        """Fit recipes with bounded concurrency. Each waits only for its own preprocessing to be fitted.

        The longest fits start first, and shorter ones share the remaining slots. Models are returned in recipe order.
        """
        order = sorted(range(len(recipes)), key=lambda i: -recipes[i].passes)
        models = run_concurrently(
            self.training.sparkSession,
            self.fit,
            [recipes[i] for i in order],
            FITS_AT_ONCE,
        )
        return [models[order.index(i)] for i in range(len(recipes))]


def fit_model(
    inputs: Inputs, train_df: DataFrame, recipe: Recipe, seed: int = SEED
) -> FittedModel:
    """Fit the recipe's classifier and combine it with the given preprocessing stages into a pipeline."""
    classifier = fit_classifier(
        inputs.transform(train_df), inputs.column, recipe, seed, inputs.most_categories
    )
    return FittedModel(PipelineModel([*inputs.stages, classifier]))


def input_importances(model: FittedModel) -> list[float]:
    """Return a tree model's normalised impurity-based feature importances."""
    return model.classifier.featureImportances.toArray().tolist()


def _select_by_median_importance(importances: Sequence[float]) -> list[bool]:
    median = statistics.median(importances)
    return [importance >= median for importance in importances]


def rank_inputs(inputs: Inputs, train_df: DataFrame, seed: int = SEED) -> list[dict]:
    """Return feature importances from a standard random forest; those at or above the median are ``selected``."""
    importances = input_importances(fit_model(inputs, train_df, SELECTOR, seed))
    return [
        {
            "input_no": i,
            "input_name": inputs.names[i],
            "importance": importance,
            "selected": selected,
        }
        for i, (importance, selected) in enumerate(
            zip(importances, _select_by_median_importance(importances))
        )
    ]


def _solve_wide_logistic(
    inputs: Inputs, train_df: DataFrame, weight: Column
) -> LogisticSolution:
    model = fit_model(inputs, train_df, LOGISTIC_REGRESSION)
    coefficients = model.classifier.coefficients.toArray().tolist()
    negative_margin = (
        value_by_class(1, -1)
        * vector_to_array(model.classifier.getRawPredictionCol())[1]
    )
    log_loss = greatest(negative_margin, lit(0.0)) + log1p(exp(-F.abs(negative_margin)))
    objective = (
        model.stages.transform(train_df).agg(F.sum(weight * log_loss)).first()[0]
        + math.hypot(*coefficients) ** 2 / 2
    )
    return LogisticSolution([*coefficients, model.classifier.intercept], objective)


def logistic_coefficients(
    inputs: Inputs, train_df: DataFrame, max_newton_features: int = WIDEST_INPUT
) -> DataFrame:
    """Fit a class-balanced logistic regression on all rows and return its coefficients and final ``objective``.

    Uses Newton's method for up to ``max_newton_features`` features and L-BFGS otherwise. The result is empty if
    either class is missing.
    """
    spark = train_df.sparkSession
    schema = {"input_name": "string", "coefficient": "double", "objective": "double"}
    train_df = materialise(train_df)
    sizes = class_sizes(train_df)
    if not all(sizes):
        return create_small_df(spark, [], schema)
    weight = value_by_class(*LOGISTIC_REGRESSION.weights(sizes))
    if len(inputs.names) <= max_newton_features:
        vectors_df = materialise(
            inputs.transform(train_df).select(inputs.column, "churn")
        )
        examples_df = vectors_df.select(
            vector_to_array(inputs.column), col("churn").cast("double"), weight
        )
        max_iter = LOGISTIC_REGRESSION.settings["maxIter"]
        coefficients, objective = solve_logistic(
            examples_df.toDF("point", "label", "weight"), len(inputs.names), max_iter
        )
    else:
        coefficients, objective = _solve_wide_logistic(inputs, train_df, weight)
    terms = zip([*inputs.names, "intercept"], coefficients)
    return create_small_df(
        spark,
        ({"input_name": n, "coefficient": c, "objective": objective} for n, c in terms),
        schema,
    )
