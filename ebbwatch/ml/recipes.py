"""Classifier recipes: the estimator, hyperparameters, input kind and class weighting of each model."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)

from ebbwatch.ml.forest import DeepForest
from ebbwatch.ml.splitting import (
    ClassSizes,
    balanced_weights,
    equal_weights,
    positive_weights,
)

InputKind = Literal["one_hot", "selected", "categories", "dummies"]
# Cap the training rows: a deep forest shuffles them once per tree, and boosting scans them thousands of times.
MAX_TREE_ROWS = 100_000


@dataclass(frozen=True)
class Recipe:
    """Training configuration for one classifier. See ``Trainer.inputs`` for the input kinds.

    If there are more than ``max_fit_rows`` rows, the classifier is fitted on a seeded stratified sample of that
    size. Preprocessing, feature selection, metrics and scoring always use all rows. ``fit_tasks`` sets the number
    of training partitions, which by default is derived from the row count.
    """

    name: str
    estimator: type[Estimator]
    settings: Mapping[str, object]
    inputs: InputKind = "selected"
    weights: Callable[[ClassSizes], tuple[float, float]] = equal_weights
    max_fit_rows: int | None = MAX_TREE_ROWS
    fit_tasks: int | None = None

    def sized(
        self, max_fit_rows: int | None = None, fit_tasks: int | None = None
    ) -> "Recipe":
        """Return a copy with the row limit or task count overridden; None keeps the current value."""
        return replace(
            self,
            max_fit_rows=max_fit_rows or self.max_fit_rows,
            fit_tasks=fit_tasks or self.fit_tasks,
        )

    @property
    def is_boosted(self) -> bool:
        """Whether this is gradient boosting, which builds trees sequentially with one data pass per level."""
        return issubclass(self.estimator, GBTClassifier)

    @property
    def passes(self) -> int:
        """Approximate number of passes over the data during training."""
        return self.settings.get("maxIter", 1) * self.settings.get("maxDepth", 0)

    @property
    def run_name(self) -> str:
        """The name under which training runs are recorded, e.g. 'RandomForest_training_run'."""
        return f"{self.name.title().replace('_', '')}_training_run"

    def describe(self) -> dict[str, object]:
        """Return the parameters to log with a training run."""
        components = {
            "estimator": self.estimator.__name__,
            "inputs": self.inputs,
            "weights": self.weights.__name__,
        }
        sizing = {"max_fit_rows": self.max_fit_rows, "fit_tasks": self.fit_tasks}
        return {"recipe": self.name, **components, **sizing, **self.settings}


# Cache node IDs to avoid sending the partially built trees to the executors on every pass.
_FOREST_PARAMS = {"featureSubsetStrategy": "sqrt", "cacheNodeIds": True}
_SAMPLED_BOOSTING_PARAMS = {
    "maxIter": 400,
    "stepSize": 0.05,
    "subsamplingRate": 0.8,
    "featureSubsetStrategy": "0.8",
}

SELECTOR = Recipe(
    "selector",
    RandomForestClassifier,
    {**_FOREST_PARAMS, "numTrees": 200, "maxDepth": 8},
    "one_hot",
    max_fit_rows=None,
)

# 30 is the maximum supported tree depth.
RANDOM_FOREST = Recipe(
    "random_forest",
    DeepForest,
    {"featureSubsetStrategy": "sqrt", "numTrees": 300, "maxDepth": 30},
    weights=balanced_weights,
)
GRADIENT_BOOSTING = Recipe(
    "gradient_boosting", GBTClassifier, {"maxIter": 100, "maxDepth": 3, "stepSize": 0.1}
)
LOGISTIC_REGRESSION = Recipe(
    "logistic_regression",
    LogisticRegression,
    {"maxIter": 500, "standardization": False},
    weights=balanced_weights,
    max_fit_rows=None,
)
BOOSTING_CATEGORICAL = Recipe(
    "boosting_categorical",
    GBTClassifier,
    {**_SAMPLED_BOOSTING_PARAMS, "maxDepth": 6, "minInstancesPerNode": 4},
    "categories",
)
BOOSTING_WEIGHTED = Recipe(
    "boosting_weighted",
    GBTClassifier,
    {**_SAMPLED_BOOSTING_PARAMS, "maxDepth": 5, "minInstancesPerNode": 20},
    weights=balanced_weights,
)
EXPLORATORY_FOREST = Recipe(
    "exploratory_forest",
    RandomForestClassifier,
    {**_FOREST_PARAMS, "numTrees": 200, "maxDepth": 10},
    "dummies",
    balanced_weights,
)
BOOSTING_POSITIVE_WEIGHT = Recipe(
    "boosting_positive_weight",
    GBTClassifier,
    BOOSTING_CATEGORICAL.settings,
    "dummies",
    positive_weights,
)

CANDIDATE_RECIPES = (
    RANDOM_FOREST,
    GRADIENT_BOOSTING,
    LOGISTIC_REGRESSION,
    BOOSTING_CATEGORICAL,
    BOOSTING_WEIGHTED,
)
CROSS_VALIDATED_RECIPES = (
    RANDOM_FOREST,
    GRADIENT_BOOSTING,
    LOGISTIC_REGRESSION,
    BOOSTING_WEIGHTED,
)
RECIPES = {
    recipe.name: recipe
    for recipe in (*CANDIDATE_RECIPES, EXPLORATORY_FOREST, BOOSTING_POSITIVE_WEIGHT)
}
