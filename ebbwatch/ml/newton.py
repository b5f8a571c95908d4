"""L2-regularised logistic regression using Newton's method, which converges in about ten passes over the data.

L-BFGS needs well over a hundred passes with correlated features and full one-hot encodings. In each pass, every task
sums the loss, gradient and Hessian over its partition, and only the totals are collected.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The Hessian is quadratic in the feature count. Above this many features, L-BFGS finds the same minimum more cheaply.
WIDEST_INPUT = 512
# Stop when the next step's predicted decrease is at most this fraction of the objective.
TOLERANCE = 1e-10


class LogisticSolution(NamedTuple):
    """The fitted ``coefficients`` (intercept last) and the final ``objective`` value."""

    coefficients: list[float]
    objective: float


def _loss_terms(
    examples: DataFrame, coefficients: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the weighted log loss, gradient and Hessian over all rows."""
    dim = len(coefficients)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + dim + dim * dim)
        for batch in batches:
            points = batch["point"].flatten().to_numpy().reshape(len(batch), dim - 1)
            design_matrix = np.column_stack([points, np.ones(len(batch))])
            label = batch["label"].to_numpy()
            weight = batch["weight"].to_numpy()
            margin = design_matrix @ coefficients
            proba = (1 + np.tanh(margin / 2)) / 2
            scaled = design_matrix * np.sqrt(weight * proba * (1 - proba))[:, None]
            loss = weight @ np.logaddexp(0, (1 - 2 * label) * margin)
            sums += np.concatenate(
                [
                    [loss],
                    (weight * (proba - label)) @ design_matrix,
                    (scaled.T @ scaled).ravel(),
                ]
            )
        yield pa.record_batch({"cell": np.arange(len(sums)), "value": sums}).filter(
            sums != 0
        )

    partial_sums = examples.mapInArrow(
        aggregate_partition, "cell long, value double"
    ).groupBy("cell")
    sparse_totals = partial_sums.agg(F.sum("value").alias("value")).toArrow()
    totals = np.bincount(
        sparse_totals["cell"], sparse_totals["value"], 1 + dim + dim * dim
    )
    return float(totals[0]), totals[1 : 1 + dim], totals[1 + dim :].reshape(dim, dim)


def solve_logistic(
    examples: DataFrame, num_features: int, max_iter: int
) -> LogisticSolution:
    """Minimise the L2-regularised log loss over ``point``, ``label`` and ``weight`` rows.

    The penalty is half the sum of squared coefficients, excluding the intercept. A step that increases the objective
    is halved. ``examples`` must contain both classes and is scanned in every iteration, so materialise it first.
    """
    l2_mask = np.append(np.ones(num_features), 0)
    best_coefficients = np.zeros_like(l2_mask)
    step = np.zeros_like(l2_mask)
    best_objective = np.inf
    for _ in range(max_iter):
        candidate = best_coefficients - step
        loss, gradient, hessian = _loss_terms(examples, candidate)
        if (objective := loss + l2_mask @ candidate**2 / 2) > best_objective:
            step /= 2
            continue
        best_coefficients = candidate
        best_objective = objective
        gradient = gradient + l2_mask * candidate
        step = np.linalg.solve(hessian + np.diag(l2_mask), gradient)
        if gradient @ step / 2 <= TOLERANCE * objective:
            break
    return LogisticSolution(best_coefficients.tolist(), float(best_objective))
