"""Tests for the deep random forest: split selection and table-backed tree storage."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array

from ebbwatch.ml import forest, recipes, trees
from ebbwatch.ml.models import FittedModel
from ebbwatch.ml.training import fit_classifier
from ebbwatch.sources.tables import create_small_df

RECIPE = replace(
    recipes.RANDOM_FOREST, settings={**recipes.RANDOM_FOREST.settings, "numTrees": 9}
)
POINTS = np.random.default_rng(0).normal(size=(600, 4))
LABELS = (POINTS[:, 0] + np.random.default_rng(1).normal(0, 0.5, 600) > 0.7).astype(int)


@pytest.fixture(scope="module")
def users(spark):
    rows = (
        {"user_id": str(i), "churn": LABELS[i], "inputs": list(POINTS[i])}
        for i in range(len(POINTS))
    )
    df = create_small_df(
        spark, rows, {"user_id": "string", "churn": "bigint", "inputs": "array<double>"}
    )
    return df.withColumn("inputs", array_to_vector("inputs"))


@pytest.fixture(scope="module")
def model(users):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(forest, "BRANCH_ROWS", 200)
        patch.setattr(forest, "BLOCK_ROWS", 128)
        return fit_classifier(users, "inputs", RECIPE)


def _predict_scores(model, users):
    scores = dict(
        model.transform(users)
        .select("user_id", vector_to_array("_probability")[1])
        .collect()
    )
    return np.array([scores[str(i)] for i in range(len(POINTS))])


def test_subtrees_form_valid_trees_and_scores_match_reference_traversal(
    model, users, monkeypatch
):
    subtrees = model.branches.collect()
    nodes_by_tree = [{} for _ in range(9)]
    for tree_id, node_bytes in subtrees:
        nodes_by_tree[tree_id].update(
            (node[0], node[1:])
            for node in np.frombuffer(node_bytes, trees.NODE_DTYPE).tolist()
        )
    assert len(subtrees) >= 3 * 9
    for nodes in nodes_by_tree:
        assert nodes.keys() == {1} | {
            2 * node_id + side
            for node_id in nodes
            if nodes[node_id][2]
            for side in (0, 1)
        }

    def traverse_tree(nodes, point, node_id=1):
        feature_idx, split_bin, gain, vote = nodes[node_id]
        return (
            traverse_tree(
                nodes,
                point,
                2 * node_id
                + int(point[feature_idx] > model.borders[feature_idx][split_bin]),
            )
            if gain
            else vote
        )

    monkeypatch.setattr(forest, "LANE_ROWS", 400)
    monkeypatch.setattr(forest, "GROVE_BYTES", 10_000)
    scores = _predict_scores(model, users)
    assert scores == pytest.approx(
        [
            np.mean([traverse_tree(nodes, p) for nodes in nodes_by_tree])
            / trees.VOTE_SCALE
            for p in POINTS
        ]
    )
    assert (
        np.mean((scores > 0.5) == LABELS) > 0.97
        and np.argmax(model.featureImportances.toArray()) == 0
    )


def test_best_split_maximises_gini_gain():
    histograms = np.random.default_rng(2).random((2, 8, 1, 3))
    histograms /= histograms.sum(axis=1, keepdims=True)

    def compute_impurity(weights):
        return weights.sum() - (weights.sum(axis=1) ** 2).sum() / weights.sum()

    gains = {
        (feature_idx, split_bin): compute_impurity(histograms[:, :, 0, feature_idx])
        - sum(
            map(
                compute_impurity,
                np.split(histograms[:, :, 0, feature_idx], [split_bin + 1], axis=1),
            )
        )
        for feature_idx in range(3)
        for split_bin in range(7)
    }
    [node] = trees.find_best_splits(np.array([1]), np.array([[0, 1, 2]]), histograms)
    assert (node["input"], node["cut"]) == max(gains, key=gains.get)
    assert node["gain"] == pytest.approx(max(gains.values()))


def test_reloaded_forest_is_table_backed_and_scores_identically(model, users, tmp_path):
    FittedModel(PipelineModel([model])).save(str(tmp_path / "model"))
    loaded_model = FittedModel.load(str(tmp_path / "model")).classifier
    assert loaded_model.branches.inputFiles() and list(
        _predict_scores(loaded_model, users)
    ) == list(_predict_scores(model, users))
    assert loaded_model.transform(users.limit(0)).collect() == []
