"""Tests for splitting, input encoding, nearest neighbours and oversampling against brute-force references."""

from collections import Counter

import numpy as np
import pytest

from ebbwatch.ml import categories
from ebbwatch.ml.neighbours import nearest_neighbours
from ebbwatch.ml.oversampling import oversample_minority
from ebbwatch.ml.splitting import holdout_sizes, stratified_folds, stratified_split
from ebbwatch.ml.training import Trainer
from ebbwatch.operators import joins
from ebbwatch.plans import preparation, preparation_sql
from ebbwatch.plans.inputs import load_labelled_features
from ebbwatch.sources.tables import read_table, create_small_df
from tests.support import (
    assert_same_rows,
    index_by_key,
    to_dense_vectors,
    to_records,
    run_duckdb_query,
)


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        ((0, 0), (0, 0)),
        ((8, 2), (2, 0)),
        ((7, 7), (2, 1)),
        ((0, 6), (0, 2)),
        ((12, 3), (2, 1)),
        ((82, 19), (17, 4)),
    ],
)
def test_holdout_sizes(sizes, expected):
    assert holdout_sizes(sizes, 0.2) == expected


def test_stratified_split_is_exact_deterministic_and_order_independent(
    spark, sample_dir, many_partitions
):
    split_df = preparation.stratified_split(spark, sample_dir)
    rows = sorted(to_records(split_df), key=lambda row: row["user_id"])
    class_counts, test_counts = (
        Counter(row["churn"] for row in rows if row["split"] in splits)
        for splits in ("train test", "test")
    )
    assert (test_counts[0], test_counts[1]) == holdout_sizes(
        (class_counts[0], class_counts[1]), 0.2
    )
    assert (
        0.4
        < np.mean([i for i, row in enumerate(rows) if row["split"] == "test"])
        / len(rows)
        < 0.6
    )

    users_df = split_df.drop("split").repartition(3)
    assert_same_rows(stratified_split(users_df), split_df)
    assert index_by_key(stratified_split(users_df, seed=7), "user_id") != index_by_key(
        split_df, "user_id"
    )


def test_folds_are_balanced_within_each_class(spark, many_partitions):
    users_df = spark.range(103).selectExpr(
        "string(id) as user_id", "bigint(id < 19) as churn"
    )
    fold_sizes = Counter(
        (row.churn, row.fold) for row in stratified_folds(users_df, 5).collect()
    )
    assert sorted(fold_sizes[1, fold] for fold in range(5)) == [3, 4, 4, 4, 4]
    assert sorted(fold_sizes[0, fold] for fold in range(5)) == [16, 17, 17, 17, 17]


@pytest.mark.parametrize("held_bytes", [categories.HELD_BYTES, 0])
def test_input_vectors_match_reference_encoding(
    spark, odd_dir, monkeypatch, held_bytes
):
    monkeypatch.setattr(categories, "HELD_BYTES", held_bytes)
    features_df = read_table(spark, odd_dir, "feature_snapshot")
    inputs = Trainer(features_df).inputs("one_hot")
    reference = run_duckdb_query(odd_dir, preparation_sql.ENCODE_MODEL_INPUTS)
    assert dict(enumerate(inputs.names)) == {
        row["input_no"]: row["input_name"] for row in to_records(reference)
    }
    expected = to_dense_vectors(reference)
    for row in inputs.points(features_df, ["user_id"]).collect():
        assert row.point == pytest.approx(expected[row.user_id], abs=1e-9)

    unseen_row = inputs.points(
        features_df.selectExpr("* except (gender)", "'unseen' as gender"), []
    ).first()
    assert not any(
        value
        for name, value in zip(inputs.names, unseen_row.point)
        if name.startswith("gender=")
    )


def test_encoding_works_without_broadcasting_categories(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert_same_rows(
        preparation.dummy_encode(spark, odd_dir),
        run_duckdb_query(odd_dir, preparation_sql.DUMMY_ENCODE),
    )


def _brute_force_neighbours(points, user_id):
    distances = {
        other_id: round(float(np.linalg.norm(point - points[user_id])), 9)
        for other_id, point in points.items()
    }
    return sorted(
        (distance, other_id)
        for other_id, distance in distances.items()
        if other_id != user_id
    )[:5]


def _make_points_df(spark, points, labels=None):
    rows = [
        {"user_id": user_id, "churn": (labels or {}).get(user_id), "point": list(point)}
        for user_id, point in points.items()
    ]
    return create_small_df(
        spark, rows, {"user_id": "string", "churn": "bigint", "point": "array<double>"}
    )


def _assert_exact_neighbours(neighbours_df, points):
    actual = {
        key: (row["distance"], row["neighbour_id"])
        for key, row in index_by_key(neighbours_df, "user_id", "place").items()
    }
    expected = {
        (user_id, rank): match
        for user_id in points
        for rank, match in enumerate(_brute_force_neighbours(points, user_id), 1)
    }
    assert actual == {
        key: (pytest.approx(distance, abs=1e-8), neighbour_id)
        for key, (distance, neighbour_id) in expected.items()
    }


def test_neighbours_are_exact_with_ties_duplicates_outliers_and_small_cells(spark):
    rng = np.random.default_rng(0)
    vectors = [
        *rng.normal(size=(250, 3)),
        *rng.integers(0, 4, (150, 3)).astype(float),
        *np.zeros((200, 3)),
        np.full(3, 1e4),
    ]
    points = {f"u{i}": point for i, point in enumerate(vectors)}
    _assert_exact_neighbours(
        nearest_neighbours(_make_points_df(spark, points), cell_points=8), points
    )


def test_approximate_search_with_small_cells_has_high_recall(spark):
    vectors = np.random.default_rng(1).normal(size=(3000, 8))
    vectors[:3] += 50
    rows = to_records(
        nearest_neighbours(
            _make_points_df(spark, dict(zip(map(str, range(3000)), vectors))),
            5,
            False,
            1,
            200,
        )
    )
    kth_distances = [
        np.partition(np.linalg.norm(vectors - point, axis=1), 5)[5] for point in vectors
    ]
    assert (
        len({(row["user_id"], row["neighbour_id"]) for row in rows})
        == len(rows)
        == 5 * 3000
    )
    assert (
        np.mean(
            [
                row["distance"] <= kth_distances[int(row["user_id"])] + 1e-8
                for row in rows
            ]
        )
        >= 0.95
    )


@pytest.mark.parametrize("values", [[], [1.0], [1.0] * 9, [0.0, 1.0, 9.0]])
def test_neighbours_are_exact_for_small_inputs(spark, values):
    points = {f"u{i}": np.full(40, value) for i, value in enumerate(values)}
    _assert_exact_neighbours(nearest_neighbours(_make_points_df(spark, points)), points)


@pytest.fixture(scope="module")
def churners(sample_dir):
    """Return the standardised input vector of each churned user in the sample data, keyed by user ID."""
    points = to_dense_vectors(
        run_duckdb_query(sample_dir, preparation_sql.DUMMY_ENCODE)
    )
    matrix = np.array(list(points.values()))
    numeric_cols = matrix[:, :28]
    matrix[:, :28] = (numeric_cols - numeric_cols.mean(0)) / np.where(
        np.ptp(numeric_cols, axis=0) > 0, numeric_cols.std(0), 1
    )
    labels = index_by_key(run_duckdb_query(sample_dir, "FROM churn_labels"), "user_id")
    return {
        user_id: point
        for user_id, point in zip(points, matrix)
        if labels[user_id]["churn"] == 1
    }


def test_minority_neighbours(spark, sample_dir, churners):
    _assert_exact_neighbours(
        preparation.minority_neighbours(spark, sample_dir), churners
    )


def test_approximate_minority_neighbours_have_high_recall(spark, sample_dir, churners):
    rows = list(
        index_by_key(
            preparation.approx_minority_neighbours(spark, sample_dir),
            "user_id",
            "neighbour_id",
        ).values()
    )
    assert Counter(row["user_id"] for row in rows) == dict.fromkeys(churners, 5)
    kth_distances = {
        user_id: _brute_force_neighbours(churners, user_id)[-1][0]
        for user_id in churners
    }
    for row in rows:
        assert row["distance"] == pytest.approx(
            np.linalg.norm(churners[row["user_id"]] - churners[row["neighbour_id"]])
        )
    assert (
        np.mean(
            [row["distance"] <= kth_distances[row["user_id"]] + 1e-8 for row in rows]
        )
        >= 0.9
    )


def test_smote_interpolates_between_neighbours(spark, sample_dir, churners):
    rows = index_by_key(preparation.smote_oversample(spark, sample_dir), "synthetic_no")
    labelled_count = load_labelled_features(spark, sample_dir).count()
    assert sorted(rows) == list(range(1, labelled_count - 2 * len(churners) + 1))
    nearest_ids = {
        user_id: {
            neighbour_id
            for _, neighbour_id in _brute_force_neighbours(churners, user_id)
        }
        for user_id in churners
    }
    for row in rows.values():
        base = churners[row["base_id"]]
        neighbour = churners[row["neighbour_id"]]
        assert row["churn"] == 1 and 0 <= row["step"] < 1
        assert row["inputs"] == pytest.approx(
            base + row["step"] * (neighbour - base), abs=1e-9
        )
    assert (
        np.mean(
            [
                row["neighbour_id"] in nearest_ids[row["base_id"]]
                for row in rows.values()
            ]
        )
        >= 0.85
    )
    assert np.mean([row["step"] for row in rows.values()]) == pytest.approx(
        0.5, abs=0.05
    )
    assert len({row["base_id"] for row in rows.values()}) > 0.9 * len(churners)


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([0, 0, 1, 1, 1, 1, 1], {0: 5, 1: 5}), ([0, 0, 0, 1], {0: 3, 1: 1})],
)
def test_oversampling_preserves_original_rows_and_requires_two_minority_rows(
    spark, labels, expected
):
    points = {str(i): [float(i)] for i in range(len(labels))}
    balanced_rows = oversample_minority(
        _make_points_df(spark, points, dict(zip(points, labels)))
    ).collect()
    assert Counter(row.churn for row in balanced_rows) == expected
    assert {
        row.user_id: row.point for row in balanced_rows if row.synthetic_no is None
    } == points
