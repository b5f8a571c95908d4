"""Quality tests for full-size churn models on the sample tables. Training 400 boosted trees takes minutes."""

import math

import pytest

from ebbwatch.plans import monitoring, training
from tests.support import index_by_key, pairwise_auc, to_records, run_duckdb_query

full_size = pytest.mark.full_size


@pytest.mark.parametrize(
    "query",
    [
        training.forest_experiment,
        pytest.param(training.random_forest, marks=full_size),
        pytest.param(training.gradient_boosting, marks=full_size),
        pytest.param(training.logistic_regression, marks=full_size),
        pytest.param(training.boosting_categorical, marks=full_size),
        pytest.param(training.boosting_weighted, marks=full_size),
        pytest.param(training.boosting_positive_weight, marks=full_size),
        pytest.param(training.train_from_raw_log, marks=full_size),
    ],
)
def test_holdout_auc_meets_threshold(spark, sample_dir, query):
    rows = list(index_by_key(query(spark, sample_dir), "user_id").values())
    holdout_rows = [row for row in rows if row["split"] == "test"]
    assert len(holdout_rows) == math.ceil(len(rows) / 5)
    assert all(
        0 <= row["churn_proba"] <= 1 and row["churn_pred"] == (row["churn_proba"] > 0.5)
        for row in rows
    )
    assert pairwise_auc(holdout_rows) >= 0.65


def test_feature_selection_keeps_top_half_by_importance(spark, sample_dir):
    importances = sorted(
        to_records(training.select_by_importance(spark, sample_dir)),
        key=lambda row: -row["importance"],
    )
    assert sum(row["importance"] for row in importances) == pytest.approx(1)
    assert "recency_days" in [row["input_name"] for row in importances[:5]]
    assert (
        all(row["selected"] for row in importances[: len(importances) // 2])
        and not importances[-1]["selected"]
    )
    assert [
        row["importance"]
        for row in importances
        if row["input_name"] == "session_len_change_pct"
    ] == [0]


@full_size
def test_recency_is_among_most_important_features(spark, sample_dir):
    ranks = {
        row["input_name"]: row["place"]
        for row in to_records(training.top_importances(spark, sample_dir))
    }
    assert sorted(ranks.values()) == list(range(1, 21))
    assert ranks["recency_days"] <= 5 and "session_len_change_pct" not in ranks


@full_size
def test_published_model_meets_auc_threshold(spark, sample_dir):
    scores_by_user = index_by_key(
        training.model_round_trip(spark, sample_dir), "user_id"
    )
    labels = to_records(
        run_duckdb_query(
            sample_dir, "FROM churn_labels SEMI JOIN feature_snapshot USING (user_id)"
        )
    )
    assert (
        pairwise_auc(
            ({**scores_by_user[row["user_id"]], **row} for row in labels),
            "proba_by_alias",
        )
        >= 0.75
    )


@full_size
def test_all_candidates_meet_auc_threshold(spark, sample_dir):
    candidates = to_records(training.train_best_model(spark, sample_dir))
    assert len(candidates) == 5 and sum(row["is_best"] for row in candidates) == 1
    assert all(row["test_auc"] >= 0.65 for row in candidates)


@full_size
def test_cross_validated_accuracy_meets_threshold(spark, sample_dir):
    folds = to_records(training.cross_validate_models(spark, sample_dir))
    assert len(folds) == 20 and all(row["mean_accuracy"] >= 0.65 for row in folds)


@full_size
def test_model_retrained_on_logged_predictions_meets_auc_threshold(spark, sample_dir):
    result = monitoring.retrain_on_drift(spark, sample_dir).first()
    assert result.triggered and result.new_auc >= 0.75
    assert result.promoted == (result.new_auc - result.old_auc > 0.05)
