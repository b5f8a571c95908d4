"""Tests for scoring, the prediction log and model version comparison."""

import json
import math
import re

import pytest

from ebbwatch.jobs import scoring
from ebbwatch.ml.models import TermModel
from ebbwatch.operators.json_events import parse_requests
from ebbwatch.operators.predictions import attach_scores
from ebbwatch.plans import serving, serving_sql, streams
from ebbwatch.schema import FEATURES
from ebbwatch.sources.prediction_log import read_predictions
from ebbwatch.sources.tables import read_table, create_small_df
from tests.odd_tables import write
from tests.support import (
    assert_same_rows,
    index_by_key,
    get_partition_filter,
    capture_checkpoint_plans,
    to_records,
    run_duckdb_query,
    utc,
)


def _assert_log_matches_score(log_row, score_row):
    """Assert that the log row has the expected score, JSON-serialised features and model metadata."""
    expected_features = {
        name: (
            None
            if isinstance(v := score_row[name], float) and not math.isfinite(v)
            else v
        )
        for name in FEATURES
    }
    assert json.loads(log_row["features_json"]) == pytest.approx(expected_features)
    assert log_row["churn_probability"] == pytest.approx(score_row["churn_proba"])
    assert log_row["churn_label"] == score_row["churn_pred"]
    metadata = [
        log_row[name]
        for name in (
            "model_name",
            "model_stage",
            "model_version",
            "model_uri",
            "raw_payload_json",
        )
    ]
    assert metadata == [
        "churn_model",
        "Production",
        "",
        "models:/churn_model/Production",
        None,
    ]


def test_appending_batch_preserves_existing_log_rows(spark, odd_dir):
    log_df = serving.append_prediction_log(spark, odd_dir)
    assert_same_rows(
        log_df.filter("request_id <> 'batch-2025-11-04'"),
        read_table(spark, odd_dir, "prediction_log"),
    )
    batch_rows = index_by_key(
        log_df.filter("request_id = 'batch-2025-11-04'"), "user_id"
    )
    expected_scores = index_by_key(
        run_duckdb_query(odd_dir, serving_sql.SCORE_FEATURE_TABLE), "user_id"
    )
    assert set(batch_rows) == set(expected_scores)
    for user_id, row in batch_rows.items():
        assert row["timestamp_utc"] == utc("2025-11-04")
        _assert_log_matches_score(row, expected_scores[user_id])


def test_streaming_prediction_log_matches_batch_scores(spark, odd_dir):
    log_rows = index_by_key(
        streams.stream_score_requests(spark, odd_dir), "request_id", "user_id"
    )
    expected_scores = index_by_key(
        run_duckdb_query(odd_dir, serving_sql.SCORE_REQUEST_LOGS),
        "request_id",
        "user_id",
    )
    requests = index_by_key(read_table(spark, odd_dir, "score_requests"), "request_id")
    assert set(log_rows) == set(expected_scores)
    for key, row in log_rows.items():
        assert row["timestamp_utc"] == requests[row["request_id"]]["received_at"]
        _assert_log_matches_score(row, expected_scores[key])


def test_retried_batch_appends_only_missing_rows(spark, tmp_path):
    scores_path = str(tmp_path / "scores")
    log_path = str(tmp_path / "log")
    spark.sql(
        "select 'a' as user_id, 0.75D as churn_proba, 1L as churn_pred"
    ).write.parquet(scores_path)
    for user_ids, run_date in (
        ("a", "2025-01-01"),
        ("ab", "2025-01-01"),
        ("ab", "2025-01-03"),
        ("ab", "2025-03-01"),
    ):
        features_path = write(
            tmp_path,
            "feature_snapshot",
            [{"user_id": user_id} for user_id in user_ids],
            user_ids + run_date,
        )
        scoring.log_scores(
            spark, features_path, scores_path, log_path, "request", utc(run_date)
        )
    log_rows = [
        (row["user_id"], row["churn_label"], row["timestamp_utc"].day)
        for row in to_records(read_predictions(spark, log_path))
    ]
    assert sorted(log_rows) == [("a", 1, 1), ("b", None, 1)]
    recent_df = read_predictions(spark, log_path, since=utc("2025-01-02"))
    assert ">= 2025-01-02" in get_partition_filter(recent_df)


def test_attach_scores_validates_required_columns(spark):
    users_df = spark.sql("select 'a' as user_id, 0.5D as churn_proba, 0L as churn_pred")
    with pytest.raises(ValueError, match="features lack"):
        attach_scores(users_df.drop("user_id"), users_df)
    with pytest.raises(ValueError, match="churn_pred"):
        attach_scores(users_df, users_df.drop("churn_pred"))


def test_score_requests_is_idempotent(spark, odd_dir, tmp_path):
    output_paths = [str(tmp_path / name) for name in ("scores", "log", "rejected")]
    for _ in range(2):
        scores_df = scoring.score_requests(
            spark, f"{odd_dir}/score_requests.parquet", odd_dir, *output_paths
        )
    assert read_predictions(spark, output_paths[1]).count() == scores_df.count() > 0
    assert spark.read.parquet(output_paths[2]).count() == 13


def test_request_events_are_shuffled_once(spark, odd_dir, monkeypatch):
    parsed_df = parse_requests(read_table(spark, odd_dir, "score_requests"))
    plans = capture_checkpoint_plans(monkeypatch, parsed_df)
    scoring.score_parsed_requests(parsed_df, TermModel([]))
    [plan] = plans
    assert set(re.findall(r"hashpartitioning\(.*\), ([A-Z_]+)", plan)) == {
        "REPARTITION_BY_COL"
    }


def test_scoring_raises_for_unknown_model_version(spark, odd_dir, tmp_path):
    features_path = f"{odd_dir}/feature_snapshot.parquet"
    scores_path = str(tmp_path / "scores")
    with pytest.raises(LookupError, match="production"):
        scoring.score_features(
            spark, features_path, str(tmp_path / "empty-store"), scores_path
        )
    with pytest.raises(LookupError, match="99"):
        scoring.score_features(spark, features_path, odd_dir, scores_path, version=99)


def test_extreme_inputs_saturate_probability_at_zero_and_one(spark, odd_dir, tmp_path):
    features_path = write(
        tmp_path, "feature_snapshot", [{"weekly_mean": 1e300}, {"weekly_mean": -1e300}]
    )
    scores_df = scoring.score_features(
        spark, features_path, odd_dir, str(tmp_path / "scores"), version=3
    )
    assert sorted((row.churn_proba, row.churn_pred) for row in scores_df.collect()) == [
        (0, 0),
        (1, 1),
    ]


def _make_scores_df(spark, labels, **scores_by_version):
    rows = [
        {
            "user_id": str(user_id),
            "version": int(version_name[1:]),
            "churn": label,
            "churn_proba": score,
        }
        for version_name, scores in scores_by_version.items()
        for user_id, (label, score) in enumerate(zip(labels, scores))
    ]
    return create_small_df(
        spark,
        rows,
        {
            "user_id": "string",
            "version": "bigint",
            "churn": "bigint",
            "churn_proba": "double",
        },
    )
