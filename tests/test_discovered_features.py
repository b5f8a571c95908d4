"""Tests for type inference, drift detection and retraining on undeclared features, logged as JSON or as columns."""

import json
from dataclasses import replace

import pytest

from ebbwatch.jobs import monitoring, retraining
from ebbwatch.ml.recipes import LOGISTIC_REGRESSION
from ebbwatch.operators.drift import run_ks_tests
from ebbwatch.operators.predictions import extract_typed_values, flatten_logged_features
from ebbwatch.plans import serving_sql
from ebbwatch.plans.monitoring import monitor_plain_log
from ebbwatch.schema import DRIFT_REPORT_TYPES, PREDICTION_LOG_TYPES
from ebbwatch.sources.drift_reports import read_latest_report, write_reports
from ebbwatch.sources.prediction_log import import_predictions, read_predictions
from ebbwatch.sources.tables import create_small_df
from tests.odd_tables import write
from tests.support import index_by_key, to_records, run_duckdb_query, utc

JSON_LITERALS = ["true", "[1]", "1.50", '"NaN"', "NaN", "null", '" a "', "-Infinity"]


def _make_prediction_log(spark, documents):
    rows = (
        {"user_id": str(i), "features_json": document}
        for i, document in enumerate(documents)
    )
    return create_small_df(spark, rows, PREDICTION_LOG_TYPES)


def test_categorical_feature_preserves_mixed_type_values_as_strings(spark):
    log_df = _make_prediction_log(
        spark,
        [f'{{"mixed":{value},"count":{i}}}' for i, value in enumerate(JSON_LITERALS)],
    )
    rows_by_key = index_by_key(extract_typed_values(log_df), "feature", "user_id")
    values = {
        key: (row["number_value"], row["text_value"])
        for key, row in rows_by_key.items()
    }
    expected_texts = ["true", "[1]", "1.50", "NaN", None, None, " a ", "-Infinity"]
    assert [values["mixed", str(i)] for i in range(8)] == [
        (None, text) for text in expected_texts
    ]
    assert [values["count", str(i)] for i in range(8)] == [(i, None) for i in range(8)]


def test_flattened_columns_preserve_raw_values(spark):
    documents = [
        f'{{"a.b `c`": {value}, "user_id": "other"}}' for value in JSON_LITERALS
    ] + ["{}", '{"cut": 1', None]
    flattened_df = flatten_logged_features(_make_prediction_log(spark, documents))
    assert flattened_df.columns == [*PREDICTION_LOG_TYPES, "a.b `c`"]
    expected = [
        "true",
        "[1]",
        "1.50",
        "NaN",
        None,
        None,
        " a ",
        "-Infinity",
        None,
        None,
        None,
    ]
    assert [
        (row["a.b `c`"], row["features_json"]) for row in to_records(flattened_df)
    ] == [(value, None) for value in expected]


def test_read_predictions_prunes_partitions_outside_date_range(spark, tmp_path):
    for day, feature in (
        ("2025-01-01", "retired"),
        ("2025-01-02", "skips"),
        ("2025-01-03", "likes"),
    ):
        row = {"timestamp_utc": utc(day), feature: 1.0}
        import_predictions(
            create_small_df(spark, [row], PREDICTION_LOG_TYPES | {feature: "double"}),
            str(tmp_path),
        )
    # Add a deliberately corrupt Parquet file so that reading this partition would fail.
    (tmp_path / "log_date=2025-01-01" / "broken.parquet").write_text("not a table")

    recent_df = read_predictions(spark, str(tmp_path), since=utc("2025-01-02"))
    assert (
        set(recent_df.columns) - set(PREDICTION_LOG_TYPES) == {"skips", "likes"}
        and len(to_records(recent_df)) == 2
    )
    assert (
        to_records(read_predictions(spark, str(tmp_path), until=utc("2024-12-31")))
        == []
    )


@pytest.fixture(params=["json", "plain"])
def log_path(request, spark, tmp_path):
    """Write a log of 40 old and 20 recent predictions. Labels depend on ``skips``, which no standard model uses."""
    rows = []
    for i in range(60):
        is_recent = i >= 40
        features = {
            "skips": str(i),
            "fold": "x" if i % 5 == 0 else "1",
            "trial": is_recent,
            "gender": "F",
        }
        day = utc("2025-11-01" if is_recent else "2025-10-01")
        row = {"request_id": "r", "user_id": str(i), "timestamp_utc": day}
        rows.append(
            {
                **row,
                "churn_label": int(i % 40 >= 20),
                "features_json": json.dumps(features),
            }
        )
    path = write(tmp_path, "prediction_log", rows)
    if request.param == "json":
        return path
    monitoring.flatten_log(spark, path, str(tmp_path / "plain"))
    return str(tmp_path / "plain")


def test_drift_detection_and_retraining_use_discovered_features(
    spark, log_path, tmp_path
):
    reports_path = str(tmp_path / "reports")
    now = utc("2025-11-04")
    monitoring.monitor_log(spark, log_path, reports_path, now)
    report = {
        row.feature: (row.type, row.status)
        for row in read_latest_report(spark, reports_path).collect()
    }
    stable_features = dict.fromkeys(["fold", "gender"], ("categorical", "ok"))
    assert report == {
        "skips": ("numeric", "drift"),
        "trial": ("categorical", "drift"),
        **stable_features,
    }
    with pytest.raises(ValueError, match="at least 2"):
        monitoring.monitor_log(spark, log_path, reports_path, utc("2026-01-01"))

    spark.range(30).selectExpr("id as skips", "id as absent").write.parquet(
        baseline_path := str(tmp_path / "baseline")
    )
    [row] = monitoring.monitor_drift(
        spark,
        log_path,
        reports_path,
        str(tmp_path / "counts"),
        baseline_path,
        None,
        now,
    ).collect()
    assert (row.feature, row.value) == ("skips", 1)

    drift_rows = [
        {"report_ts": utc("2025-11-05"), "feature": name, "status": "drift"}
        for name in "abc"
    ]
    write_reports(create_small_df(spark, drift_rows, DRIFT_REPORT_TYPES), reports_path)
    recipe = replace(LOGISTIC_REGRESSION, inputs="one_hot", settings={"maxIter": 10})
    result = retraining.retrain_on_drift(
        spark, log_path, reports_path, str(tmp_path / "models"), recipes=[recipe]
    ).first()
    assert result.new_auc == 1


def test_monitor_plain_log_reports_all_logged_features(spark, odd_dir):
    report = index_by_key(monitor_plain_log(spark, odd_dir), "feature")
    assert (
        report.keys()
        == index_by_key(
            run_duckdb_query(odd_dir, serving_sql.INFER_LOGGED_TYPES), "feature"
        ).keys()
    )
    assert (report["signup_cohort"]["value"], report["nested"]["metric"]) == (0, "PSI")


def test_ks_ignores_floating_point_noise_but_detects_small_shifts(spark):
    pairs = {
        "at_an_edge": (5e-11 - 1e-14, 5e-11 + 1e-14),
        "large": (1e6, 1e6 + 2e-10),
        "real": (0.25, 0.25 + 1e-11),
    }
    column_types = dict.fromkeys(pairs, "double")
    sample_dfs = (
        create_small_df(
            spark, [{name: pair[i] for name, pair in pairs.items()}] * 2, column_types
        )
        for i in (0, 1)
    )
    ks_stats = {
        row.feature: row.ks_stat
        for row in run_ks_tests(*sample_dfs, list(pairs), ignore_noise=True).collect()
    }
    assert ks_stats == {"at_an_edge": 0, "large": 0, "real": 1}
