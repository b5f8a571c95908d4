"""Test summary, study and report queries on small tables against values calculated by hand or with NumPy."""

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from ebbwatch.plans.catalog import QUERIES
from tests.odd_tables import write
from tests.support import millis, to_records, utc

VALUES = [1, 2, 3, 4, 100, None]
IMPUTED_VALUES = [1, 2, 3, 4, 100, 3]
BANDWIDTH = np.std(VALUES[:5], ddof=1) * 5**-0.2
KERNELS_AT_ONE = np.exp(-(((1 - np.array(VALUES[:5])) / BANDWIDTH) ** 2) / 2)
DENSITY_AT_ONE = KERNELS_AT_ONE.mean() / BANDWIDTH / math.sqrt(2 * math.pi)
# Query name -> (number of leading key columns, {row key: expected values of the next columns}) for selected rows.
EXPECTED = {
    "box_stats": (2, {("freq_7d", 0): (5, 1, 2, 3, 4, 4, 1)}),
    "feature_histograms": (
        2,
        {("freq_7d", 0): (1, 5.95, 4, 22, 3), ("freq_7d", 19): (95.05, 100, 1, 22, 3)},
    ),
    "density_curves": (2, {("freq_7d", 0): (1, BANDWIDTH, DENSITY_AT_ONE)}),
    "feature_value_counts": (
        3,
        {("gender", "F", None): (2, 1 / 3), ("freq_7d", None, None): (1, 1 / 6)},
    ),
    "fit_preprocessor": (
        1,
        {
            ("freq_7d",): (
                "numeric",
                1,
                3,
                np.mean(IMPUTED_VALUES),
                np.std(IMPUTED_VALUES),
                None,
                None,
            ),
            ("gender",): ("categorical", 1, None, None, None, "F", 3),
        },
    ),
    "impute_features": (1, {("5",): ("F", *[None] * 6, 3)}),
    "class_weights": (1, {("0",): (0, 0.6, 1), ("5",): (1, 3, 5)}),
    "classification_report": (
        2,
        {
            (1, "0"): (1, 0.6, 0.75, 5),
            (1, "1"): (1 / 3, 1, 0.5, 1),
            (1, "macro avg"): (2 / 3, 0.8, 0.625, 6),
            (1, "weighted avg"): (8 / 9, 2 / 3, 17 / 24, 6),
        },
    ),
    "rank_runs": (
        1,
        {
            ("a",): ("E", None, None, None, 0.9, None, 3, 1),
            ("c",): ("E", None, 0.8, None, None, None, 2, 3),
        },
    ),
    "user_profile_study": (
        1,
        {("A",): (utc("2025-08-31"), "M", "NV", "Desktop", 30, 0)},
    ),
    "engagement_study": (
        1,
        {
            ("A",): (
                utc("2025-09-29T00:10"),
                0,
                1,
                2,
                2,
                1,
                0,
                0,
                0,
                10,
                200**0.5,
                2,
                0,
                0,
                0,
            )
        },
    ),
    "churn_crosstab": (
        2,
        {("region", "NV"): (2, 1, 50, 50), ("gender", "F"): (1, 1, 100, 0)},
    ),
    "binned_churn_crosstab": (
        2,
        {("tenure_days", 0): (30, 2, 1, 50, 50), ("freq_30d", 1): (5, 1, 0, 0, 100)},
    ),
    "live_model_performance": (2, {("Production", ""): (2, 1, 0.5, 2 / 3, 1)}),
    "engagement_box_stats": (2, {("recency_days", 1): (1, 20, 20, 20, 20, 20, 0)}),
    "log_value_counts": (2, {("page", "Home"): (4, 0.8), ("level", None): (5, 1)}),
    "text_column_statistics": (
        1,
        {("page",): (4, 4.8, 8, 1.2, 0, 22 / 24, 1 / 24, 1 / 24)},
    ),
}


def _write_tables(data_dir):
    genders = ["M", "F", "M", "F", "", None]
    users = [
        {"user_id": str(n), "freq_7d": VALUES[n], "gender": genders[n]}
        for n in range(6)
    ]
    write(data_dir, "feature_snapshot", users)
    write(
        data_dir,
        "churn_labels",
        [{"user_id": str(n), "churn": int(n == 5)} for n in range(6)],
    )
    write(
        data_dir,
        "holdout_scores",
        [
            {"user_id": str(n), "version": 1, "churn_proba": (3 + n) / 10}
            for n in range(6)
        ],
    )
    metrics = {"a": (math.nan, 0.9), "b": (0.8, 0.1), "c": (0.8, None)}
    runs = [
        {"run_id": run, "experiment": "E", "test_auc": auc, "test_accuracy": acc}
        for run, (auc, acc) in metrics.items()
    ]
    write(data_dir, "training_runs", runs)
    base_event = {
        "registration": millis("2025-08-31"),
        "location": "Reno, NV",
        "user_agent": "kiosk",
    }
    events = [
        ("A", "09-01T00:00", 1, "M", "Home"),
        ("A", "09-28T23:50", 2, "F", "Home"),
        ("A", "09-29T00:10", 2, "F", "Étages 2"),
        ("A", "10-02T00:00", 3, "F", "Home"),
        ("B", "09-10T00:00", 1, "F", "Home"),
    ]
    fields = ("user_id", "ts", "session_id", "gender", "page")
    event_rows = ((user, millis(f"2025-{time}"), *rest) for user, time, *rest in events)
    write(
        data_dir,
        "activity_log",
        [base_event | dict(zip(fields, event)) for event in event_rows],
    )
    scores = [
        ("A", "09-01", 0.1),
        ("A", "09-02", 0.6),
        ("A", "10-01", 0.1),
        ("B", "09-03", 0.7),
        ("C", "09-03", 0.9),
    ]
    metadata = {"request_id": "r", "model_stage": "Production", "model_version": ""}
    predictions = [
        metadata
        | {"user_id": u, "timestamp_utc": utc(f"2025-{t}"), "churn_probability": p}
        for u, t, p in scores
    ]
    write(data_dir, "prediction_log", predictions)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    _write_tables(data_dir := tmp_path_factory.mktemp("worked"))
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(
                lambda query: to_records(query(spark, str(data_dir))), QUERIES[name]
            )
            for name in EXPECTED
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_values(results, name):
    num_key_cols, expected = EXPECTED[name]
    rows = {
        tuple(row.values())[:num_key_cols]: tuple(row.values())[num_key_cols:]
        for row in results[name].result()
    }
    for key, values in expected.items():
        assert rows[key][: len(values)] == tuple(
            pytest.approx(x) if isinstance(x, float) else x for x in values
        )
