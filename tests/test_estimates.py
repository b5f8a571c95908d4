"""Tests that sketch-based queries stay within their error bounds relative to the exact results."""

import numpy as np
import pytest

from ebbwatch.operators.drift import estimate_ks_by_period, run_ks_tests
from ebbwatch.operators.sketches import estimate_distinct_content
from ebbwatch.plans import (
    evaluation,
    evaluation_sql,
    exploration,
    features,
    features_sql,
    monitoring,
    monitoring_sql,
)
from ebbwatch.plans.ingestion_sql import CLEAN_EVENTS
from tests.support import index_by_key, to_records, run_duckdb_query


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_unique_content_is_within_tolerance(spark, data_dir):
    exact = index_by_key(
        run_duckdb_query(data_dir, features_sql.DIVERSITY_FEATURES), "user_id"
    )
    estimates = index_by_key(features.approx_unique_content(spark, data_dir), "user_id")
    assert set(estimates) == set(exact)
    for user_id, row in estimates.items():
        for name in ("unique_songs", "unique_artists", "diversity_ratio"):
            assert row[name] == pytest.approx(exact[user_id][name], rel=0.05)


def test_distinct_estimate_for_heavy_user_is_accurate_and_ignores_duplicates(spark):
    plays_df = spark.range(200_000).selectExpr(
        "'heavy' as user_id", "'NextSong' as page", "string(id) as song", "'' as artist"
    )
    original, duplicated = (
        estimate_distinct_content(df).first()
        for df in (plays_df, plays_df.union(plays_df).repartition(3))
    )
    assert (
        original.unique_songs
        == duplicated.unique_songs
        == pytest.approx(200_000, rel=0.03)
    )
    assert (original.unique_artists, duplicated.plays) == (1, 400_000)


def test_approx_log_profile_is_within_tolerance(spark, data_dir):
    groups = {}
    for event in to_records(
        run_duckdb_query(
            data_dir, f"SELECT * EXCLUDE (load_date) FROM ({CLEAN_EVENTS})"
        )
    ):
        for month in ("all", f"{event['ts_dt']:%Y-%m}" if event["ts_dt"] else "none"):
            for name, value in event.items():
                groups.setdefault((month, name), []).append(value)
    profile = index_by_key(
        exploration.approx_log_profile(spark, data_dir), "event_month", "column_name"
    )
    assert set(profile) == set(groups)
    for key, values in groups.items():
        assert (profile[key]["row_count"], profile[key]["null_count"]) == (
            len(values),
            values.count(None),
        )
        assert profile[key]["distinct_estimate"] == pytest.approx(
            len(set(values) - {None}), rel=0.05
        )


def test_approx_quartiles_are_within_rank_error(spark, data_dir):
    snapshot = run_duckdb_query(data_dir, "FROM feature_snapshot")
    estimates = to_records(exploration.approx_feature_quartiles(spark, data_dir))
    assert len(estimates) == 28
    for row in estimates:
        values = np.array(snapshot[row["feature"]].to_pylist(), float)
        values = values[np.isfinite(values)]
        assert row["value_count"] == len(values)
        for name, quantile in (
            ("min_value", 0),
            ("q1", 0.25),
            ("q2", 0.5),
            ("q3", 0.75),
            ("max_value", 1),
        ):
            if not len(values):
                assert row[name] is None
            else:
                assert (values < row[name]).sum() <= (quantile + 0.001) * len(
                    values
                ) + 1
                assert (values <= row[name]).sum() >= (quantile - 0.001) * len(
                    values
                ) - 1


def test_approx_weekly_ks_is_within_tolerance(spark, data_dir):
    exact = index_by_key(
        run_duckdb_query(data_dir, monitoring_sql.WEEKLY_KS_STATISTICS),
        "period",
        "feature",
    )
    estimates = index_by_key(
        monitoring.approx_ks_drift(spark, data_dir), "week_start", "feature"
    )
    assert len(estimates) == 28 * len({week for week, _ in exact})
    for key, row in estimates.items():
        expected = exact.get(
            key, {"baseline_count": 0, "current_count": 0, "ks_stat": None}
        )
        actual = row["baseline_count"], row["current_count"], row["ks_estimate"]
        assert actual == pytest.approx(
            (
                expected["baseline_count"],
                expected["current_count"],
                expected["ks_stat"],
            ),
            abs=0.01,
        )


def test_approx_holdout_auc_is_within_tolerance(spark, data_dir):
    exact = index_by_key(
        run_duckdb_query(data_dir, evaluation_sql.HOLDOUT_METRICS), "version"
    )
    estimates = index_by_key(evaluation.approx_holdout_auc(spark, data_dir), "version")
    assert set(estimates) == set(exact)
    for version, row in estimates.items():
        expected = [exact[version][name] for name in ("users", "churners", "auc")]
        assert [row["users"], row["churners"], row["auc_estimate"]] == pytest.approx(
            expected, abs=0.005
        )
