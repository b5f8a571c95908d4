"""Tests for drift statistics, drift reports and the retraining trigger."""

import csv
import itertools
import math
from datetime import date, timedelta
from fractions import Fraction

import pytest

from ebbwatch.functions.ks_test import asymptotic_p_value, exact_p_value, p_value
from ebbwatch.jobs import monitoring as jobs
from ebbwatch.jobs.retraining import check_retraining
from ebbwatch.operators.drift import build_drift_report, compute_psi_contributions
from ebbwatch.operators.predictions import infer_logged_types
from ebbwatch.plans import monitoring, monitoring_sql
from ebbwatch.schema import DRIFT_REPORT_TYPES, FEATURES
from ebbwatch.sources.drift_reports import read_reports, write_reports
from ebbwatch.sources.tables import read_table, create_small_df
from tests.odd_tables import write
from tests.support import (
    assert_same_rows,
    index_by_key,
    to_records,
    run_duckdb_query,
    utc,
)


@pytest.mark.parametrize(("n", "m"), [(2, 2), (4, 4), (3, 7), (8, 5), (6, 9)])
def test_exact_p_values_match_brute_force_enumeration(n, m):
    scaled_stats = []
    for first_sample_positions in itertools.combinations(range(n + m), n):
        steps = (
            m if position in first_sample_positions else -n for position in range(n + m)
        )
        scaled_stats.append(max(map(abs, itertools.accumulate(steps))))
    for threshold in range(1, n * m + 1):
        expected = sum(stat >= threshold for stat in scaled_stats) / len(scaled_stats)
        assert exact_p_value(threshold / (n * m), n, m) == pytest.approx(
            expected, rel=1e-12
        )


@pytest.mark.parametrize(("n", "lead"), [(300, 40), (300, 299), (3000, 900)])
def test_exact_p_values_match_closed_form_for_equal_sample_sizes(n, lead):
    path_count = 2 * sum(
        (-1) ** (k + 1) * math.comb(2 * n, n - k * lead)
        for k in range(1, n // lead + 1)
    )
    assert exact_p_value(lead / n, n, n) == pytest.approx(
        float(Fraction(path_count, math.comb(2 * n, n))), rel=1e-10, abs=0
    )


def test_p_value_edge_cases():
    assert p_value(1.0, 426, 7) == pytest.approx(
        2 / math.comb(433, 7), rel=1e-12, abs=0
    )
    assert p_value(0.0, 5, 5) == p_value(1e-7, 20_000, 20_000) == 1
    assert p_value(1.0, 900, 900) == p_value(0.5, 20_000, 20_000) == 0
    assert (
        p_value(0.05, 10_001, 500)
        == asymptotic_p_value(0.05, 10_001, 500)
        != p_value(0.05, 10_000, 500)
    )
    assert asymptotic_p_value(1.3581 / 100, 20_000, 20_000) == pytest.approx(
        0.05, abs=1e-5
    )


def _table(spark, **columns):
    column_types = {
        name: "string" if name.startswith("text") else "double" for name in columns
    }
    return create_small_df(
        spark, (dict(zip(columns, row)) for row in zip(*columns.values())), column_types
    )


def test_drift_report_matches_hand_computed_values(spark):
    values = [1.0, 2.0, 3.0, 4.0]
    sparse_values = [1.0, None, math.nan, math.inf]
    baseline_df = _table(
        spark,
        moved=values,
        same=values,
        sparse=values,
        unshared=values,
        text="aabb",
        text_gone="aaaa",
    )
    current_df = _table(
        spark,
        moved=[3.0, 4.0, 5.0, 6.0],
        same=values,
        sparse=sparse_values,
        text="aaab",
        text_gone=[None] * 4,
    )
    assert {
        row.feature: (row.value, row.p_value, row.status)
        for row in build_drift_report(baseline_df, current_df).collect()
    } == {
        "moved": (0.5, pytest.approx(54 / 70), "ok"),
        "same": (0, 1, "ok"),
        "sparse": (None, None, "ok"),
        "text": (pytest.approx(0.274652, abs=1e-6), None, "drift"),
        "text_gone": (pytest.approx(27.631023, abs=1e-6), None, "drift"),
    }
    with pytest.raises(ValueError, match="share no feature"):
        build_drift_report(baseline_df.select("unshared"), current_df)


def test_ks_drift_threshold_is_inclusive(spark):
    baseline_df = _table(spark, x=[0.0] * 90 + [1.0] * 210)
    current_df = _table(spark, x=[0.0] * 30 + [1.0] * 270)
    assert [
        (row.value, row.status)
        for row in build_drift_report(baseline_df, current_df).collect()
    ] == [(0.2, "drift")]


def test_psi_with_empty_current_sample(spark):
    [row] = compute_psi_contributions(
        _table(spark, text="aa"), _table(spark, text=""), ["text"]
    ).collect()
    assert (row.baseline_count, row.current_count, row.psi) == (
        2,
        0,
        pytest.approx(math.log(1_000_001)),
    )


def _assert_matches_sql_metric(row, sql_metric):
    """Assert that ``row`` matches the SQL reference metric and the p-value and status derived from it."""
    value = sql_metric["value"] if sql_metric else None
    expected_p_value = None
    if value is not None and row["metric"] == "KS":
        expected_p_value = p_value(
            value, sql_metric["baseline_count"], sql_metric["current_count"]
        )
    has_drift = value is not None and (
        value >= 0.25
        if expected_p_value is None
        else value >= 0.2 - 1e-12 and expected_p_value < 0.05
    )
    expected = (value, expected_p_value, "drift" if has_drift else "ok")
    assert (
        row["value"],
        row.get("p_value", expected_p_value),
        row["status"],
    ) == pytest.approx(expected, abs=1e-9), row


@pytest.fixture(
    params=["odd_dir", pytest.param("sample_dir", marks=pytest.mark.full_size)]
)
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_last_week_ks_results_and_report_match_sql(spark, data_dir, many_partitions):
    sql_metrics = index_by_key(
        run_duckdb_query(data_dir, monitoring_sql.LAST_WEEK_DRIFT_VALUES), "feature"
    )
    ks_results = to_records(monitoring.ks_drift(spark, data_dir))
    assert len(ks_results) == 28
    for result in ks_results:
        expected = sql_metrics.get(
            result["feature"], {"baseline_count": 0, "current_count": 0, "value": None}
        )
        actual = result["baseline_count"], result["current_count"], result["ks_stat"]
        assert actual == pytest.approx(
            (expected["baseline_count"], expected["current_count"], expected["value"])
        )
    for row in to_records(monitoring.monitor_drift(spark, data_dir)):
        _assert_matches_sql_metric(row, sql_metrics.get(row["feature"]))


def test_rolling_reports_match_sql(spark, data_dir, many_partitions):
    sql_metrics = index_by_key(
        run_duckdb_query(data_dir, monitoring_sql.DAILY_DRIFT_VALUES),
        "period",
        "feature",
    )
    reports = index_by_key(
        monitoring.rolling_drift_backfill(spark, data_dir), "report_day", "feature"
    )
    assert set(reports) == set(
        itertools.product({day for day, _ in sql_metrics}, FEATURES)
    )
    for key, row in reports.items():
        _assert_matches_sql_metric(row, sql_metrics.get(key))


def test_drift_between_cutoffs_matches_sql(spark, data_dir):
    sql_metrics = index_by_key(
        run_duckdb_query(data_dir, monitoring_sql.CUTOFF_DRIFT_VALUES), "feature"
    )
    report = index_by_key(monitoring.drift_between_cutoffs(spark, data_dir), "feature")
    for feature in FEATURES:
        _assert_matches_sql_metric(report[feature], sql_metrics[feature])


def _make_log_record(iso_timestamp, features_json):
    return {"timestamp_utc": utc(iso_timestamp), "features_json": features_json}


def test_monitoring_writes_sorted_reports_and_preserves_history(spark, tmp_path):
    features_path = write(
        tmp_path, "feature_snapshot", [{"gender": "F", "device": "a", "freq_7d": 1}] * 2
    )
    baseline_path = write(
        tmp_path,
        "feature_snapshot",
        [{"gender": "M", "device": "a", "freq_7d": 1}] * 2,
        "baseline",
    )
    log_path = write(
        tmp_path,
        "prediction_log",
        [_make_log_record("2025-11-03", '{"gender":"M","device":"a","freq_7d":null}')]
        * 2,
    )
    output_paths = str(tmp_path / "reports"), str(tmp_path / "counts")

    jobs.monitor_drift(
        spark,
        log_path,
        *output_paths,
        str(tmp_path / "absent"),
        features_path,
        utc("2025-11-04"),
    )
    jobs.monitor_drift(
        spark,
        log_path,
        *output_paths,
        baseline_path,
        features_path,
        utc("2025-11-05T06:30"),
    )

    first_csv, second_csv = sorted((tmp_path / "reports").glob("*/*.csv"))
    assert second_csv.parent.name == "report=2025-11-05T06-30-00.000000Z"
    rows = [
        (row["status"], row["metric"], row["feature"])
        for row in csv.DictReader(first_csv.read_text().splitlines())
    ]
    assert rows == [
        ("drift", "PSI", "gender"),
        ("ok", "KS", "freq_7d"),
        ("ok", "PSI", "device"),
    ]
    counts_df = (
        spark.read.parquet(output_paths[1])
        .orderBy("report_ts")
        .select("drifted", "drifted_categorical")
    )
    assert list(map(tuple, counts_df.collect())) == [(1, 1), (0, 0)]


def test_monitoring_raises_on_missing_or_insufficient_data(spark, tmp_path):
    snapshot_path = write(tmp_path, "feature_snapshot", [{"gender": "F"}])

    def run_monitoring(rows, file_name, features_path=snapshot_path):
        log_path = write(tmp_path, "prediction_log", rows, file_name)
        jobs.monitor_drift(
            spark,
            log_path,
            str(tmp_path / "out"),
            str(tmp_path / "out"),
            None,
            features_path,
            utc("2025-11-04"),
        )

    with pytest.raises(FileNotFoundError):
        run_monitoring([], "empty", features_path=str(tmp_path / "absent"))
    with pytest.raises(ValueError, match="at least 2"):
        run_monitoring(
            [
                _make_log_record("2025-10-28", '{"gender":"F"}'),
                _make_log_record("2025-10-27T23:59", '{"gender":"F"}'),
            ],
            "short",
        )
    with pytest.raises(ValueError, match="any of the expected features"):
        run_monitoring(
            [
                _make_log_record("2025-11-01", '{"other":1}'),
                _make_log_record("2025-11-01", '{"gender":"F"'),
            ],
            "foreign",
        )
    assert not (tmp_path / "out").exists()


def test_single_day_backfill_preserves_other_days(spark, tmp_path):
    baseline_path = write(tmp_path, "feature_snapshot", [{"gender": "F"}])
    reports_path = str(tmp_path / "reports")
    for gender, days in (("F", None), ("M", [date(2025, 1, 20)])):
        rows = [
            _make_log_record(day, f'{{"gender":"{gender}"}}')
            for day in ("2025-01-01", "2025-01-07", "2025-01-14", "2025-01-20")
        ]
        reports_df = jobs.backfill_drift(
            spark,
            write(tmp_path, "prediction_log", rows, gender),
            baseline_path,
            reports_path,
            days,
        )
    statuses = dict(
        reports_df.filter("feature = 'gender'").select("report_day", "status").collect()
    )
    assert statuses == {date(2025, 1, 7): "ok", date(2025, 1, 20): "drift"}


def test_reports_round_trip_through_csv(spark, odd_dir, tmp_path):
    reports_df = read_table(spark, odd_dir, "drift_reports")
    write_reports(reports_df, str(tmp_path))
    assert_same_rows(read_reports(spark, str(tmp_path)), reports_df)


def test_retraining_trigger_uses_only_latest_report(spark, tmp_path, caplog):
    assert tuple(check_retraining(spark, str(tmp_path / "reports")).first()) == (
        None,
        0,
        False,
    )
    assert "no drift report" in caplog.text
    for hour, drifted_count, expected in ((9, 2, False), (10, 3, True), (8, 0, True)):
        report_ts = utc("2025-01-01") + timedelta(hours=hour)
        rows = [
            {
                "report_ts": report_ts,
                "feature": str(i),
                "status": "drift" if i < drifted_count else "ok",
            }
            for i in range(4)
        ]
        write_reports(
            create_small_df(spark, rows, DRIFT_REPORT_TYPES), str(tmp_path / "reports")
        )
        assert (
            check_retraining(spark, str(tmp_path / "reports")).first().should_retrain
            is expected
        )

    manual_report_csv = f"{','.join(DRIFT_REPORT_TYPES)}\n2025-01-01T11:00:00.000000Z,gender,categorical,PSI,0.0,,ok,\n"
    (tmp_path / "reports" / "a.csv").write_text(manual_report_csv)
    assert (
        check_retraining(spark, str(tmp_path / "reports")).first().should_retrain
        is False
    )


@pytest.mark.parametrize(("parsable", "role"), [(4, "categorical"), (5, "numeric")])
def test_numeric_inference_requires_over_80_percent_parsable_strings(
    spark, parsable, role
):
    documents = ['{"x":"junk","x":"1"}'] * parsable + ['{"x":"junk"}']
    log_df = create_small_df(
        spark,
        ({"features_json": document} for document in documents),
        {"features_json": "string"},
    )
    assert [
        (row.string_count, row.role) for row in infer_logged_types(log_df).collect()
    ] == [(parsable + 1, role)]
