"""Tests for features and labels, using a small log with hand-computed expected values."""

import logging
import math
import random
import re
from datetime import date

import pytest
from pyspark.sql.functions import lit

from ebbwatch.jobs import features as jobs
from ebbwatch.jobs.ingest import clean_log, read_events
from ebbwatch.jobs.monitoring import read_baseline
from ebbwatch.jobs.scoring import score_features
from ebbwatch.jobs.training import read_labelled
from ebbwatch.operators import levels
from ebbwatch.operators.cleaning import clean_events
from ebbwatch.operators.features import compute_feature_block, compute_feature_matrix
from ebbwatch.operators.history import filter_events_until, build_history
from ebbwatch.operators.labels import (
    churn_labels,
    compute_label_windows,
    month_cutoff_day,
)
from ebbwatch.operators.studies import compute_log_coverage
from ebbwatch.schema import FEATURE_TYPES, FEATURES
from tests.odd_tables import generate_edge_case_events, write
from tests.support import (
    assert_same_rows,
    index_by_key,
    get_partition_filter,
    millis,
    get_physical_plan,
    capture_checkpoint_plans,
    make_activity_log,
    utc,
)

CUTOFF = utc("2018-10-31")
SMALL_LOG = [
    {
        **dict(
            zip(
                ("user_id", "session_id", "page", "song", "artist", "length", "level"),
                values,
            )
        ),
        "ts": millis(f"2018-{time}"),
        "registration": millis("2018-08-15T12:00") if values[0] == "A" else None,
    }
    for time, *values in [
        ("10-01T10:00", "A", 1, "NextSong", "s1", "a1", 120.0, "free"),
        ("10-01T10:30", "A", 1, "NextSong", "s2", "a1", 180.0, "free"),
        ("10-13T21:00", "A", 2, "NextSong", "s1", "a1", 120.0, "paid"),
        ("10-24T00:00", "A", 3, "Home", None, None, None, "free"),
        ("10-28T23:50", "A", 4, "NextSong", "s3", "a2", 180.0, "paid"),
        ("10-29T00:10", "A", 4, "Home", None, None, None, None),
        ("10-31T09:00", "A", 5, "Home", None, None, None, "free"),
        ("11-02T00:00", "A", 6, "Home", None, None, None, "free"),
        ("10-10T12:00", "B", 7, "Home", None, None, None, "free"),
        ("11-01T15:00", "B", 8, "Home", None, None, None, "free"),
        ("11-20T08:00", "C", 9, "Home", None, None, None, "free"),
    ]
]
# Expected values for each feature as (user A, user B).
EXPECTED = {
    **dict.fromkeys(["gender", "region", "device"], (None, None)),
    "tenure_days": (76, None),
    "signup_cohort": ("2018-08", None),
    "account_age_group": ("1–3m", "unknown"),
    "recency_days": (1, 20),
    "freq_7d": (2, 0),
    "freq_30d": (4, 1),
    "freq_90d": (4, 1),
    "active_days_ratio": (5 / 31, 1 / 31),
    "longest_gap_days": (12, 31),
    "weekend_ratio": (0.5, 0),
    "night_ratio": (0.75, 0),
    "weekly_mean": (4 / 3, 1),
    "weekly_std": (math.sqrt(1 / 3), 0),
    "weekly_var": (1 / 3, 0),
    "activity_slope": (0.5, 0),
    "momentum_ratio": (1.5, 1),
    "total_sessions": (4, 1),
    "avg_session_len_min": (12.5, 0),
    "std_session_len_min": (15, 0),
    "total_play_time_min": (10, 0),
    "sessions_per_active_day": (0.8, 1),
    "unique_pages": (2, 1),
    "unique_songs": (3, 0),
    "unique_artists": (2, 0),
    "diversity_ratio": (0.75, 0),
    "current_level": ("paid", "free"),
    "level_changes": (3, 0),
    "time_as_paid_days": (16, 0),
    "engagement_ratio": (24.8, 31),
    "diversity_per_session": (0.75, 0),
    "session_len_change_pct": (0, 0),
}


def test_features_match_hand_computed_values(spark):
    features_df = compute_feature_matrix(
        build_history(clean_events(make_activity_log(spark, SMALL_LOG)), CUTOFF)
    )
    assert dict(features_df.dtypes) == {"user_id": "string", **FEATURE_TYPES}
    features_by_user = index_by_key(features_df, "user_id")
    assert set(features_by_user) == {"A", "B"}
    for name in FEATURES:
        assert (
            features_by_user["A"][name],
            features_by_user["B"][name],
        ) == pytest.approx(EXPECTED[name]), name


def test_windows_and_labels_match_hand_computed_values(spark):
    events_df = clean_events(make_activity_log(spark, SMALL_LOG))
    assert tuple(compute_label_windows(events_df).first())[2:] == (
        date(2018, 10, 31),
        date(2018, 11, 1),
        date(2018, 12, 1),
        True,
    )
    assert compute_label_windows(events_df, target_days=20).first().incomplete is False
    assert dict(churn_labels(events_df, CUTOFF).collect()) == {"A": 0, "B": 1, "C": 0}


@pytest.mark.parametrize(
    ("last_day", "cutoff_day"),
    [
        ("2018-11-24", "2018-09-30"),
        ("2018-11-30", "2018-10-31"),
        ("2024-02-29", "2024-01-31"),
        ("2025-01-01", "2024-11-30"),
    ],
)
def test_month_cutoff(spark, last_day, cutoff_day):
    assert (
        str(
            spark.range(1)
            .select(month_cutoff_day(lit(last_day).cast("date")))
            .first()[0]
        )
        == cutoff_day
    )


def test_features_ignore_post_cutoff_events_and_row_order(spark, many_partitions):
    rng, cutoff = random.Random(2), utc("2025-08-31")
    events = generate_edge_case_events(rng, 400)
    events_until_cutoff = [
        event
        for event in events
        if event["ts"] is not None and event["ts"] <= millis("2025-08-31")
    ]
    rng.shuffle(events_until_cutoff)
    log_dfs = make_activity_log(spark, events), make_activity_log(
        spark, events_until_cutoff
    ).repartition(5)
    assert_same_rows(
        *(
            compute_feature_matrix(build_history(clean_events(df), cutoff))
            for df in log_dfs
        )
    )


def test_labelling_warns_on_incomplete_window_and_logs_class_counts(
    spark, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "ebbwatch"):
        jobs.label_users(
            spark, write(tmp_path, "activity_log", SMALL_LOG), str(tmp_path / "labels")
        )
    assert "runs to 2018-12-01, but the log ends on 2018-11-20" in caplog.text
    assert "1 users as churned and 2 as retained" in caplog.text


def test_labelling_accepts_explicit_cutoff(spark, tmp_path):
    paths = write(tmp_path, "activity_log", SMALL_LOG), str(tmp_path / "labels")
    assert dict(
        jobs.label_users(spark, *paths, cutoff=date(2018, 11, 1)).collect()
    ) == {"A": 1, "B": 1, "C": 0}


def test_handles_log_with_only_null_timestamps(spark, tmp_path):
    log_path = write(tmp_path, "activity_log", [{"user_id": "timeless"}])
    assert jobs.build_features(spark, log_path, str(tmp_path / "features")).count() == 0
    assert dict(
        jobs.label_users(spark, log_path, str(tmp_path / "labels")).collect()
    ) == {"timeless": 0}
    assert set(compute_label_windows(read_events(spark, log_path)).first()) == {None}
    assert tuple(compute_log_coverage(read_events(spark, log_path)).first()) == (
        None,
        None,
        None,
        None,
        1,
        1,
        0,
        0,
    )


def test_backfill_overwrites_only_requested_cutoff_partition(spark, tmp_path):
    table_path = str(tmp_path / "sets")
    earlier_cutoff = utc("2018-10-11")
    jobs.backfill_training_sets(
        spark,
        write(tmp_path, "activity_log", SMALL_LOG),
        table_path,
        [earlier_cutoff, CUTOFF],
    )
    user_a_log_path = write(tmp_path, "activity_log", SMALL_LOG[:8], "only_a.parquet")
    backfilled_df = jobs.backfill_training_sets(
        spark, user_a_log_path, table_path, [CUTOFF]
    )
    assert set(index_by_key(backfilled_df, "cutoff", "user_id")) == {
        (earlier_cutoff, "A"),
        (earlier_cutoff, "B"),
        (CUTOFF, "A"),
    }
    assert (tmp_path / "sets" / "cutoff=2018-10-31 00%3A00%3A00").exists()


def test_late_events_upsert_only_affected_users_idempotently(spark, odd_dir, tmp_path):
    initial_events = [{**event, "load_date": date(2018, 10, 1)} for event in SMALL_LOG]
    late_events = [
        {**SMALL_LOG[8], "user_id": user_id, "load_date": date(2018, 11, 5)}
        for user_id in ("B", "D")
    ]
    paths = write(tmp_path, "activity_log", initial_events + late_events), str(
        tmp_path / "features"
    )
    jobs.start_feature_table(spark, *paths, CUTOFF, date(2018, 11, 1))

    updated_df = jobs.apply_late_events(spark, *paths, CUTOFF, date(2018, 11, 1))
    metadata_by_user = {
        row.user_id: (row.late_events, row.is_new) for row in updated_df.collect()
    }
    assert metadata_by_user == {"A": (0, False), "B": (1, False), "D": (1, True)}
    [changes_path] = (tmp_path / "features").glob("*-changes")
    assert spark.read.parquet(str(changes_path)).count() == 2
    assert_same_rows(
        jobs.apply_late_events(spark, *paths, CUTOFF, date(2018, 11, 1)), updated_df
    )

    scores_df = score_features(spark, paths[1], odd_dir, str(tmp_path / "scores"))
    assert (
        scores_df.columns == ["user_id", *FEATURES, "churn_proba", "churn_pred"]
        and scores_df.count() == 3
    )
    labels_path = write(tmp_path, "churn_labels", [{"user_id": "D", "churn": 1}])
    assert (
        read_labelled(spark, paths[1], labels_path).count() == 1
        and read_baseline(spark, None, paths[1]).count() == 3
    )


def test_feature_plan_has_three_scans_with_cutoff_pushdown_and_no_python_udfs(
    spark, tiny_dir, monkeypatch
):
    events_df = read_events(spark, f"{tiny_dir}/activity_log.parquet")
    checkpoint_plans = capture_checkpoint_plans(monkeypatch, events_df)
    plan = get_physical_plan(
        compute_feature_matrix(build_history(events_df, CUTOFF, date(2018, 10, 1)))
    ) + "".join(checkpoint_plans)
    assert (
        len(re.findall(r"\) Scan parquet", plan))
        == plan.count(f"LessThanOrEqual(ts,{millis('2018-10-31')})")
        == 3
    )
    assert not any(
        node in plan for node in ("Python", "Cartesian", "NestedLoop", "first_name")
    )


def _max_shuffle_rows(df):
    """Collect the DataFrame and return the maximum number of rows written by any single shuffle."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    row_counts = []
    while stack:
        node = stack.pop()
        children = node.children()
        stack += (
            [node.plan()]
            if "QueryStage" in node.nodeName()
            else map(children.apply, range(children.size()))
        )
        row_counts += (
            [node.metrics().apply("shuffleRecordsWritten").value()]
            if node.nodeName() == "Exchange"
            else []
        )
    return max(row_counts)


def test_level_summary_shuffles_events_only_for_hours_with_multiple_levels(
    spark, monkeypatch
):
    events_df = spark.range(0, 100 * 3600, 10, 2).selectExpr(
        *(
            "'u' as user_id",
            "timestamp_seconds(id) as ts_dt",
            "1 as session_id",
            "1 as item_in_session",
        ),
        "if(id = 5000 or id >= 36000, 'paid', 'free') as level",
    )
    summary_df = levels.summarise_levels(events_df, ["user_id"])
    assert _max_shuffle_rows(summary_df) == 360 and tuple(summary_df.first()) == (
        "u",
        "free",
        "paid",
        3,
    )
    monkeypatch.setattr(levels, "BITMAP_WORDS", 1)
    assert_same_rows(levels.summarise_levels(events_df, ["user_id"]), summary_df)


def test_feature_block_prunes_unused_columns(spark, tiny_dir):
    plan = get_physical_plan(
        compute_feature_block(
            build_history(
                read_events(spark, f"{tiny_dir}/activity_log.parquet"), CUTOFF
            ),
            "account",
        )
    )
    assert not any(column in plan for column in ("song", "user_agent", "registration"))


def test_cutoff_prunes_later_event_partitions(spark, tmp_path):
    clean_log(
        spark, write(tmp_path, "activity_log", SMALL_LOG), str(tmp_path / "events")
    )
    filtered_df = filter_events_until(
        read_events(spark, str(tmp_path / "events")), CUTOFF
    )
    assert (
        "<= 2018-10-31" in get_partition_filter(filtered_df)
        and filtered_df.count() == 7
    )
