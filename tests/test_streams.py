"""Check that streams with restarts and incremental input produce the same result as one run over all input."""

import json
import random
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ebbwatch.plans import serving_sql, streams_sql
from ebbwatch.sources.keyed_table import KeyedTable
from ebbwatch.sources.prediction_log import read_predictions
from ebbwatch.sources.tables import create_small_df
from ebbwatch.streaming import events, predictions
from tests.odd_tables import write
from tests.support import (
    assert_same_rows,
    index_by_key,
    millis,
    get_physical_plan,
    run_duckdb_query,
    inject_failure_after,
)


def _run_stream_with_restart(odd_dir, table_name, input_dir, run_stream):
    """Stream a table's rows in random order, in two halves. The first run must fail before its micro-batch commits."""
    rows = pq.read_table(f"{odd_dir}/{table_name}.parquet").to_pylist()
    random.Random(4).shuffle(rows)
    write(input_dir, table_name, rows[: len(rows) // 2], "first.parquet")
    with pytest.raises(StreamingQueryException, match="Stopped"):
        run_stream()
    write(input_dir, table_name, rows[len(rows) // 2 :], "second.parquet")
    run_stream()


@pytest.mark.parametrize(
    ("table", "stream", "result", "statement"),
    [
        (
            "activity_log",
            events.stream_sessions,
            events.session_table,
            streams_sql.STREAM_SESSIONS,
        ),
        (
            "activity_log",
            events.stream_accounts,
            events.account_table,
            streams_sql.STREAM_ACCOUNT_STATE,
        ),
        (
            "prediction_log",
            predictions.stream_latest_scores,
            predictions.score_table,
            streams_sql.STREAM_LATEST_SCORES,
        ),
    ],
    ids=["sessions", "accounts", "scores"],
)
def test_upsert_streams_resume_after_failure(
    spark, odd_dir, tmp_path, monkeypatch, table, stream, result, statement
):
    inject_failure_after(monkeypatch, KeyedTable, "upsert")
    _run_stream_with_restart(
        odd_dir,
        table,
        tmp_path / "in",
        lambda: stream(spark, str(tmp_path / "in"), str(tmp_path / "out")),
    )
    assert_same_rows(
        result(spark, str(tmp_path / "out")).read(),
        run_duckdb_query(odd_dir, statement),
    )


def test_category_drift_resumes_after_failure(spark, odd_dir, tmp_path, monkeypatch):
    paths = (
        str(tmp_path / "in"),
        f"{odd_dir}/feature_snapshot.parquet",
        str(tmp_path / "out"),
    )
    inject_failure_after(monkeypatch, KeyedTable, "upsert")
    _run_stream_with_restart(
        odd_dir,
        "prediction_log",
        tmp_path / "in",
        lambda: predictions.stream_category_drift(spark, *paths),
    )
    table = predictions.category_drift_table(spark, paths[2])
    assert_same_rows(
        table.read(), run_duckdb_query(odd_dir, streams_sql.STREAM_CATEGORY_DRIFT)
    )


def test_request_scoring_resumes_after_failure(spark, odd_dir, tmp_path, monkeypatch):
    paths = (
        str(tmp_path / "in"),
        odd_dir,
        str(tmp_path / "log"),
        str(tmp_path / "rejected"),
    )
    inject_failure_after(monkeypatch, predictions, "log_request_scores")
    _run_stream_with_restart(
        odd_dir,
        "score_requests",
        tmp_path / "in",
        lambda: predictions.stream_requests(spark, *paths),
    )
    expected = index_by_key(
        run_duckdb_query(odd_dir, serving_sql.SCORE_REQUEST_LOGS),
        "request_id",
        "user_id",
    )
    assert set(
        index_by_key(read_predictions(spark, paths[2]), "request_id", "user_id")
    ) == set(expected)
    assert spark.read.parquet(paths[3]).count() == 13


def test_json_ingestion_resumes_after_failure(spark, tmp_path, monkeypatch):
    paths = [str(tmp_path / name) for name in ("in", "events", "quarantine")]
    line = json.dumps({"userId": "u", "ts": millis("2025-01-01")})
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.json").write_text(f"{line}\n{line}\n{line[:9]}\n")
    inject_failure_after(monkeypatch, events, "add_deliveries")
    with pytest.raises(StreamingQueryException, match="Stopped"):
        events.stream_json(spark, *paths)
    (tmp_path / "in" / "b.json").write_text(line)
    events.stream_json(spark, *paths)

    ingested_rows = sorted(
        (row.file_name, str(row.event_date))
        for row in spark.read.parquet(paths[1]).collect()
    )
    assert ingested_rows == [
        ("a.json", "2025-01-01"),
        ("a.json", "2025-01-01"),
        ("b.json", "2025-01-01"),
    ]
    assert [
        (row.file_name, row.line) for row in spark.read.parquet(paths[2]).collect()
    ] == [("a.json", line[:9])]


def test_late_event_can_add_two_level_changes(spark, tmp_path):
    def ingest_events(file_name, *level_events):
        rows = [
            {"user_id": "u", "ts": millis(event_time), "level": level}
            for event_time, level in level_events
        ]
        write(tmp_path / "in", "activity_log", rows, file_name)
        events.stream_accounts(spark, str(tmp_path / "in"), str(tmp_path / "out"))
        return tuple(events.account_table(spark, str(tmp_path / "out")).read().first())[
            2:
        ]

    assert ingest_events(
        "first", ("2025-01-01", "free"), ("2025-01-03", "free"), ("2025-03-01", None)
    ) == ("free", 0, 0)
    assert ingest_events("late", ("2025-01-02", "paid")) == ("free", 2, 1)


def test_stream_in_follow_mode_processes_new_files(spark, tmp_path):
    def add_input_file(file_name):
        write(
            tmp_path / "written",
            "activity_log",
            [{"user_id": "u", "session_id": 1, "ts": 0}],
            file_name,
        )
        (tmp_path / "in" / file_name).hardlink_to(tmp_path / "written" / file_name)

    (tmp_path / "in").mkdir()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            events.stream_sessions,
            spark,
            str(tmp_path / "in"),
            str(tmp_path / "out"),
            follow=True,
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            for expected_count, file_name in enumerate(["first", "second"], 1):
                add_input_file(file_name)
                # The first call may return based on a directory listing that started before the file was added.
                query.processAllAvailable()
                query.processAllAvailable()
                assert (
                    events.session_table(spark, str(tmp_path / "out"))
                    .read()
                    .first()
                    .event_count
                    == expected_count
                )
        finally:
            query.stop()
    future.result()


def test_keyed_table_compacts_changes_and_ignores_incomplete_or_replayed_writes(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_pending=2)

    def upsert(revision, **values):
        rows = [{"key": key, "value": value} for key, value in values.items()]
        table.upsert(
            create_small_df(spark, rows, {"key": "string", "value": "bigint"}), revision
        )
        return dict(table.read().collect())

    assert not table.exists()
    assert upsert(0, a=1, b=1) == {"a": 1, "b": 1}
    (tmp_path / "revision-000000001-changes").mkdir()
    assert upsert(1, b=2, c=2) == {"a": 1, "b": 2, "c": 2}
    assert upsert(2, b=None) == upsert(1, b=9) == {"a": 1, "b": None, "c": 2}
    assert upsert(3, d=4) == {"a": 1, "b": None, "c": 2, "d": 4}
    assert spark.read.parquet(str(tmp_path / "revision-000000003-whole")).count() == 4


def test_small_upserts_avoid_full_table_rewrites_and_scans(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_pending=2)
    table.replace(
        spark.range(0, 100_000, 1, 1).selectExpr("id as key", "xxhash64(id) as value")
    )
    for value in range(7):
        table.upsert(spark.sql(f"select {value % 4}L as key, {value}L as value"))
    assert (
        len(list(tmp_path.glob("*-whole"))) == 1
        and len(list(tmp_path.glob("*-since1"))) == 3
    )
    matched_df = table.read_matching(spark.range(4).toDF("key"))
    assert dict(matched_df.collect()) == {
        0: 4,
        1: 5,
        2: 6,
        3: 3,
    } and "In(key, [0,1,2,3])" in get_physical_plan(matched_df)
    assert table.read_matching(spark.range(5000).toDF("key")).count() == 5000


def test_account_summary_partitions_scale_with_history_size(
    spark, tmp_path, monkeypatch
):
    partition_counts = []
    summarise = events._week_summaries
    original_conf = spark.conf.getAll
    monkeypatch.setattr(events, "HISTORY_TASK_BYTES", 1024)
    monkeypatch.setattr(
        events,
        "_week_summaries",
        lambda df: partition_counts.append(df.rdd.getNumPartitions()) or summarise(df),
    )
    rows = [
        {"user_id": "u", "ts": i * 7919, "level": ("free", "paid")[i // 1000 % 2]}
        for i in range(3000)
    ]
    write(tmp_path / "in", "activity_log", rows, "first")
    events.stream_accounts(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    write(tmp_path / "in", "activity_log", [{"user_id": "timeless"}], "second")
    events.stream_accounts(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert [
        row[2:]
        for row in events.account_table(spark, str(tmp_path / "out")).read().collect()
    ] == [("free", 2, 1)]
    assert partition_counts[0] >= 8 and spark.conf.getAll == original_conf
