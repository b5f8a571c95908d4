"""Tests for ingesting JSON files and daily loads into the clean event table. The malformed JSON is synthetic."""

import json
import random
from collections import Counter
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from ebbwatch.functions.text import WHITE_SPACE
from ebbwatch.jobs import ingest
from ebbwatch.jobs.features import build_features
from ebbwatch.operators.cleaning import clean_events
from ebbwatch.operators.json_events import (
    clean_json_events,
    parse_lines,
    parse_requests,
)
from ebbwatch.operators.predictions import parse_logged_features
from ebbwatch.session import configured
from ebbwatch.sources.tables import create_small_df
from ebbwatch.streaming.events import stream_json
from tests.odd_tables import to_client_payload, generate_edge_case_events, write
from tests.support import (
    Stopped,
    assert_same_rows,
    index_by_key,
    inject_failure_after,
    utc,
)


def _ingest(spark, base_dir, job=ingest.ingest_json):
    job(spark, str(base_dir / "in"), str(base_dir / "events"), str(base_dir / "bad"))
    events, quarantined = (
        spark.read.parquet(str(base_dir / name)).collect() for name in ("events", "bad")
    )
    return sorted((row.file_name, row.user_id) for row in events), sorted(
        (row.file_name, row.line) for row in quarantined
    )


@pytest.mark.parametrize("job", [ingest.ingest_json, stream_json])
def test_ingests_mixed_json_lines_and_array_files(spark, tmp_path, job):
    files = {
        "lines.json": '{"userId":"1"}\n\n[{"userId":2},{"userId":" "}]\r\n{"userId":"cut\n42\n',
        "pretty [1].json": json.dumps([{"userId": "3"}, {"userId": "4"}], indent=2),
        "one per line.json": '\N{BYTE ORDER MARK}\n[\n{"userId":"5"},\n{"userId":"6"}\n]\n',
        "only looks like an array.json": '[{"userId":"cut\n{"userId":"7"}\n[1]',
    }
    (tmp_path / "in").mkdir()
    for name, text in files.items():
        (tmp_path / "in" / name).write_text(text, encoding="utf-8")

    events, quarantined = _ingest(spark, tmp_path, job)
    assert events == [
        *(
            ("lines.json", "1"),
            ("lines.json", "2"),
            ("one per line.json", "5"),
            ("one per line.json", "6"),
        ),
        *(
            ("only looks like an array.json", "7"),
            ("pretty [1].json", "3"),
            ("pretty [1].json", "4"),
        ),
    ]
    assert quarantined == [
        *(("lines.json", "42"), ("lines.json", '{"userId":"cut')),
        *(
            ("only looks like an array.json", "[1]"),
            ("only looks like an array.json", '[{"userId":"cut'),
        ),
    ]
    assert _ingest(spark, tmp_path, job) == (events, quarantined)


def test_array_file_parsing_matches_strict_parser_across_partitions(
    spark, tmp_path, many_partitions
):
    events = [
        {"userId": str(n), "song": '}]"{\\', "more": {"deep": [{}, {"a": "\u2028"}]}}
        for n in range(300)
    ]
    pretty_json = json.dumps(events[:2], indent=1, ensure_ascii=False)
    texts = [
        json.dumps(events).replace('"song"', '\r\n"song"'),
        "[\n]",
        "[\n{},\n]",
        "[{}\n{}]",
        "[{},\n7]",
        "[{}\n]]",
    ]
    texts += {f"[\n{text}\n]" for text in _corrupt_texts([pretty_json[1:-1]], 40)}
    (tmp_path / "in").mkdir()
    for i, text in enumerate(texts):
        (tmp_path / "in" / str(i)).write_bytes(text.encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        ingested, quarantined = _ingest(spark, tmp_path)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")

    parsed_by_file = {str(i): _parse_json_or_none(text) for i, text in enumerate(texts)}
    valid_arrays = {
        name: value
        for name, value in parsed_by_file.items()
        if _object_count(value) is not None
    }
    fields = (
        (name, *field)
        for name in valid_arrays
        for event in valid_arrays[name]
        for field in event.items()
    )
    file_user_pairs = (
        (name, value.strip()) for name, key, value in fields if key.strip() == "userId"
    )
    assert ingested == sorted(pair for pair in file_user_pairs if pair[1])
    assert {
        name for name, _ in quarantined
    } == parsed_by_file.keys() - valid_arrays.keys()


def test_preserves_numeric_literals_and_rejects_injected_end_sentinel(spark):
    numeric_fields = '"userId":10000000.0,"song": 1.50,"sessionId":9007199254740993.0,"status":200.00000000000000001'
    event_json = f'{{{numeric_fields},"length":2e2,"artist":": 1.50, \\"a\\":1.50}}"}}'
    lines = [
        {"line": line}
        for line in (
            event_json,
            '{"userId":"x"}],"end of document":null} junk',
            '{"userId":01.5}',
        )
    ]
    parsed_lines_df = parse_lines(create_small_df(spark, lines, {"line": "string"}))
    parsed_request_df = parse_requests(
        create_small_df(
            spark, [{"body": f'{{"logs":[{event_json}]}}'}], {"body": "string"}
        )
    )
    for parsed_df in (parsed_lines_df, parsed_request_df):
        events_df = clean_json_events(parsed_df)
        [row] = events_df.select(
            "user_id", "song", "session_id", "status", "length", "artist"
        ).collect()
        assert tuple(row) == (
            "10000000.0",
            "1.50",
            9007199254740993,
            None,
            200,
            ': 1.50, "a":1.50}',
        )


def test_missing_input_path_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        _ingest(spark, tmp_path)


def test_duplicate_json_keys_keep_last_value(spark):
    line = (
        '{"userId":"a","ts":1," userId":"b","page":"x","ts":2,"page":null,"Song":"s"}'
    )
    [event] = clean_json_events(
        parse_lines(create_small_df(spark, [{"line": line}], {"line": "string"}))
    ).collect()
    assert (event.user_id, event.ts, event.page, event.song) == ("b", 2, None, None)


def test_trims_literal_and_escaped_whitespace_from_keys_but_not_values(spark):
    key_like_values = ['{" ts ": 1}', '" page" :', 'a", " b": "c', "\\", ' x "']
    lines = [
        json.dumps(
            {f"{space}userId{space * 2}": "u", f"firstName{space}": name, "x ts": 1},
            ensure_ascii=escaped,
        )
        for space in WHITE_SPACE
        for name in key_like_values
        for escaped in (True, False)
    ]
    events_df = clean_json_events(
        parse_lines(
            create_small_df(
                spark, ({"line": line} for line in lines), {"line": "string"}
            )
        )
    )
    actual = Counter(
        (row.user_id, row.first_name, row.ts) for row in events_df.collect()
    )
    assert actual == {
        ("u", name, None): 2 * len(WHITE_SPACE) for name in key_like_values
    }


def test_load_events_parses_records_and_dataframes_like_json(spark):
    records = [
        {"userId": 5, "length": float("nan"), "status": "200"},
        {"userId": None, "length": 1.0, "status": ""},
    ]
    for source in (records, spark.createDataFrame(records)):
        [event] = ingest.load_events(spark, source).collect()
        assert (event.user_id, event.length, event.status) == ("5", None, 200)
    with pytest.raises(TypeError):
        ingest.load_events(spark, ["not an event"])


def _corrupt_texts(texts, count=3000):
    """Yield `count` sampled texts, each with up to two random insertions, deletions, substitutions or truncations."""
    rng = random.Random(3)
    for _ in range(count):
        text = rng.choice(texts)
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *'{}[]",:\\ 0x', "null"])
                + text[pos + rng.choice([0, 0, 1, 1, 999]) :]
            )
        yield text


def _parse_json_or_none(text):
    try:
        return json.loads(text)
    except ValueError:
        return None


def _object_count(value):
    return (
        len(value)
        if isinstance(value, list) and all(isinstance(item, dict) for item in value)
        else None
    )


def test_parse_lines_matches_strict_parser(spark):
    texts = set(
        _corrupt_texts(
            ['{"ts":"b","c":[1,{"d":null}]}', '[{"a":1.5},{"song":{"c":"]"}}]', "[]"]
        )
    )
    parsed_df = parse_lines(
        create_small_df(
            spark,
            ({"id": t, "line": t} for t in texts),
            {"id": "string", "line": "string"},
        )
    )
    for row in parsed_df.selectExpr("id", "array_size(events) as found").collect():
        value = _parse_json_or_none(row.id)
        assert row.found == _object_count(
            [value] if isinstance(value, dict) else value
        ), row.id


def test_parse_requests_matches_strict_parser(spark):
    texts = set(
        _corrupt_texts(
            [
                '{"logs":[{"ts":"b"},{"c":[1]}]}',
                '{"x":["y",{"z":0}],"logs":[{}],"w":"v"}',
            ]
        )
    )
    parsed_df = parse_requests(
        create_small_df(
            spark,
            ({"id": t, "body": t} for t in texts),
            {"id": "string", "body": "string"},
        )
    )
    for row in parsed_df.selectExpr("id", "array_size(events) as found").collect():
        value = _parse_json_or_none(row.id)
        assert row.found == _object_count(
            value.get("logs") if isinstance(value, dict) else None
        ), row.id


def test_parse_logged_features_matches_strict_parser(spark):
    texts = set(
        _corrupt_texts(
            [
                '{"gender":"F","x":["y",{}],"freq_7d":"3","region":NaN,"freq_30d":-Infinity}'
            ]
        )
    )
    log_df = create_small_df(
        spark, ({"features_json": text} for text in texts), {"features_json": "string"}
    )
    for text, row in index_by_key(
        parse_logged_features(log_df, keep=["features_json"]), "features_json"
    ).items():
        value = _parse_json_or_none(text)
        for name in ("gender", "region"):
            expected = value.get(name) if isinstance(value, dict) else None
            assert row[name] == (expected if isinstance(expected, str) else None), text


def test_rerunning_clean_log_overwrites_all_date_partitions(spark, tmp_path):
    events_path = str(tmp_path / "events")
    for day in (1, 2):
        log_path = write(
            tmp_path,
            "activity_log",
            [{"user_id": "u", "ts": day * 86_400_000}, {"user_id": "timeless"}],
        )
        assert ingest.clean_log(spark, log_path, events_path).count() == 2
    partition_dirs = sorted(
        path.name for path in (tmp_path / "events").glob("event_date=*")
    )
    assert partition_dirs == [
        "event_date=1970-01-03",
        "event_date=__HIVE_DEFAULT_PARTITION__",
    ]


def test_merge_loads_is_idempotent_across_failures_reruns_and_rebatching(
    spark, tmp_path, monkeypatch
):
    log_path = write(
        tmp_path, "activity_log", generate_edge_case_events(random.Random(1), 25)
    )
    paths = log_path, str(tmp_path / "events"), str(tmp_path / "ledger")

    assert ingest.merge_loads(spark, *paths, through=date(2025, 8, 1)).count() == 1
    inject_failure_after(monkeypatch, ingest, "add_deliveries")
    with pytest.raises(Stopped):
        ingest.merge_loads(spark, *paths, through=date(2025, 9, 29))
    assert ingest.merge_loads(spark, *paths).count() == 3
    assert ingest.merge_loads(spark, *paths).count() == 0

    expected_df = ingest.read_events(spark, log_path)
    assert_same_rows(
        spark.read.parquet(paths[1]).select(*expected_df.columns), expected_df
    )


def test_bulk_daily_and_streamed_events_share_one_table(spark, tmp_path):
    rng = random.Random(7)
    events_path = str(tmp_path / "events")
    cutoff = utc("2025-09-30")
    batch_events = generate_edge_case_events(rng, 30)
    streamed_events = [
        {**event, "length": 1.0, "load_date": None}
        for event in generate_edge_case_events(rng, 9)
    ]
    log_path = write(tmp_path, "activity_log", batch_events)
    combined_log_path = write(
        tmp_path, "activity_log", batch_events + streamed_events, "all"
    )
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "late.json").write_text(
        "\n".join(json.dumps(to_client_payload(event)) for event in streamed_events)
    )

    bulk_row_count = ingest.clean_log(
        spark, log_path, events_path, loaded_before=date(2025, 9, 30)
    ).count()
    assert ingest.merge_loads(spark, log_path, events_path).count() == 2
    assert 0 < bulk_row_count < ingest.read_events(spark, events_path).count()
    stream_json(spark, str(tmp_path / "in"), events_path, str(tmp_path / "bad"))
    assert ingest.merge_loads(spark, log_path, events_path).count() == 0

    expected_df = ingest.read_events(spark, combined_log_path)
    assert_same_rows(
        ingest.read_events(spark, events_path).select(*expected_df.columns), expected_df
    )
    assert_same_rows(
        *(
            build_features(spark, path, f"{path}-features", cutoff)
            for path in (events_path, combined_log_path)
        )
    )


@pytest.mark.parametrize(
    ("day", "expected_hints"),
    [("id div 40", []), ("id % 40", ["rebalance"])],
    ids=["in time order", "scattered"],
)
def test_bulk_load_is_rebalanced_only_when_not_clustered_by_date(
    spark, tmp_path, monkeypatch, day, expected_hints
):
    log_path = str(tmp_path / "log")
    events_path = str(tmp_path / "events")
    columns = (
        "string(id % 7) as user_id",
        f"nullif({day}, 3) * 86400000 as ts",
        "date'1970-03-01' as load_date",
    )
    spark.range(0, 1600, 1, 20).selectExpr(*columns).write.parquet(log_path)
    raw_df = spark.read.parquet(log_path)
    hints, original_hint = [], type(raw_df).hint
    monkeypatch.setattr(
        type(raw_df),
        "hint",
        lambda df, name, *args: hints.append(name) or original_hint(df, name, *args),
    )
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)

    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        stored_df = ingest.clean_log(spark, log_path, events_path)
    assert hints == expected_hints and len(stored_df.inputFiles()) == 40
    assert_same_rows(stored_df, clean_events(raw_df))
