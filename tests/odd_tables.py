"""Small synthetic test tables covering nulls, ties, duplicates and boundary values."""

import json
import math
import random
from collections.abc import Iterable, Mapping
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ebbwatch import schema
from tests.support import millis, utc

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
TABLE_TYPES = {
    "activity_log": schema.ACTIVITY_LOG_TYPES,
    "log_lines": {"file_name": "string", "line_no": "bigint", "line": "string"},
    "score_requests": schema.REQUEST_TYPES,
    "prediction_log": schema.PREDICTION_LOG_TYPES,
    "feature_snapshot": {"user_id": "string", **schema.FEATURE_TYPES},
    "churn_labels": {"user_id": "string", "churn": "bigint"},
    "holdout_scores": {
        "user_id": "string",
        "version": "bigint",
        "churn_proba": "double",
    },
    "training_runs": schema.RUN_TYPES,
    "model_versions": schema.VERSION_TYPES,
    "model_terms": schema.TERM_TYPES,
    "drift_reports": schema.DRIFT_REPORT_TYPES,
}

# The last two values sort differently by code point than by UTF-16 code unit.
EDGE_CASE_CATEGORIES = [
    None,
    "",
    "a",
    "A",
    "a ",
    "__NA__",
    "it's",
    "\N{REPLACEMENT CHARACTER}",
    "\N{SAXOPHONE}",
]
BOUNDARY_TIMESTAMPS = [
    *(
        "2025-06-30T00:00:00",
        "2025-07-02T00:00:00",
        "2025-07-31T00:00:00",
        "2025-08-31T00:00:00",
    ),
    *(
        "2025-09-21T23:59:59.999",
        "2025-09-22T00:00:00",
        "2025-09-23T00:00:00",
        "2025-09-27T06:00:00",
    ),
    *(
        "2025-09-27T20:00:00",
        "2025-09-30T00:00:00",
        "2025-09-30T00:00:00.001",
        "2025-10-01T23:59:59.999",
    ),
]


def write(
    output_dir: Path,
    table_name: str,
    rows: Iterable[Mapping],
    file_name: str | None = None,
) -> str:
    """Write rows to a single Parquet file using the schema of ``table_name`` and return its path."""
    arrow_schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in TABLE_TYPES[table_name].items()
        }
    )
    output_dir.mkdir(parents=True, exist_ok=True)
    path = output_dir / (file_name or f"{table_name}.parquet")
    pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema), path)
    return str(path)


def generate_edge_case_events(rng: random.Random, count: int) -> list[dict]:
    """Generate raw events, skewed so that one user accounts for about a third of them."""
    choice, events = rng.choice, []
    for _ in range(count):
        random_ts = millis("2025-06-03") + rng.randrange(125 * 24 * 4) * 900_000
        events.append(
            {
                "ts": choice(
                    [random_ts] * 6
                    + [millis(choice(BOUNDARY_TIMESTAMPS))] * 3
                    + [choice([None, 2**62, -(2**62)])]
                ),
                "user_id": choice(
                    [
                        "busy",
                        " busy\t",
                        *[f"u{rng.randrange(40)}"] * 3,
                        choice([None, "", "\xa0", "U1"]),
                    ]
                ),
                "session_id": choice([None, -1, 2**62, *[rng.randrange(12)] * 5]),
                "item_in_session": choice([None, 0, 1, 2]),
                "page": choice(
                    [
                        "NextSong",
                        "NextSong",
                        " NextSong\n",
                        "nextsong",
                        "Home",
                        "",
                        None,
                    ]
                ),
                "auth": choice(["Signed In", " Signed In", None]),
                "status": choice([200, 200, 0, 404, None]),
                "level": choice(
                    ["free", "paid", " PAID\N{IDEOGRAPHIC SPACE}", "trial", "", None]
                ),
                "gender": choice(["f", "F ", "M", "", "ß", None]),
                "registration": choice(
                    [
                        None,
                        None,
                        2**62,
                        millis(choice(BOUNDARY_TIMESTAMPS)),
                        random_ts - rng.randrange(10**11),
                    ]
                ),
                "first_name": choice([" Ana ", None]),
                "last_name": None,
                "location": choice(
                    [
                        "Reno, NV",
                        "Reno,, nevada ,x",
                        " , ",
                        "Oslo",
                        "A, tx",
                        "B,CA-OH",
                        ",ZQ,ZQ",
                        "",
                        None,
                    ]
                ),
                "user_agent": choice(
                    [
                        "iPhone like MAC OS X CriOS/1",
                        "kiosk",
                        "Android Tablet Edg/",
                        "iPad",
                        " ",
                        None,
                    ]
                ),
                "artist": choice(EDGE_CASE_CATEGORIES),
                "song": choice(EDGE_CASE_CATEGORIES),
                "length": choice([None, math.nan, math.inf, 0.0, -5.0, 181.25, 240.5]),
                "load_date": date(2025, 9, 30) + timedelta(choice([-60, -1, 0, 9])),
            }
        )
    return events


def _generate_activity_log(rng: random.Random) -> list[dict]:
    early_load_date = date(2025, 6, 1)
    late_load_date = date(2025, 11, 3)
    special_cases = [
        {"user_id": "timeless", "load_date": early_load_date},
        {
            "user_id": "sessionless",
            "ts": millis("2025-08-01T10:00"),
            "load_date": early_load_date,
        },
        {
            "user_id": "earliest-but-late",
            "ts": millis("2025-05-29T23:00"),
            "session_id": 1,
            "load_date": late_load_date,
        },
        {
            "user_id": "just-retained",
            "ts": millis("2025-09-01"),
            "session_id": 1,
            "load_date": early_load_date,
        },
        {
            "user_id": "just-retained",
            "ts": millis("2025-10-02"),
            "session_id": 1,
            "load_date": late_load_date,
        },
        {
            "user_id": "newcomer",
            "ts": millis("2025-10-31T08:00"),
            "registration": millis("2025-10-30"),
            "load_date": late_load_date,
        },
    ]
    events = generate_edge_case_events(rng, 500)
    return events + special_cases + events[:20] + [events[0]] * 30


def to_client_payload(event: Mapping) -> dict:
    """Rename an event's fields to the JSON keys that clients send, dropping ``load_date``."""
    return {
        schema.JSON_KEYS.get(name, name): value
        for name, value in event.items()
        if name != "load_date"
    }


def _generate_json_events(rng: random.Random, count: int) -> list[dict]:
    events = [
        to_client_payload(event) for event in generate_edge_case_events(rng, count)
    ]
    for event in events:
        event["length"] = rng.choice([None, 200.5, " 1e2 ", "NaN", "3d", True])
        event["status"] = rng.choice([200, "2e2", "+404", 200.0, 200.5, "n/a", [200]])
        event["userId"] = rng.choice([event["userId"]] * 5 + [77])
        if rng.random() < 0.2:
            event[" ts\t"] = rng.choice([str(event.pop("ts")), "2025-09-01T00:00:00Z"])
        if rng.random() < 0.2:
            event.update(UserId="wrong case", player={"ts": 1, "tags": [None]})
    return events


def _generate_log_lines(rng: random.Random) -> list[dict]:
    events = _generate_json_events(rng, 120)
    valid_line = json.dumps(events[0])
    edge_cases = [
        "",
        " \t",
        "null",
        "7",
        '"text"',
        "[1,2]",
        f"[{valid_line},null]",
        f"[{valid_line},[]]",
        valid_line[:40],
        valid_line + "x",
    ]
    edge_cases += [
        valid_line + valid_line,
        f"{valid_line},{valid_line}",
        f"{valid_line},{valid_line}]",
        "{'userId':'1'}",
        "[]",
        "{}",
        "[{}]",
    ]
    lines = [
        *map(json.dumps, events[:100]),
        json.dumps(events[100:]),
        f"  {valid_line} ",
        valid_line,
        *edge_cases,
    ]
    file_names = [
        "a.json",
        "A.json",
        "001",
        "with space+%41=.json",
        "_hidden/like.json",
        "",
    ]
    return [
        {"file_name": rng.choice(file_names), "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, 1)
    ]


def _generate_score_requests(rng: random.Random) -> list[dict]:
    bodies = [
        json.dumps({"logs": _generate_json_events(rng, size)})
        for size in (0, 1, 1, 3, 8, 20, 60)
    ]
    bodies += [
        bodies[-1],
        json.dumps(
            {"caller": {"logs": 1}, "logs": _generate_json_events(rng, 9)}, indent=1
        ),
    ]
    bodies += [
        None,
        "",
        "null",
        "[]",
        "{}",
        '{"logs":null}',
        '{"logs":{}}',
        '{"Logs":[]}',
        '{"logs":"[]"}',
    ]
    bodies += [
        '{"logs":[{},7]}',
        '{"logs":[null]}',
        '{"logs":[{}]}',
        bodies[4][:-1],
        bodies[4] + "}",
    ]
    return [
        {
            "request_id": f"r{i}",
            "received_at": utc("2025-09-25T13:30:00.000007") + timedelta(i),
            "body": body,
        }
        for i, body in enumerate(bodies)
    ]


def generate_edge_case_features(rng: random.Random) -> dict:
    """Generate one user's features, including one constant column and two that are always missing."""
    generators = {
        "string": lambda: rng.choice(EDGE_CASE_CATEGORIES),
        "bigint": lambda: rng.choice(
            [None, 0, 0, 1, rng.randrange(-3, 9), rng.randrange(500)]
        ),
        "double": lambda: rng.choice(
            [
                None,
                math.nan,
                -math.inf,
                -0.0,
                0.0,
                0.5,
                rng.random(),
                rng.expovariate(0.01),
            ]
        ),
    }
    features = {
        name: generators[dtype]() for name, dtype in schema.FEATURE_TYPES.items()
    }
    return {
        **features,
        "session_len_change_pct": 0.25,
        "weekly_var": math.nan,
        "signup_cohort": None,
    }


def _generate_prediction_log(rng: random.Random) -> list[dict]:
    rows = []
    for request_index in range(60):
        day = rng.choice(
            [
                "2025-09-02",
                "2025-09-29",
                "2025-09-30",
                "2025-10-27",
                "2025-10-28",
                "2025-11-03",
            ]
        )
        for user_id in rng.sample(
            ["busy", " busy", "timeless", *(f"u{i}" for i in range(30))], 3
        ):
            features = {
                name: value
                for name, value in generate_edge_case_features(rng).items()
                if rng.random() < 0.9
            }
            features.update(
                freq_7d=rng.choice([" 12 ", "9d", "nan", 40, 41, True]),
                gender=rng.choice([math.nan, 1, "a"]),
            )
            features.update(
                build=rng.choice(["1", "2", "3-beta"]), nested={"region": "inner"}
            )
            features.pop("night_ratio", None)
            features_json = json.dumps(features)
            rows.append(
                {
                    "timestamp_utc": utc(day if request_index else "2025-08-01"),
                    "request_id": f"p{request_index}",
                    "model_name": "churn_model",
                    "model_stage": rng.choice(
                        ["Production", "Production", "production"]
                    ),
                    "model_version": rng.choice(["", "2"]),
                    "model_uri": "models:/churn_model/Production",
                    "user_id": user_id,
                    "churn_probability": rng.choice(
                        [None, math.nan, 0.5, 0.25, rng.random()]
                    ),
                    "churn_label": rng.choice([0, 0, 1, 2, None]),
                    "features_json": rng.choice(
                        [features_json] * 12
                        + [None, features_json[:-9], "[]", features_json + "]"]
                    ),
                }
            )
    return rows[2:] + rows[10:25]


def _generate_model_terms(rng: random.Random) -> list[dict]:
    inputs = [
        ("intercept", None),
        ("retired_feature", None),
        ("freq_7d", None),
        ("weekly_mean", None),
    ]
    inputs += [
        ("gender", ""),
        ("gender", "F"),
        ("region", "it's"),
        ("current_level", "paid"),
        ("signup_cohort", "a"),
    ]
    return [
        {
            "version": version,
            "feature": feature,
            "category": category,
            "fill": float(rng.randrange(2)),
            "center": rng.random(),
            "spread": rng.choice([0.0, 1.0, 2.5]),
            "weight": rng.uniform(-2, 2),
        }
        for version in (1, 2, 3)
        for feature, category in inputs
    ]


def write_edge_case_tables(output_dir: Path, seed: int = 5) -> None:
    """Generate all edge-case tables and write them to ``output_dir``."""
    rng = random.Random(seed)
    user_ids = [f"u{i}" for i in range(70)]
    start = utc("2025-06-01")
    metric_values = [None, math.nan, 0.7, 0.9, 0.9]
    scores = [
        {
            "user_id": user_id,
            "version": version,
            "churn_proba": rng.choice([None, math.nan, 0.5, 0.1, rng.random()]),
        }
        for version, holdout_ids in (
            (1, user_ids[5:9]),
            (2, user_ids[:50]),
            (3, user_ids[20:]),
        )
        for user_id in holdout_ids
    ]
    labels = [
        {"user_id": user_id, "churn": int(i > 8 and rng.random() < 0.3)}
        for i, user_id in enumerate(user_ids)
    ]
    tables = {
        "activity_log": _generate_activity_log(rng),
        "log_lines": _generate_log_lines(rng),
        "score_requests": _generate_score_requests(rng),
        "prediction_log": _generate_prediction_log(rng),
        "feature_snapshot": [
            {"user_id": user_id, **generate_edge_case_features(rng)}
            for user_id in user_ids[:60]
        ],
        "churn_labels": labels[4:],
        "holdout_scores": scores + scores[::3],
        "training_runs": [
            {
                "run_id": f"run{i}",
                "experiment": rng.choice(["Churn", "churn"]),
                "model_name": rng.choice([None, "Forest_training_run", "_odd"]),
                "started_at": start,
                **{
                    name: rng.choice(metric_values)
                    for name in ("test_auc", "test_f1", "test_accuracy")
                },
                "artifact_uri": f"store:/run{i}",
            }
            for i in range(20)
        ],
        "model_versions": [
            {
                "version": version,
                "run_id": run_id,
                "model_uri": f"runs:/{run_id}/M",
                "created_at": start,
                "model_alias": alias,
            }
            for version, run_id, alias in (
                (2, "run1", "production"),
                (1, "lost", "production"),
                (3, "run2", "Production"),
            )
        ],
        "model_terms": _generate_model_terms(rng),
        "drift_reports": [
            {
                "report_ts": start + timedelta(microseconds=offset),
                "feature": feature,
                "type": rng.choice(["numeric", "categorical", "Numeric"]),
                "metric": rng.choice(["KS", "PSI"]),
                "value": rng.choice([None, 0.3]),
                "status": rng.choice(["drift", "ok", "Drift", " drift"]),
                "notes": rng.choice(
                    [
                        None,
                        "",
                        'a "quote", then\ndrift,drift',
                        "back\\slash\\",
                        " padded ",
                    ]
                ),
            }
            for offset in (0, 86_400_000_000, 86_400_000_001)
            for feature in schema.FEATURES[:12]
        ],
    }
    for table_name, rows in tables.items():
        write(output_dir, table_name, rows)
