"""Tests for event cleaning: text, numbers, timestamps, user agents and locations. All dirty values are synthetic."""

import math
from itertools import product

import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ebbwatch.functions.locations import get_location_part
from ebbwatch.functions.numbers import parse_double, parse_long
from ebbwatch.functions.text import WHITE_SPACE, trim_whitespace
from ebbwatch.operators.cleaning import clean_events
from ebbwatch.schema import DERIVED_EVENT_TYPES, EVENT_TYPES
from ebbwatch.sources.tables import create_small_df
from tests.support import (
    assert_same_rows,
    index_by_key,
    get_physical_plan,
    make_activity_log,
    to_records,
    utc,
)

USER_AGENT_CASES = {
    "(Windows NT 10.0) Chrome/90 Safari/537 Edg/90": ("Windows", "Chrome", "Desktop"),
    "(Macintosh; Intel Mac OS X) Safari/605": ("macOS", "Safari", "Desktop"),
    "(iPhone; like Mac OS X) CriOS/90 Mobile/15 Safari/604": (
        "macOS",
        "Chrome (iOS)",
        "Mobile",
    ),
    "(iPad) Safari/604": ("iOS", "Safari", "Tablet"),
    "(Linux; Android 11; Tablet) Firefox/88": ("Android", "Firefox", "Mobile"),
    "(X11; LINUX) edg/90": ("Linux", "Edge", "Desktop"),
    "lobby kiosk": ("iOS", None, "Desktop"),
    "x" * 5000 + " tablet": (None, None, "Tablet"),
    "": (None, None, None),
    None: (None, None, None),
}
LOCATION_CASES = {
    "Austin, TX": ("Austin", "TX", "USA"),
    "Reno, nevada, extra": ("Reno", "nevada", "USA"),
    "Newark, NY-NJ-PA": ("Newark", None, "NY-NJ-PA"),
    "Lyon,\xa0,, France": ("Lyon", None, "France"),
    ",Leeds\n,\tUK": ("Leeds", "UK", "USA"),
    "Waco, tx": ("Waco", None, "tx"),
    "Oslo": ("Oslo", None, None),
    ",": (None, None, None),
    None: (None, None, None),
}
NUMBER_CASES = {
    "12": (12, 12.0),
    "+12.0": (12, 12.0),
    "2e2": (200, 200.0),
    "-0.0e5": (0, 0.0),
    "\xa05.\n": (5, 5.0),
    ".5": (None, 0.5),
    "9007199254740993.0": (9007199254740993, 9007199254740992.0),
    "-9223372036854775808": (-(2**63), -(2.0**63)),
    "9223372036854775808": (None, 2.0**63),
    "1e-999999999": (None, 0.0),
    **dict.fromkeys(
        [
            "1e999",
            "3d",
            "1f",
            "0x10",
            "NaN",
            "Infinity",
            "1,5",
            "",
            ".",
            "-",
            "1 2",
            "٣",
        ],
        (None, None),
    ),
}


def test_whitespace_matches_unicode_definition():
    assert set(WHITE_SPACE) == set(
        regex.findall(r"\p{White_Space}", "".join(map(chr, range(0x10000))))
    )


def test_parses_numbers_strictly(spark):
    text_df = create_small_df(
        spark, ({"text": text} for text in NUMBER_CASES), {"text": "string"}
    )
    parsed_rows = text_df.select(
        "text", parse_long(col("text")), parse_double(col("text"))
    ).collect()
    assert {
        text: (long_value, double_value)
        for text, long_value, double_value in parsed_rows
    } == NUMBER_CASES


def test_parses_user_agents(spark):
    events_df = clean_events(
        make_activity_log(
            spark,
            (
                {"user_id": "u", "user_agent": user_agent}
                for user_agent in USER_AGENT_CASES
            ),
        )
    )
    assert {
        row.user_agent: (row.os, row.browser, row.device) for row in events_df.collect()
    } == USER_AGENT_CASES


def test_parses_locations(spark):
    events_df = clean_events(
        make_activity_log(
            spark,
            ({"user_id": "u", "location": location} for location in LOCATION_CASES),
        )
    )
    assert {
        row.location: (row.city, row.region, row.country) for row in events_df.collect()
    } == LOCATION_CASES


def test_trim_and_split_match_python_on_short_strings(spark):
    texts = [
        "".join(chars)
        for size in range(5)
        for chars in product(", \n\u2028!~é\U0001d11e", repeat=size)
    ]
    text_df = create_small_df(
        spark, ({"text": text} for text in texts), {"text": "string"}
    )
    column = col("text")
    result_df = text_df.select(
        column,
        trim_whitespace(column),
        *(get_location_part(column, i) for i in range(2)),
    )
    for text, *actual in result_df.collect():
        expected_parts = [
            *filter(None, (part.strip(WHITE_SPACE) for part in text.split(","))),
            None,
            None,
        ]
        assert actual == [text.strip(WHITE_SPACE), *expected_parts[:2]]


def test_conforms_raw_string_columns_to_event_schema(spark):
    raw_df = spark.createDataFrame(
        [
            (" 7 ", "1538352000000", "12.0", " PAID\t", "f", "kept"),
            ("8", "2025-01-10T12:32:00Z", "abc", "", None, "kept"),
            ("  ", "1", "1", "free", "M", "blank user"),
            (None, "1", "1", "free", "M", "no user"),
        ],
        ["userId", " ts", "sessionId ", " level ", "gender", "extra.note"],
    )
    events_df = clean_events(raw_df)
    assert dict(events_df.dtypes) == {
        **EVENT_TYPES,
        **DERIVED_EVENT_TYPES,
        "extra.note": "string",
    }
    rows_by_user = index_by_key(
        events_df.select("user_id", "ts_dt", "session_id", "level", "gender", "song"),
        "user_id",
    )
    assert {
        user_id: tuple(row.values())[1:] for user_id, row in rows_by_user.items()
    } == {
        "7": (utc("2018-10-01"), 12, "paid", "F", None),
        "8": (None, None, "", None, None),
    }


def test_out_of_range_timestamps_and_non_finite_lengths_become_null(spark):
    min_ts, max_ts = -62135596800000, 253402300799999
    cases = {min_ts - 1: math.nan, min_ts: math.inf, max_ts: -math.inf, max_ts + 1: 1.5}
    events_df = clean_events(
        make_activity_log(
            spark,
            (
                {"user_id": "u", "ts": ts, "length": length}
                for ts, length in cases.items()
            ),
        )
    )
    assert {
        row["ts"]: (row["ts_dt"], row["length"]) for row in to_records(events_df)
    } == {
        min_ts - 1: (None, None),
        min_ts: (utc("0001-01-01"), None),
        max_ts: (utc("9999-12-31T23:59:59.999"), None),
        max_ts + 1: (None, 1.5),
    }


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text(st.sampled_from(WHITE_SPACE + ",aZİßǅ\x1f"), max_size=6),
        min_size=30,
        max_size=60,
    )
)
def test_cleaning_is_idempotent(spark, texts):
    string_columns = [name for name, dtype in EVENT_TYPES.items() if dtype == "string"]
    cleaned_df = clean_events(
        make_activity_log(
            spark, (dict.fromkeys(string_columns, text) for text in texts)
        )
    )
    assert sorted(row.song for row in cleaned_df.collect()) == sorted(
        filter(None, (t.strip(WHITE_SPACE) for t in texts))
    )
    assert_same_rows(clean_events(cleaned_df), cleaned_df)


def test_cleaning_plan_has_no_shuffle_or_python_udf(spark, tiny_dir):
    plan = get_physical_plan(
        clean_events(spark.read.parquet(f"{tiny_dir}/activity_log.parquet"))
    )
    assert "Exchange" not in plan and "Python" not in plan
