"""Tests for profiling and the data quality report, using tables with known quality issues."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from ebbwatch.operators import tallies
from ebbwatch.operators.profiling import (
    _count_column_values,
    compute_associations,
    compute_column_statistics,
    build_quality_report,
)
from ebbwatch.plans.exploration import profile_alerts
from ebbwatch.plans.ingestion_sql import CLEAN_EVENTS
from tests.support import index_by_key, get_physical_plan, run_duckdb_query

KEY = "section", "subject", "other_column", "measure"


def test_each_quality_issue_triggers_its_alert(spark):
    df = spark.range(1000).selectExpr(
        "id + 1 as serial",
        "'same' as constant",
        "if(id < 500, 'low', 'high') as half",
        "if(pmod(id, 100) = 0, 'rare', 'usual') as lopsided",
        "if(id = 555, 1000000D, 0D) as spike",
        "if(pmod(id, 4) = 0, null, concat('note ', pmod(id, 200))) as note",
        "if(pmod(id, 4) = 0, null, timestamp_seconds(pmod(id, 3))) as noted_at",
    )
    report = index_by_key(build_quality_report(df), *KEY)
    assert {key[1:] for key in report if key[0] == "alert"} == {
        ("serial", None, "unique"),
        ("serial", "half", "cramers_v"),
        ("constant", None, "constant"),
        ("lopsided", None, "imbalance"),
        *(("spike", None, "zeros"), ("spike", None, "skewed")),
        *(
            ("note", None, "missing"),
            ("note", None, "high_cardinality"),
            ("noted_at", None, "missing"),
        ),
    }
    assert report["missing_together", "note", "noted_at", "cramers_v"][
        "value"
    ] == pytest.approx(1)
    assert report["missing_pattern", "note,noted_at", None, "share"]["value"] == 0.25
    assert report["text", "note", None, "mean_words"]["value"] == 2


def test_std_and_distinct_count_preserve_precision_for_large_integers(spark):
    df = spark.range(50_000).selectExpr(
        "id + 3000000000000000 as ticket", "id + 4000000000000000000 as huge"
    )
    profile = index_by_key(compute_column_statistics(df), "column_name")
    assert profile["ticket"]["std"] == pytest.approx(
        np.arange(50_000).std(ddof=1), rel=1e-12
    )
    assert profile["huge"]["distinct_count"] == 50_000


def _cramers_v(left, right):
    observed = pd.crosstab(left, right).to_numpy()
    expected = np.outer(observed.sum(1), observed.sum(0)) / observed.sum()
    n, (r, k) = observed.sum(), observed.shape
    phi2_corrected = ((observed - expected) ** 2 / expected).sum() / n - (r - 1) * (
        k - 1
    ) / (n - 1)
    return math.sqrt(
        max(phi2_corrected, 0)
        / min(size - 1 - (size - 1) ** 2 / (n - 1) for size in (r, k))
    )


def test_high_cardinality_columns_are_associated_only_when_dependent(spark):
    df = spark.range(6000).selectExpr(
        "string(pmod(id, 1500)) as agent",
        "string(pmod(id, 3)) as os",
        "string(pmod(xxhash64(id), 1500)) as song",
    )
    associations = {
        (row[0], row[1]): row.value
        for row in compute_associations(df, compute_column_statistics(df)).collect()
    }
    assert (
        associations["agent", "os"] > 0.85
        and associations["agent", "song"] < 0.1
        and associations["os", "song"] < 0.1
    )


def test_associations_match_pandas(spark, odd_dir):
    events = run_duckdb_query(
        odd_dir, f"SELECT * EXCLUDE (load_date) FROM ({CLEAN_EVENTS})"
    ).to_pandas()
    actual = {
        key: row["value"]
        for key, row in index_by_key(profile_alerts(spark, odd_dir), *KEY).items()
    }
    length_bin = np.minimum(
        10 * (events.length - events.length.min()) // np.ptp(events.length.dropna()), 9
    )
    expected = {
        ("association", "os", "device", "cramers_v"): _cramers_v(
            events.os, events.device
        ),
        ("association", "page", "level", "cramers_v"): _cramers_v(
            events.page, events.level
        ),
        ("association", "user_agent", "os", "cramers_v"): _cramers_v(
            events.user_agent, events.os
        ),
        ("association", "gender", "length", "cramers_v"): _cramers_v(
            events.gender, length_bin
        ),
        ("association", "status", "length", "pearson"): events.status.corr(
            events.length
        ),
        ("missing_together", "os", "browser", "cramers_v"): _cramers_v(
            events.os.isna(), events.browser.isna()
        ),
        ("alert", None, None, "duplicates"): events.duplicated().mean(),
    }
    assert {key: actual[key] for key in expected} == pytest.approx(expected)


def test_value_counts_are_exact_and_partitions_scale_with_table_size(
    spark, monkeypatch
):
    monkeypatch.setattr(tallies, "SLICE_BYTES", 1)
    monkeypatch.setattr(tallies, "CELLS_PER_TASK", 3000)
    df = spark.range(0, 25_000, 1, 1).selectExpr(
        "array(0D, double('-0.0'), double('nan'), null, 1.5D)[int(id % 5)] as odd",
        "string(id % 7) as word",
    )
    assert _count_column_values(df).rdd.getNumPartitions() >= 25
    odd_stats, word_stats = (
        row
        for _, row in sorted(
            index_by_key(compute_column_statistics(df), "column_name").items()
        )
    )
    assert (
        odd_stats["distinct_count"],
        odd_stats["zero_count"],
        odd_stats["null_count"],
    ) == (3, 10_000, 5000)
    assert (
        word_stats["top_value"],
        word_stats["top_count"],
        word_stats["duplicate_rows"],
    ) == ("0", 3572, 25_000 - 4 * 7)


def test_pair_counts_are_exact_without_explode(spark, monkeypatch):
    monkeypatch.setattr(tallies, "SLICE_BYTES", 1)
    encoded_df = spark.range(0, 12_000, 1, 1).selectExpr(
        "array(id % 3, nullif(id % 4, 0), -id % 5000, null) as codes"
    )
    pairs = [(0, 1), (1, 2), (0, 3)]
    rows = [row.codes for row in encoded_df.collect()]
    expected = Counter(
        (pair_index, row[a], row[b])
        for row in rows
        for pair_index, (a, b) in enumerate(pairs)
    )
    counts_df = tallies.count_pairs(encoded_df, pairs, 4 * len(rows))
    assert {row[:3]: row[3] for row in counts_df.collect()} == {
        key: n for key, n in expected.items() if None not in key
    }
    assert "Generate" not in get_physical_plan(counts_df)
