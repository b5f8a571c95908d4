"""Distributed running totals, row numbers and quantiles against plain Python."""

import itertools
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc, lit, spark_partition_id

from ebbwatch.operators.cleaning import clean_events
from ebbwatch.operators.distributions import compute_summary_statistics
from ebbwatch.operators.ordering import (
    count_duplicates,
    expand_duplicates,
    with_event_numbers,
    with_row_numbers,
    with_running_totals,
)
from ebbwatch.sources.tables import create_small_df
from tests.support import index_by_key, to_records


def test_running_totals_accumulate_across_range_partitions(spark, many_partitions):
    rng = random.Random(0)
    groups = [
        rng.choice(["hot", "hot", None, f"g{rng.randrange(30)}"]) for _ in range(600)
    ]
    rows = [
        {"group": group, "at": i, "amount": rng.randrange(-2, 9)}
        for i, group in enumerate(groups)
    ]
    df = create_small_df(
        spark, rows, {"group": "string", "at": "bigint", "amount": "bigint"}
    )

    totals = index_by_key(
        with_running_totals(df, ["group"], [desc("at")], ["amount"]), "at"
    )
    for group in set(groups):
        group_rows = [row for row in reversed(rows) if row["group"] == group]
        expected_totals = list(
            itertools.accumulate(row["amount"] for row in group_rows)
        )
        assert [
            totals[row["at"]]["amount_so_far"] for row in group_rows
        ] == expected_totals
        assert {totals[row["at"]]["amount_total"] for row in group_rows} == {
            expected_totals[-1]
        }


def _max_partition_rows(df):
    return np.bincount(
        [
            row.task
            for row in df.select("*", spark_partition_id().alias("task")).collect()
        ]
    ).max()


def test_running_totals_spread_skewed_group_across_partitions(spark, many_partitions):
    totals_df = with_running_totals(
        spark.range(8000).withColumn("group", lit("only")), ["group"], ["id"], ["id"]
    )
    assert all(
        row["id_so_far"] == row["id"] * (row["id"] + 1) // 2
        for row in to_records(totals_df)
    )
    assert _max_partition_rows(totals_df) < 2000


def test_row_numbering_spreads_duplicate_rows_across_partitions(spark, many_partitions):
    numbered_df = with_row_numbers(
        spark.range(0, 8000, 1, 16).select(lit("same").alias("value")), ["value"]
    )
    assert sorted(row["row_no"] for row in to_records(numbered_df)) == list(
        range(1, 8001)
    )
    assert _max_partition_rows(numbered_df) <= 2000


def test_event_numbering_spreads_skewed_user_across_partitions(spark, many_partitions):
    log_df = spark.range(9000).selectExpr(
        "if(pmod(id, 3) = 0, string(id), 'heavy') as user_id", "id as ts"
    )
    numbered_df = with_event_numbers(clean_events(log_df))
    rows = sorted(to_records(numbered_df), key=lambda row: row["ts_dt"])
    assert [row["event_no"] for row in rows] == list(range(1, 9001))
    assert [row["user_event_no"] for row in rows if row["user_id"] == "heavy"] == list(
        range(1, 6001)
    )
    assert _max_partition_rows(numbered_df) < 6000


def test_expand_duplicates_restores_all_rows_across_chunks(spark):
    df = create_small_df(
        spark,
        [{"value": value} for value in ["once"] + ["five"] * 5 + [None] * 23],
        {"value": "string"},
    )
    expanded = index_by_key(
        expand_duplicates(count_duplicates(df), chunk=5), "value", "copy_no"
    )
    assert set(expanded) == {
        ("once", 1),
        *(("five", n) for n in range(1, 6)),
        *((None, n) for n in range(1, 24)),
    }


SAMPLE_STRATEGY = st.lists(
    st.sampled_from([0.1, 7.0]) | st.floats(-1e6, 1e6), min_size=1, max_size=20
)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(st.lists(SAMPLE_STRATEGY, min_size=15, max_size=25))
def test_summary_statistics_match_numpy(spark, samples):
    rows = [
        {"group": group, "value": value}
        for group, sample in enumerate(samples)
        for value in sample
    ]
    values_df = create_small_df(spark, rows, {"group": "bigint", "value": "double"})
    for group, row in index_by_key(
        compute_summary_statistics(values_df, ["group"]), "group"
    ).items():
        sample = samples[group]
        actual = [
            row[name]
            for name in ("min_value", "q1", "q2", "q3", "max_value", "mean", "std")
        ]
        expected_std = np.std(sample, ddof=1) if len(sample) > 1 else None
        assert actual == pytest.approx(
            [
                *np.quantile(sample, [0, 0.25, 0.5, 0.75, 1]),
                np.mean(sample),
                expected_std,
            ],
            abs=1e-8,
        )


def test_bracketed_quartiles_of_large_groups_are_exact(spark, many_partitions):
    rng = np.random.default_rng(1)
    samples = {
        "just large enough": rng.normal(size=4000),
        "long tail": rng.pareto(0.5, 60_001),
        "ties": rng.integers(0, 3, 20_000).astype(float),
        "median in a gap": np.repeat([0.0, 1e9], 5000),
        "ascending": np.arange(50_002.0),
        "constant": np.full(9000, 0.1),
    }
    values_pdf = pd.concat(
        pd.DataFrame({"group": name, "value": sample})
        for name, sample in samples.items()
    )
    summaries = index_by_key(
        compute_summary_statistics(
            spark.createDataFrame(pa.table(values_pdf.reset_index(drop=True))),
            ["group"],
        ),
        "group",
    )
    for name, sample in samples.items():
        actual = [summaries[name][quartile] for quartile in ("q1", "q2", "q3")]
        assert actual == pytest.approx(
            np.quantile(sample, [0.25, 0.5, 0.75]), rel=1e-14
        ), name
