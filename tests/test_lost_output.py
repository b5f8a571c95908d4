"""Tests that results stay correct after executors lose all shuffle files and cached blocks."""

import pytest

from ebbwatch.plans import evaluation, evaluation_sql, ingestion, ingestion_sql
from tests.support import assert_same_rows, simulate_executor_loss, run_duckdb_query


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (ingestion.order_events, ingestion_sql.ORDER_EVENTS),
        (evaluation.roc_curve, evaluation_sql.ROC_CURVE),
    ],
    ids=["row numbers", "running totals"],
)
def test_range_partitioned_results_are_unchanged_after_executor_loss(
    spark, odd_dir, many_partitions, query, statement
):
    result_df = query(spark, odd_dir)
    for _ in range(2):
        simulate_executor_loss(spark)
        assert_same_rows(result_df, run_duckdb_query(odd_dir, statement))
