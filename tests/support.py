"""Shared test helpers for building small tables and comparing results."""

import contextlib
import io
import itertools
import math
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ebbwatch.functions.times import epoch_millis
from ebbwatch.schema import ACTIVITY_LOG_TYPES
from ebbwatch.sources.tables import create_small_df


def utc(iso_timestamp: str) -> datetime:
    """Parse an ISO 8601 timestamp as UTC."""
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def millis(iso_timestamp: str) -> int:
    """Convert an ISO 8601 timestamp, interpreted as UTC, to epoch milliseconds."""
    return epoch_millis(utc(iso_timestamp))


def make_activity_log(spark: SparkSession, events: Iterable[Mapping]) -> DataFrame:
    """Create an activity log DataFrame from events, filling missing columns with null."""
    return create_small_df(spark, events, ACTIVITY_LOG_TYPES)


def run_duckdb_query(data_dir: str | Path, query: str) -> pa.Table:
    """Run a query in an in-process DuckDB database with one view per Parquet table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return connection.sql(query).to_arrow_table()


def to_records(table: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    utc_fields = [
        (
            field.with_type(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(utc_fields)).to_pylist()


def index_by_key(table: DataFrame | pa.Table, *keys: str) -> dict:
    """Index rows by the given key columns, asserting that each key is unique."""
    rows = to_records(table)
    rows_by_key = {
        tuple(row[key] for key in keys) if len(keys) > 1 else row[keys[0]]: row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{keys} does not identify a row"
    return rows_by_key


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _sorted_rows(table: pa.Table, float_columns: set[str]) -> list[dict]:
    def sort_key(value: object) -> tuple:
        if value is None or value != value:
            return (1, value is None)
        return (0, round(value, 7) if isinstance(value, float) else value)

    sort_columns = sorted(table.column_names, key=lambda name: name in float_columns)
    return sorted(
        to_records(table),
        key=lambda row: [sort_key(row[name]) for name in sort_columns],
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a tolerance of 1e-9."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    float_columns = {
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    }
    for actual_row, expected_row in zip(
        _sorted_rows(actual, float_columns), _sorted_rows(expected, float_columns)
    ):
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not differences, f"{differences} in {actual_row}"


@contextlib.contextmanager
def small_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that small inputs span multiple shuffle partitions, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def capture_checkpoint_plans(monkeypatch, df: DataFrame) -> list[str]:
    """Patch ``checkpoint`` on the class of ``df`` and return a list that records the physical plan at each call."""
    plans, original = [], type(df).checkpoint
    monkeypatch.setattr(
        type(df),
        "checkpoint",
        lambda self: plans.append(get_physical_plan(self)) or original(self),
    )
    return plans


def get_partition_filter(df: DataFrame) -> str:
    """Return the ``PartitionFilters`` line of a physical plan with a single scan."""
    [partition_filter] = [
        line
        for line in get_physical_plan(df).splitlines()
        if line.startswith("PartitionFilters")
    ]
    return partition_filter


def pairwise_auc(rows: Iterable[Mapping], score_column: str = "churn_proba") -> float:
    """Compute ROC AUC by comparing the score of every churned user with that of every retained user."""
    rows = list(rows)
    churned_scores, retained_scores = (
        np.array([row[score_column] for row in rows if row["churn"] == label])
        for label in (1, 0)
    )
    return float((np.sign(churned_scores[:, None] - retained_scores).mean() + 1) / 2)


def simulate_executor_loss(spark: SparkSession) -> None:
    """Simulate losing every executor by dropping all shuffle output and cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


class Stopped(Exception):
    """Raised to simulate a killed job."""


def inject_failure_after(
    monkeypatch, target: object, name: str, fail_on_call: int = 1
) -> None:
    """Patch ``target.name`` to raise ``Stopped`` right after call number ``fail_on_call`` completes."""
    original = getattr(target, name)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) == fail_on_call:
            raise Stopped(name)
        return result

    monkeypatch.setattr(target, name, wrapper)


def to_dense_vectors(sparse_table: pa.Table) -> dict[str, np.ndarray]:
    """Build a dense vector for each user from rows of ``user_id``, ``input_no`` and ``input_value``."""
    rows = sparse_table.to_pylist()
    vector_size = 1 + max(row["input_no"] for row in rows)
    vectors = {
        user_id: np.zeros(vector_size)
        for user_id in sorted({row["user_id"] for row in rows})
    }
    for row in rows:
        vectors[row["user_id"]][row["input_no"]] = row["input_value"]
    return vectors
