"""Feature tables, stored as plain Parquet or as a ``KeyedTable``."""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.sources.keyed_table import KeyedTable

# Internal columns for incremental updates of the keyed table; they must not be used as model features.
MAINTENANCE_COLUMNS = ("active_days", "span_days", "late_events", "is_new")


def keyed_feature_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the keyed feature table, which supports per-user upserts for late-arriving events."""
    return KeyedTable(spark, path, ["user_id"])


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read the feature table at ``path``, whether it is plain Parquet or a keyed table."""
    table = keyed_feature_table(spark, path)
    return (
        table.read().drop(*MAINTENANCE_COLUMNS)
        if table.exists()
        else spark.read.parquet(path)
    )
