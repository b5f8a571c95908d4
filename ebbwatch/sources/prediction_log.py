"""The prediction log: append-only Parquet partitioned by UTC date."""

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ebbwatch.functions.times import as_utc, instant, utc_date
from ebbwatch.schema import PREDICTION_LOG_TYPES, to_ddl
from ebbwatch.sources.storage import exists, glob_paths, materialise
from ebbwatch.sources.tables import append_rows, write_table


def _list_partitions_between(
    spark: SparkSession, path: str, since: datetime | None, until: datetime | None
) -> list[str]:
    """List the partition paths in the date range (at most one per day), or the root if unbounded or unpartitioned."""
    if not (
        partitions := glob_paths(spark, f"{path}/log_date=*") if since or until else []
    ):
        return [path]
    start_date, end_date = (
        as_utc(ts).date().isoformat()
        for ts in (since or datetime.min, until or datetime.max)
    )
    return [
        partition
        for partition in partitions
        if start_date <= partition.rpartition("=")[2] <= end_date
    ]


def _feature_column_types(spark: SparkSession, paths: list[str]) -> dict[str, str]:
    try:
        dtypes = (
            spark.read.option("mergeSchema", True).parquet(*paths).dtypes
            if paths
            else []
        )
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return {}
    return {
        name: dtype
        for name, dtype in dtypes
        if name not in {*PREDICTION_LOG_TYPES, "log_date"}
    }


def read_predictions(
    spark: SparkSession,
    path: str,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Read predictions between ``since`` and ``until`` (inclusive), with any features stored as top-level columns.

    Partitions outside the date range are never opened, even for schema inference.
    """
    feature_types = _feature_column_types(
        spark, _list_partitions_between(spark, path, since, until)
    )
    df = spark.read.schema(to_ddl(PREDICTION_LOG_TYPES | feature_types)).parquet(path)
    timestamp = col("timestamp_utc")
    is_partitioned = "log_date" in df.columns
    if since:
        df = df.filter(timestamp >= instant(since))
        df = (
            df.filter(col("log_date") >= as_utc(since).date()) if is_partitioned else df
        )
    if until:
        df = df.filter(timestamp <= instant(until))
        df = (
            df.filter(col("log_date") <= as_utc(until).date()) if is_partitioned else df
        )
    return df.drop("log_date")


def _with_log_date(df: DataFrame) -> DataFrame:
    return df.withColumn("log_date", utc_date(col("timestamp_utc")))


def overwrite_predictions(df: DataFrame, path: str) -> None:
    """Overwrite the entire prediction log with ``df``."""
    write_table(_with_log_date(df), path, ["log_date"])


def import_predictions(df: DataFrame, path: str) -> None:
    """Append ``df`` as is, without deduplication, creating the log if needed."""
    append_rows(_with_log_date(df), path, ["log_date"])


def append_predictions(df: DataFrame, path: str, times_are_fixed: bool = False) -> None:
    """Append the rows whose ``(request_id, user_id)`` key is not already in the log.

    Retries are idempotent regardless of delay, and complete a partially written append. The range of new request
    IDs is pushed down to the scan, so Parquet statistics can skip unrelated files. Set ``times_are_fixed`` if
    retries are guaranteed to keep the original request timestamp; other date partitions are then pruned.
    """
    spark = df.sparkSession
    join_keys = ["request_id", "user_id"]
    if exists(spark, path):
        df = materialise(df)
        log_date = utc_date(col("timestamp_utc"))
        bounds = (
            F.min("request_id"),
            F.max("request_id"),
            F.min(log_date),
            F.max(log_date),
        )
        min_id, max_id, min_date, max_date = df.agg(*bounds).first()
        if min_date is None:
            return
        logged_df = spark.read.schema(
            "request_id string, user_id string, log_date date"
        ).parquet(path)
        logged_df = (
            logged_df.filter(col("log_date").between(min_date, max_date))
            if times_are_fixed
            else logged_df
        )
        logged_df = logged_df.filter(col("request_id").between(min_id, max_id))
        df = df.join(logged_df.select(*join_keys).distinct(), join_keys, "left_anti")
    import_predictions(df.select(*PREDICTION_LOG_TYPES), path)
