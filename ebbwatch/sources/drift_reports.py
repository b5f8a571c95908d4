"""Drift report storage: one CSV file with a header per report, partitioned by report timestamp."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, pmod, unix_micros

from ebbwatch.functions.numbers import floor_divide
from ebbwatch.functions.times import MINUTE_MICROS, utc_date, utc_hour
from ebbwatch.schema import DRIFT_REPORT_TYPES, to_ddl
from ebbwatch.sources.storage import glob_paths
from ebbwatch.sources.tables import create_small_df

log = logging.getLogger(__name__)

# Use standard CSV quoting so that notes can contain commas, quotes and line breaks.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def _format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as a sortable, path-safe UTC string, such as '2025-11-04T06-30-00.000000Z'."""
    micros = unix_micros(timestamp)
    minute, second = (
        pmod(floor_divide(micros, unit), lit(60)) for unit in (MINUTE_MICROS, 1_000_000)
    )
    parts = [
        utc_date(timestamp).cast("string"),
        utc_hour(timestamp),
        minute,
        second,
        pmod(micros, lit(1_000_000)),
    ]
    return format_string("%sT%02d-%02d-%02d.%06dZ", *parts)


def write_reports(reports: DataFrame, reports_dir: str) -> None:
    """Write reports sorted by status, metric and feature, overwriting only those with the same timestamp."""
    keyed_df = reports.select(
        *DRIFT_REPORT_TYPES, _format_timestamp(col("report_ts")).alias("report")
    )
    # A report has one row per feature, so it fits in a single file.
    sorted_df = keyed_df.repartition("report").sortWithinPartitions(
        "report", "status", "metric", "feature"
    )
    writer = sorted_df.write.partitionBy("report").options(
        partitionOverwriteMode="dynamic", **_CSV_OPTIONS
    )
    writer.csv(reports_dir, mode="overwrite")


def read_reports(spark: SparkSession, *paths: str) -> DataFrame:
    """Recursively read all reports from ``paths``."""
    reader = spark.read.schema(to_ddl(DRIFT_REPORT_TYPES)).options(**_CSV_OPTIONS)
    # Unquoted empty fields are always null. Setting a different null marker preserves quoted empty strings.
    return reader.csv(list(paths), nullValue="\0", recursiveFileLookup=True)


def read_latest_report(spark: SparkSession, reports_dir: str) -> DataFrame:
    """Read the latest report, or log a warning and return an empty DataFrame if there is none.

    Scans only the latest partition and any CSV files directly in ``reports_dir``, regardless of their names.
    """
    paths = glob_paths(spark, f"{reports_dir}/report=*")[-1:] + glob_paths(
        spark, f"{reports_dir}/*.csv"
    )
    if not paths:
        log.warning("There is no drift report in %s", reports_dir)
        return create_small_df(spark, [], DRIFT_REPORT_TYPES)
    reports = read_reports(spark, *paths)
    return reports.filter(
        col("report_ts") == reports.select(F.max("report_ts")).scalar()
    )
