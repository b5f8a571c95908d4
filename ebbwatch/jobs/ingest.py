"""Ingestion jobs that populate the clean event table."""

import logging
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, lit

from ebbwatch.operators.cleaning import clean_events, conform_to_schema
from ebbwatch.operators.json_arrays import parsed_files
from ebbwatch.operators.json_events import bad_lines, clean_json_events, parse_lines
from ebbwatch.schema import ACTIVITY_LOG_TYPES, DERIVED_EVENT_TYPES
from ebbwatch.sources.event_files import lines_from_records, read_lines
from ebbwatch.sources.event_table import add_deliveries, bulk_load_dates, store_events
from ebbwatch.sources.storage import exists
from ebbwatch.sources.tables import append_rows, create_small_df, write_table

log = logging.getLogger(__name__)


def read_events(spark: SparkSession, log_path: str) -> DataFrame:
    """Return clean events from ``log_path``, which may be a raw activity log or a clean event table."""
    events = spark.read.parquet(log_path)
    is_clean = {*DERIVED_EVENT_TYPES, "event_date"} <= set(events.columns)
    return (
        events
        if is_clean
        else clean_events(conform_to_schema(events, ACTIVITY_LOG_TYPES))
    )


def load_events(
    spark: SparkSession, source: DataFrame | Iterable[Mapping]
) -> DataFrame:
    """Return clean events from a DataFrame or from in-memory dicts, such as the body of a single request."""
    if isinstance(source, DataFrame):
        return clean_events(source)
    return clean_json_events(parse_lines(lines_from_records(spark, source)))


def clean_log(
    spark: SparkSession,
    log_path: str,
    events_path: str,
    loaded_before: date | None = None,
) -> DataFrame:
    """Clean a raw activity log, or only its daily loads before a date, and overwrite the clean event table."""
    raw_df = conform_to_schema(spark.read.parquet(log_path), ACTIVITY_LOG_TYPES)
    filtered_df = (
        raw_df.filter(col("load_date") < loaded_before) if loaded_before else raw_df
    )
    return store_events(clean_events(filtered_df), events_path, is_scan=True)


def ingest_json(
    spark: SparkSession, input_path: str, events_path: str, quarantine_path: str
) -> DataFrame:
    """Load JSON event files, overwriting the clean event table and the quarantine table of malformed lines.

    Each line contains one event or an array of events. A file may also be a single multiline array.
    """
    with parsed_files(read_lines(spark, input_path)) as parsed:
        write_table(bad_lines(parsed).hint("rebalance"), quarantine_path)
        return store_events(clean_json_events(parsed, ["file_name"]), events_path)


def merge_loads(
    spark: SparkSession,
    log_path: str,
    events_path: str,
    ledger_path: str | None = None,
    through: date | None = None,
) -> DataFrame:
    """Merge daily loads up to ``through`` into the clean event table, skipping those in the ledger or bulk load.

    Late events go to their event date's partition. A load is recorded in the ledger only after it is written, and
    rewriting it is idempotent, so an interrupted run is safe to retry. Returns the new ledger entries.
    By default the ledger is stored in the table directory, so a bulk load that overwrites the table also clears it.
    """
    raw_df = conform_to_schema(spark.read.parquet(log_path), ACTIVITY_LOG_TYPES)
    ledger_path, loaded_dates = (
        ledger_path or f"{events_path}/_loads/ledger",
        bulk_load_dates(spark, events_path),
    )
    # Safe to collect: both lists hold at most one entry per calendar day.
    if exists(spark, ledger_path):
        loaded_dates += [
            row.load_date
            for row in spark.read.schema("load_date date")
            .parquet(ledger_path)
            .collect()
        ]
    pending_df = raw_df.filter(~col("load_date").isin(loaded_dates))
    pending_df = (
        pending_df.filter(col("load_date") <= through) if through else pending_df
    )
    loads = [
        row.asDict()
        for row in pending_df.groupBy("load_date")
        .agg(count("*").alias("row_count"))
        .collect()
    ]
    ledger_entries = create_small_df(
        spark, loads, {"load_date": "date", "row_count": "bigint"}
    )
    new_events = raw_df.filter(
        col("load_date").isin([load["load_date"] for load in loads])
    )
    add_deliveries(
        clean_events(new_events), events_path, concat(lit("load-"), "load_date")
    )
    if loads:
        append_rows(ledger_entries.coalesce(1), ledger_path)
    log.info("Merged %d daily loads into %s", len(loads), events_path)
    return ledger_entries
