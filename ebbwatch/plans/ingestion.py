"""Loading, cleaning and auditing raw events."""

import math

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.jobs import ingest
from ebbwatch.operators.json_events import audit_files, audit_requests
from ebbwatch.operators.ordering import with_event_numbers
from ebbwatch.operators.studies import summarise_arrivals_by_date, aggregate_traffic
from ebbwatch.plans.inputs import load_clean_events
from ebbwatch.sources.event_files import write_lines
from ebbwatch.sources.event_table import read_event_table
from ebbwatch.sources.storage import new_scratch_path
from ebbwatch.sources.tables import read_table, spread, table_path


def ingest_json_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the stored JSON lines as files and ingest them into a cleaned event table, quarantining malformed lines."""
    work_dir = new_scratch_path(spark, "ingest")
    write_lines(read_table(spark, data_dir, "log_lines"), f"{work_dir}/files")
    return ingest.ingest_json(
        spark, f"{work_dir}/files", f"{work_dir}/events", f"{work_dir}/quarantine"
    )


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the activity log, write it to a table partitioned by event date and read it back."""
    events_path = new_scratch_path(spark, "events")
    return ingest.clean_log(spark, table_path(data_dir, "activity_log"), events_path)


def merge_daily_loads(spark: SparkSession, data_dir: str, runs: int = 3) -> DataFrame:
    """Incrementally merge the daily loads into the cleaned event table and summarise arrivals by event date."""
    events_path = new_scratch_path(spark, "events")
    log_path = table_path(data_dir, "activity_log")
    # Safe to collect: at most one row per calendar day.
    load_dates = sorted(
        row.load_date
        for row in spark.read.parquet(log_path).select("load_date").distinct().collect()
    )
    dates_per_run = max(math.ceil(len(load_dates) / runs), 1)
    for end_date in [*load_dates[dates_per_run - 1 : -1 : dates_per_run], None]:
        ingest.merge_loads(spark, log_path, events_path, through=end_date)
    return summarise_arrivals_by_date(read_event_table(spark, events_path))


def audit_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines and events in each raw file, and how many of each ingestion would drop."""
    return audit_files(spread(read_table(spark, data_dir, "log_lines")))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each scoring request is well-formed and how many of its events scoring would drop."""
    return audit_requests(spread(read_table(spark, data_dir, "score_requests")))


def parse_user_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user agent's parsed operating system, browser and device, with event and user counts."""
    return aggregate_traffic(
        load_clean_events(spark, data_dir), ["user_agent", "os", "browser", "device"]
    )


def split_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's parsed city, region and country, with event and user counts."""
    return aggregate_traffic(
        load_clean_events(spark, data_dir), ["location", "city", "region", "country"]
    )


def order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign global and per-user sequence numbers to events in chronological order."""
    return with_event_numbers(load_clean_events(spark, data_dir))
