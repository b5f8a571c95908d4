"""The clean event table: Parquet partitioned by UTC event date, so that cutoff filters can prune partitions.

Each date is subpartitioned by ``delivery``, which identifies the bulk load, a daily load or a micro-batch.
All writers share this layout and schema, so they can write to the same table one at a time.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ebbwatch.functions.times import utc_date
from ebbwatch.schema import CLEAN_EVENT_TYPES, to_ddl
from ebbwatch.sources.storage import is_complete, glob_paths
from ebbwatch.sources.tables import overwrite_partitions, store, store_scan, write_table

PARTITION_TYPES = {"event_date": "date", "delivery": "string"}
BULK_DELIVERY = "bulk"


def _with_partition_columns(events: DataFrame, delivery: Column) -> DataFrame:
    missing = {
        name: lit(None).cast(dtype)
        for name, dtype in CLEAN_EVENT_TYPES.items()
        if name not in events.columns
    }
    return events.withColumns(
        {**missing, "event_date": utc_date(col("ts_dt")), "delivery": delivery}
    )


def store_events(events: DataFrame, path: str, is_scan: bool = False) -> DataFrame:
    """Overwrite the table with ``events`` and read them back. Set ``is_scan`` to use ``store_scan`` for a file scan."""
    stored_df = (store_scan if is_scan else store)(
        _with_partition_columns(events, lit(BULK_DELIVERY)), path, list(PARTITION_TYPES)
    )
    return stored_df.select(*(f"`{name}`" for name in events.columns))


def add_deliveries(events: DataFrame, path: str, delivery: Column) -> None:
    """Add ``events`` to their date partitions. Rewriting a ``delivery`` overwrites only its own subpartitions."""
    overwrite_partitions(
        _with_partition_columns(events, delivery), path, list(PARTITION_TYPES)
    )


def read_event_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the table with its standard schema, even if it is empty."""
    return spark.read.schema(to_ddl(CLEAN_EVENT_TYPES | PARTITION_TYPES)).parquet(path)


def bulk_load_dates(spark: SparkSession, path: str) -> list[date]:
    """Return the load dates included in the bulk load. They are computed once and cached in the table directory."""
    cache_path = f"{path}/_loads/{BULK_DELIVERY}"
    if not is_complete(spark, cache_path):
        if not glob_paths(spark, f"{path}/event_date=*/delivery={BULK_DELIVERY}"):
            return []
        bulk_events = read_event_table(spark, path).filter(
            col("delivery") == BULK_DELIVERY
        )
        write_table(bulk_events.select("load_date").dropna().distinct(), cache_path)
    # Safe to collect: at most one row per calendar day.
    return [
        row.load_date
        for row in spark.read.schema("load_date date").parquet(cache_path).collect()
    ]
