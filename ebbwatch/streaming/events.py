"""Streaming jobs that maintain the clean event table, sessions and account state from raw events."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from ebbwatch.functions.times import utc_week
from ebbwatch.operators.cleaning import clean_events
from ebbwatch.operators.joins import broadcast_if_small
from ebbwatch.operators.json_arrays import parsed_files
from ebbwatch.operators.json_events import bad_lines, clean_json_events
from ebbwatch.operators.levels import (
    LEVEL_ORDER,
    merge_level_summaries,
    summarise_levels,
    paid_days,
    paid_event_time,
)
from ebbwatch.operators.sessions import build_sessions
from ebbwatch.schema import EVENT_TYPES, to_ddl
from ebbwatch.session import configured
from ebbwatch.sources.event_files import LINE_SCHEMA, select_lines_with_file_metadata
from ebbwatch.sources.event_table import add_deliveries
from ebbwatch.sources.keyed_table import KeyedTable
from ebbwatch.sources.storage import glob_paths, get_size_bytes
from ebbwatch.sources.tables import overwrite_partitions
from ebbwatch.streaming.runner import upsert_stream, run_micro_batches, read_file_stream

# An event takes only about 15 bytes in the history table, so a default-sized task would sort many millions of rows.
HISTORY_TASK_BYTES = 8 * 1024 * 1024
_TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_SHUFFLE_TASKS = "spark.sql.shuffle.partitions"


def stream_json(
    spark: SparkSession,
    input_path: str,
    events_path: str,
    quarantine_path: str,
    max_files: int | None = None,
    follow: bool = False,
) -> None:
    """Append events from incoming JSON files to the clean event table and quarantine malformed lines.

    Files are parsed as in ``ingest_json``. The table may also contain a bulk load and daily loads.
    """

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        with parsed_files(lines) as parsed_df:
            overwrite_partitions(
                bad_lines(parsed_df).withColumn("batch_id", lit(batch_id)),
                quarantine_path,
                ["batch_id"],
            )
            add_deliveries(
                clean_json_events(parsed_df, ["file_name"]),
                events_path,
                lit(f"batch-{batch_id}"),
            )

    text_stream = read_file_stream(spark, input_path, "text", LINE_SCHEMA, max_files)
    run_micro_batches(
        select_lines_with_file_metadata(text_stream), process_batch, events_path, follow
    )


def _read_event_stream(
    spark: SparkSession, input_path: str, max_files: int | None
) -> DataFrame:
    return clean_events(
        read_file_stream(spark, input_path, "parquet", to_ddl(EVENT_TYPES), max_files)
    )


def session_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by ``stream_sessions``."""
    return KeyedTable(spark, path, ["user_id", "session_id"])


def stream_sessions(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    max_files: int | None = None,
    follow: bool = False,
) -> None:
    """Upsert sessions from incoming event files. Events update their session no matter how late they arrive."""
    sessions = build_sessions(_read_event_stream(spark, input_path, max_files))
    upsert_stream(sessions, session_table(spark, table_path), follow)


def account_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by ``stream_accounts``."""
    return KeyedTable(spark, path, ["user_id"])


def _week_summaries(moments: DataFrame) -> DataFrame:
    keys = ["user_id", "week"]
    time_stats = moments.groupBy(*keys).agg(
        F.max("ts_dt").alias("last_event"),
        F.min(paid_event_time()).alias("first_paid"),
        F.max(paid_event_time()).alias("last_paid"),
    )
    return time_stats.join(summarise_levels(moments, keys), keys, "left")


def _build_account_state(weekly_summaries: DataFrame) -> DataFrame:
    levels = merge_level_summaries(
        weekly_summaries.filter(col("last_level").isNotNull()), ["user_id"], ["week"]
    )
    time_stats = weekly_summaries.groupBy("user_id").agg(
        F.max("last_event").alias("last_event"),
        paid_days(F.min("first_paid"), F.max("last_paid")).alias("time_as_paid_days"),
    )
    return time_stats.join(levels, "user_id", "left").select(
        *("user_id", "last_event", col("last_level").alias("current_level")),
        *(
            coalesce("level_changes", lit(0)).alias("level_changes"),
            "time_as_paid_days",
        ),
    )


def stream_accounts(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    max_files: int | None = None,
    follow: bool = False,
) -> None:
    """Maintain each user's last activity and subscription state from event files that may arrive out of order.

    A late event can fall between any two existing events, so all timestamps and levels are retained in a history
    table partitioned by week. Each batch reads and re-aggregates only the affected weeks, then rebuilds the state
    of the affected users from their weekly summaries.
    """
    history_path = f"{table_path}/_history"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The batch has its own Spark session, so these settings don't affect the caller's other jobs.
        session = batch_df.sparkSession
        keys = ["user_id", "week"]
        weekly_table = KeyedTable(session, f"{table_path}/_weeks", keys)
        reader = session.read.schema(batch_df.schema)
        with configured(
            session, dict.fromkeys(_TASK_SIZE_SETTINGS, str(HISTORY_TASK_BYTES))
        ):
            overwrite_partitions(
                batch_df.withColumn("batch_id", lit(batch_id)),
                history_path,
                ["week", "batch_id"],
            )
            # Safe to list on the driver: at most one path per calendar week.
            batch_dirs = glob_paths(
                session, f"{history_path}/week=*/batch_id={batch_id}"
            )
            week_dirs = [batch_dir.rpartition("/")[0] for batch_dir in batch_dirs]
            n_tasks = math.ceil(
                sum(get_size_bytes(session, week_dir) for week_dir in week_dirs)
                / HISTORY_TASK_BYTES
            )
            with configured(
                session,
                {
                    _SHUFFLE_TASKS: str(
                        max(n_tasks, int(session.conf.get(_SHUFFLE_TASKS)))
                    )
                },
            ):
                new_events, history = (
                    reader.option("basePath", history_path).parquet(*dirs)
                    for dirs in (batch_dirs, week_dirs)
                )
                affected_keys = broadcast_if_small(new_events.select(*keys).distinct())
                weekly_table.upsert(
                    _week_summaries(history.join(affected_keys, keys, "left_semi")),
                    batch_id,
                )
                account_table(session, table_path).upsert(
                    _build_account_state(weekly_table.read_matching(affected_keys)),
                    batch_id,
                )

    events = _read_event_stream(spark, input_path, max_files).filter(
        col("ts_dt").isNotNull()
    )
    level_events = events.select(
        "user_id", *LEVEL_ORDER, utc_week(col("ts_dt")).alias("week")
    )
    run_micro_batches(level_events, process_batch, table_path, follow)
