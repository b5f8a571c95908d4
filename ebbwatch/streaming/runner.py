"""Shared streaming helpers for reading file sources, running micro-batches and replaying tables as files."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id, xxhash64

from ebbwatch.session import configured
from ebbwatch.sources.keyed_table import KeyedTable
from ebbwatch.sources.storage import glob_paths, materialise

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
# State is never evicted because late data can update any key, so it must be stored on disk rather than on the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession, path: str, file_format: str, schema: str, max_files: int | None
) -> DataFrame:
    """Read files under ``path`` as a stream, with at most ``max_files`` per micro-batch."""
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("recursiveFileLookup", True)
    )
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).load(path)


def run_micro_batches(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    output_path: str,
    follow: bool,
) -> None:
    """Call ``handler`` with the new or updated rows of each micro-batch.

    Runs until all available input is processed, or indefinitely if ``follow`` is set. The checkpoint is stored in
    ``_checkpoint`` under ``output_path`` to keep it in sync with the output. After a restart, the uncommitted batch
    is replayed with the same ID, so ``handler`` must be idempotent.
    """
    spark = stream.sparkSession

    def process_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful streams disable AQE, including skew join handling, so restore the caller's setting.
        with configured(
            batch_df.sparkSession, {_AQE_ENABLED_KEY: spark.conf.get(_AQE_ENABLED_KEY)}
        ):
            handler(batch_df, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_with_aqe)
    writer = writer if follow else writer.trigger(availableNow=True)
    missing_settings = {
        key: value
        for key, value in _STATE_STORE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    with configured(spark, missing_settings):
        query = writer.start(checkpointLocation=f"{output_path}/_checkpoint")
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(aggregates: DataFrame, table: KeyedTable, follow: bool) -> None:
    """Upsert the changed rows of a streaming aggregate into ``table`` after each batch."""
    # Materialise the batch first so that aggregation state is updated exactly once, however the upsert reads it.
    run_micro_batches(
        aggregates,
        lambda batch_df, batch_id: table.upsert(materialise(batch_df), batch_id),
        table.path,
        follow,
    )


def files_per_batch(spark: SparkSession, pattern: str, n_batches: int) -> int:
    """Return the ``max_files`` value that splits the files matching ``pattern`` into about ``n_batches`` batches."""
    return max(math.ceil(len(glob_paths(spark, pattern)) / n_batches), 1)


def replay_as_files(
    df: DataFrame, path: str, arrival_columns: Sequence[str], n_batches: int
) -> int:
    """Write ``df`` as Parquet files, range-partitioned by ``arrival_columns``, for replay as a stream.

    Returns the ``max_files`` value that replays them in about ``n_batches`` batches.
    """
    n_files = n_batches * max(df.rdd.getNumPartitions(), 1)
    # Salt with the row hash and source partition ID so skewed timestamps, and even duplicate rows, can span files.
    range_keys = [*arrival_columns, xxhash64(*df.columns), "_origin"]
    partitioned_df = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        n_files, *range_keys
    )
    partitioned_df.drop("_origin").write.parquet(path)
    return files_per_batch(df.sparkSession, f"{path}/part-*", n_batches)
