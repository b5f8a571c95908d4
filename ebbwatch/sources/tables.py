"""Read and write Parquet tables, and create small DataFrames from Python records."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import count, count_distinct, spark_partition_id, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbwatch.schema import to_ddl
from ebbwatch.session import configured

# Format timestamp partition values in UTC so that paths don't depend on the session time zone.
_PARTITION_OPTIONS = {"timeZone": "UTC"}
# A shuffle-free write may create this many files per output partition, plus this many per input file or split.
FILES_PER_PARTITION = 4
# Maximum concurrent file writers per task in a shuffle-free write. Beyond this, the task sorts its remaining rows.
MAX_OPEN_FILES = 32


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def spread(scan: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. Large scans are returned unchanged.

    With no more tasks than cores, the largest file or row group would otherwise determine the runtime.
    """
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(parallelism)
        if scan.rdd.getNumPartitions() <= parallelism
        else scan
    )


def _is_clustered(scan: DataFrame, divide_by: Sequence[str]) -> bool:
    """Return whether writing ``scan`` without a shuffle would use most cores and produce few files."""
    min_tasks = scan.sparkSession.sparkContext.defaultParallelism // 2 + 1
    if scan.rdd.getNumPartitions() < min_tasks:
        return False
    task_partitions = scan.select(
        spark_partition_id().alias("_task"), *divide_by
    ).distinct()
    count_exprs = (
        count("*"),
        count_distinct("_task"),
        count_distinct(struct(*divide_by)),
    )
    n_files, n_tasks, n_partitions = task_partitions.agg(*count_exprs).first()
    return n_tasks >= min_tasks and n_files <= FILES_PER_PARTITION * (
        n_partitions + max(n_tasks, len(scan.inputFiles()))
    )


def _build_writer(
    rows: DataFrame, divide_by: Sequence[str], rebalance: bool = True
) -> DataFrameWriter:
    # Rebalancing writes one file per small partition while splitting skewed partitions across tasks.
    rows = rows.hint("rebalance", *divide_by) if divide_by and rebalance else rows
    writer = rows.write.partitionBy(*divide_by) if divide_by else rows.write
    return writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    ).options(**_PARTITION_OPTIONS)


def _read_back(rows: DataFrame, path: str) -> DataFrame:
    stored_df = (
        rows.sparkSession.read.schema(rows.schema)
        .options(**_PARTITION_OPTIONS)
        .parquet(path)
    )
    return stored_df.select(*(f"`{name}`" for name in rows.columns))


def write_table(
    rows: DataFrame, path: str, divide_by: Sequence[str] = (), rebalance: bool = True
) -> None:
    """Overwrite the table at ``path`` with ``rows``, partitioned by the ``divide_by`` columns."""
    _build_writer(rows, divide_by, rebalance).option(
        "partitionOverwriteMode", "static"
    ).parquet(path, mode="overwrite")


def store(rows: DataFrame, path: str, divide_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` with ``write_table`` and read them back."""
    write_table(rows, path, divide_by)
    return _read_back(rows, path)


def store_scan(scan: DataFrame, path: str, divide_by: Sequence[str]) -> DataFrame:
    """Write a file scan and read it back like ``store``, avoiding the shuffle when possible.

    An initial pass over only the ``divide_by`` columns checks whether the input is already clustered by them.
    If so, it is written without a shuffle.
    """
    if not _is_clustered(scan, divide_by):
        return store(scan, path, divide_by)
    with configured(
        scan.sparkSession,
        {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)},
    ):
        write_table(scan, path, divide_by, rebalance=False)
    return _read_back(scan, path)


def overwrite_partitions(rows: DataFrame, path: str, divide_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``rows``, making the write idempotent."""
    _build_writer(rows, divide_by).option("partitionOverwriteMode", "dynamic").parquet(
        path, mode="overwrite"
    )


def store_partitions(rows: DataFrame, path: str, divide_by: Sequence[str]) -> DataFrame:
    """Write ``rows`` with ``overwrite_partitions`` and read back the full table."""
    overwrite_partitions(rows, path, divide_by)
    return _read_back(rows, path)


def append_rows(rows: DataFrame, path: str, divide_by: Sequence[str] = ()) -> None:
    """Append ``rows`` to the table at ``path``, creating it if needed."""
    _build_writer(rows, divide_by).parquet(path, mode="append")


def create_small_df(
    spark: SparkSession, records: Iterable[Mapping], column_types: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from a few records. Arrow gives Spark exact size statistics and avoids Python workers."""
    schema = StructType.fromDDL(to_ddl(column_types))
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )
