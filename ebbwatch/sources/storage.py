"""Shared scratch storage and path utilities for any file system that Spark supports."""

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors reach, as named in ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder, which goes when Python exits.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="ebbwatch-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        shared_dir = temp_dir.name
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, which preserves partitioning and survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` on the executors for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under ``path``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )
