"""Persist large intermediate tables to shared storage so that they survive executor loss."""

from pyspark.sql import DataFrame

from ebbwatch.sources.storage import new_scratch_path


def spill_to_scratch(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared scratch directory as Parquet and read it back.

    Unlike a checkpoint, the output is compressed and supports column pruning in downstream reads.
    """
    path = new_scratch_path(df.sparkSession, purpose)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
