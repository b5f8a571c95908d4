"""Read and write raw events as JSON files, or load them from Python records."""

import json
import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)

from ebbwatch.sources.tables import create_small_df

LINE_SCHEMA = "value string"
_PARTITION_COLUMN = "file_name"
# Spark's placeholder for a null or empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


def select_lines_with_file_metadata(df: DataFrame) -> DataFrame:
    """Select ``file_name``, ``file_path``, ``block_start`` and ``line`` from a batch or streaming text source.

    A large file may be split into part files in a ``file_name=<name>`` partition; all parts report that name.
    """
    path = col("_metadata.file_path")
    dir_name = substring_index(substring_index(path, "/", -2), "/", 1)
    prefix = f"{_PARTITION_COLUMN}="
    file_name = (
        when(dir_name == prefix + _HIVE_DEFAULT_PARTITION, "")
        .when(
            dir_name.startswith(prefix),
            _percent_decode(_percent_decode(substr(dir_name, lit(len(prefix) + 1)))),
        )
        .otherwise(_percent_decode(substring_index(path, "/", -1)))
    )
    block_start = col("_metadata.file_block_start").alias("block_start")
    return df.select(
        file_name.alias("file_name"),
        path.alias("file_path"),
        block_start,
        col("value").alias("line"),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a file, or recursively from a directory. Raises if ``path`` does not exist."""
    return select_lines_with_file_metadata(
        spark.read.schema(LINE_SCHEMA).text(path, recursiveFileLookup=True)
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column as text, partitioned by ``file_name`` and sorted by ``line_no``.

    Large partitions are split into multiple part files.
    """
    sorted_df = lines.hint("rebalance", "file_name").sortWithinPartitions(
        "file_name", "line_no"
    )
    sorted_df.select(
        col("file_name").alias(_PARTITION_COLUMN), "line"
    ).write.partitionBy(_PARTITION_COLUMN).text(path)


def _is_non_finite(value: object) -> bool:
    return isinstance(value, float) and not math.isfinite(value)


def lines_from_records(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    """Serialise event records to a DataFrame with one JSON ``line`` each. Raises ``TypeError`` for non-mappings."""
    lines = []
    for record in records:
        if not isinstance(record, Mapping):
            raise TypeError(f"An event must be a mapping, not {type(record).__name__}")
        fields = {
            key: value for key, value in record.items() if not _is_non_finite(value)
        }
        lines.append({"line": json.dumps(fields, default=str)})
    return create_small_df(spark, lines, {"line": "string"})
