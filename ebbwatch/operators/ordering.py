"""Running totals and row numbers over groups of any size.

A window function sorts each group in a single task. These operators range-partition the rows instead,
aggregate each partition independently, then add offsets from the group's other partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
)

from ebbwatch.operators.columns import quoted
from ebbwatch.operators.joins import broadcast_if_small
from ebbwatch.sources.storage import materialise
from ebbwatch.sources.tables import create_small_df

COPIES_PER_CHUNK = 50_000
# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_BITS = 33
EVENT_ORDER = ["ts_dt", "user_id", "session_id", "item_in_session", "level"]


def _repartition_by_range_id(df: DataFrame) -> DataFrame:
    """Partition directly by range ID, since a window's hash partitioning would distribute the ranges unevenly."""
    num_partitions = max(
        df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )
    return df.repartitionById(num_partitions, "_range")


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``<name>_so_far`` (inclusive running total) and ``<name>_total`` for each column in ``value_cols``.

    Both are computed per ``keys`` group. ``order_by`` must be unique within a group, so callers
    aggregate tied rows first, which also keeps the range partitions balanced.
    """
    # Range boundaries are sampled. Materialise so that both branches below see the same partitioning.
    partitioned_df = materialise(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    partitioned_df = partitioned_df.withColumn("_group", struct(lit(0), *keys))

    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy("_group", "_range")
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .select(
            "_group",
            "_range",
            count("*").over(group_window).alias("_ranges"),
            *(
                F.sum(name).over(preceding_window).alias(f"_{name}_before")
                for name in value_cols
            ),
            *(
                F.sum(name).over(group_window).alias(f"_{name}_overall")
                for name in value_cols
            ),
        )
        .filter(col("_ranges") > 1)
    )

    partition_window = Window.partitionBy("_group", "_range").orderBy(*order_by)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for name in value_cols:
        totals[f"{name}_so_far"] = F.sum(name).over(running_window) + coalesce(
            f"_{name}_before", lit(0)
        )
        totals[f"{name}_total"] = coalesce(
            f"_{name}_overall", F.sum(name).over(total_window)
        )
    # Safe to broadcast: only a range's first and last groups can span ranges, so each has at most two offset rows.
    joined_df = _repartition_by_range_id(partitioned_df).join(
        broadcast(offsets_df), ["_group", "_range"], "left"
    )
    return joined_df.withColumns(totals).drop(*offsets_df.columns)


def with_row_numbers(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a one-based ``row_no`` in sort order, plus the range partition ID ``row_range`` and its size ``range_rows``.

    Tied rows get consecutive numbers, and large sets of ties are still spread across several partitions.
    """
    order_by = [*order_by, "_origin"]
    sorted_df = (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
    )
    indexed_df = materialise(
        sorted_df.withColumn("_place", monotonically_increasing_id()).drop("_origin")
    )
    indexed_df = indexed_df.withColumn("row_range", shiftright("_place", _ROW_BITS))

    # Safe to collect: one row per range partition.
    range_offsets, first_row_no = [], 1
    for range_id, row_count in sorted(
        indexed_df.groupBy("row_range").count().collect()
    ):
        range_offsets.append(
            {
                "row_range": range_id,
                "range_rows": row_count,
                "_shift": first_row_no - (range_id << _ROW_BITS),
            }
        )
        first_row_no += row_count
    offsets_df = create_small_df(
        df.sparkSession,
        range_offsets,
        dict.fromkeys(["row_range", "range_rows", "_shift"], "bigint"),
    )
    return indexed_df.join(broadcast(offsets_df), "row_range").select(
        *map(quoted, df.columns),
        (col("_place") + col("_shift")).alias("row_no"),
        "row_range",
        "range_rows",
    )


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence counts in ``copies``."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def expand_duplicates(counts_df: DataFrame, chunk: int = COPIES_PER_CHUNK) -> DataFrame:
    """Reverse ``count_duplicates``, numbering each row's duplicates from 1 as ``copy_no``.

    Rows with more than ``chunk`` duplicates are split into chunks and exploded in parallel.
    """
    copies = col("copies")
    chunk_start = col("_start")
    single_chunk_df = counts_df.filter(copies <= chunk).withColumn("_start", lit(1))
    multi_chunk_df = counts_df.filter(copies > chunk).withColumn(
        "_start", explode(sequence(lit(1), copies, lit(chunk)))
    )
    num_partitions = counts_df.sparkSession.sparkContext.defaultParallelism
    return (
        single_chunk_df.unionByName(
            multi_chunk_df.repartition(num_partitions, *multi_chunk_df.columns)
        )
        .withColumn(
            "copy_no",
            explode(sequence(chunk_start, least(copies, chunk_start + (chunk - 1)))),
        )
        .drop("copies", "_start")
    )


def with_event_numbers(events_df: DataFrame) -> DataFrame:
    """Number events in time order: ``event_no`` over the whole log, ``user_event_no`` within each user.

    Most users are numbered in one window partition. Skewed users, whose events would fill more than
    half a range partition, are numbered per range.
    """
    numbered_df = with_row_numbers(
        events_df.select(*EVENT_ORDER), [asc_nulls_last(name) for name in EVENT_ORDER]
    )
    user_sizes_df = numbered_df.groupBy("user_id").agg(
        F.sum(1 / col("range_rows")).alias("ranges")
    )
    # Safe to broadcast: there are fewer than two skewed users per range partition.
    skewed_users_df = broadcast(user_sizes_df.filter(col("ranges") > 0.5))
    preceding_window = (
        Window.partitionBy("user_id")
        .orderBy("row_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        numbered_df.join(skewed_users_df, "user_id", "left_semi")
        .groupBy("user_id", "row_range")
        .count()
        .select(
            "user_id",
            "row_range",
            F.sum("count").over(preceding_window).alias("head_start"),
        )
    )
    # A skewed user's offset is different in every range, so it also serves as a window partition key.
    local_row_no = row_number().over(
        Window.partitionBy("user_id", "head_start").orderBy("row_no")
    )
    return numbered_df.join(
        broadcast_if_small(offsets_df), ["user_id", "row_range"], "left"
    ).select(
        col("row_no").alias("event_no"),
        *EVENT_ORDER,
        (coalesce("head_start", lit(0)) + local_row_no).alias("user_event_no"),
    )
