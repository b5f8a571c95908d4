"""Exact counts of values and value pairs, with memory usage independent of table size.

Each task counts one bounded chunk of rows at a time. The partial counts are shuffled unmerged and summed across a
number of partitions that scales with the input size, so no task builds a hash table of all the values it reads.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLICE_BYTES = 32 * 1024 * 1024
# Target number of input cells (rows x columns) per task when merging partial counts.
CELLS_PER_TASK = 2_000_000

_SLOTS = {"text": pa.string(), "fraction": pa.float64(), "whole": pa.int64()}


def _chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= SLICE_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _merge_partial_counts(counts: DataFrame, num_cells: int) -> DataFrame:
    keys = [name for name in counts.columns if name != "count"]
    num_partitions = max(
        math.ceil(num_cells / CELLS_PER_TASK),
        counts.sparkSession.sparkContext.defaultParallelism,
    )
    repartitioned = counts.withColumn(
        "part", pmod(xxhash64(*keys), lit(64 * num_partitions))
    ).repartition(num_partitions, "part")
    return (
        repartitioned.groupBy("part", *keys)
        .agg(F.sum("count").alias("count"))
        .drop("part")
    )


def count_values(
    table: DataFrame, value_exprs: Sequence[dict[str, Column]]
) -> DataFrame:
    """Compute the ``count`` of each non-null value, keyed by ``position`` in ``value_exprs``.

    Each entry maps one or more of the fields ``text`` (string), ``fraction`` (double) and ``whole`` (bigint)
    to a column expression.
    """
    field_aliases = [
        {field: f"{field}_{position}" for field in exprs}
        for position, exprs in enumerate(value_exprs)
    ]

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_batches(batches):
            for position, aliases in enumerate(field_aliases):
                non_null = pa.table(
                    {field: chunk[alias] for field, alias in aliases.items()}
                ).drop_null()
                counts = non_null.group_by(list(aliases), use_threads=False).aggregate(
                    [([], "count_all")]
                )
                fields = {
                    field: (
                        counts[field]
                        if field in aliases
                        else pa.nulls(len(counts), _SLOTS[field])
                    )
                    for field in _SLOTS
                }
                positions = np.full(len(counts), position, np.int32)
                yield from pa.table(
                    {"position": positions, **fields, "count": counts["count_all"]}
                ).to_batches()

    columns = (
        exprs[field].alias(alias)
        for exprs, aliases in zip(value_exprs, field_aliases)
        for field, alias in aliases.items()
    )
    schema = "position int, text string, fraction double, whole long, count long"
    return _merge_partial_counts(
        table.select(*columns).mapInArrow(compute_partial_counts, schema),
        table.count() * len(value_exprs),
    )


def _count_code_combinations(
    first: np.ndarray, second: np.ndarray, sizes: tuple[int, int]
) -> tuple[np.ndarray, ...]:
    """Return the observed non-null combinations as zero-based indices, along with their counts.

    Each input array holds indices from 1 to its cardinality in ``sizes``, with 0 representing null.
    """
    combined_keys = first * (sizes[1] + 1) + second
    if (sizes[0] + 1) * (sizes[1] + 1) <= len(combined_keys):
        counts = np.bincount(combined_keys)
        unique_keys = np.flatnonzero(counts)
        counts = counts[counts > 0]
    else:
        unique_keys, counts = np.unique(combined_keys, return_counts=True)
    a, b = np.divmod(unique_keys, sizes[1] + 1)
    non_null_mask = (a > 0) & (b > 0)
    return a[non_null_mask] - 1, b[non_null_mask] - 1, counts[non_null_mask]


def count_pairs(
    encoded_df: DataFrame, pairs: Sequence[tuple[int, int]], num_cells: int
) -> DataFrame:
    """Count non-null combinations of ``a`` and ``b`` for each ``pair`` of positions in the bigint array ``codes``.

    ``num_cells`` is the total number of codes across all rows.
    """

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_batches(batches):
            flat_codes = pc.list_flatten(chunk["codes"]).combine_chunks()
            dictionaries = {}
            indices = {}
            for position in {position for pair in pairs for position in pair}:
                column = flat_codes.take(
                    np.arange(position, len(flat_codes), len(flat_codes) // len(chunk))
                ).dictionary_encode()
                dictionaries[position] = np.asarray(column.dictionary)
                indices[position] = (
                    np.asarray(column.indices.fill_null(-1), np.int64) + 1
                )
            for pair, (left, right) in enumerate(pairs):
                a, b, counts = _count_code_combinations(
                    indices[left],
                    indices[right],
                    (len(dictionaries[left]), len(dictionaries[right])),
                )
                pair_counts = {
                    "a": dictionaries[left][a],
                    "b": dictionaries[right][b],
                    "count": counts,
                }
                yield pa.record_batch(
                    {"pair": np.full(len(counts), pair, np.int32), **pair_counts}
                )

    return _merge_partial_counts(
        encoded_df.mapInArrow(
            compute_partial_counts, "pair int, a long, b long, count long"
        ),
        num_cells,
    )
