"""Exact top-k inner product search using exhaustive term-at-a-time accumulation.

Queries and candidates are hash-partitioned into blocks of bounded size, and each (query block, candidate block) pair
is cogrouped. Within a group, each query term's weighted postings are accumulated into a dense score array, and a
partial sort selects the block's top k. The per-block results are then merged for each query.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ebbwatch.operators.columns import quoted
from ebbwatch.sources.storage import materialise

ENTRIES_PER_BLOCK = 1 << 19
# The score matrix for one query batch should fit in the CPU cache.
MAX_SCORE_CELLS = 1 << 18
# Posting lists covering at least this fraction of a block are stored dense, as a vector add beats a scatter-add.
DENSITY_THRESHOLD = 1 / 8
_VECTOR_TYPES = {"id": "long", "terms": "array<long>", "weights": "array<long>"}
_HIT_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("query_row", "query_id", "id", "score")}
)
_LONG = np.iinfo(np.int64)


def quantise(
    vectors: DataFrame, id_col: str, vector_col: str, scale: float
) -> DataFrame:
    """Convert dense vectors to sparse integer vectors (``id``, ``terms``, ``weights``) using floor(scale * x).

    Vectors that are null or contain a null or non-finite component are dropped. Weights saturate at 64 bits.
    """
    vector = col(quoted(vector_col)).cast("array<double>")
    valid_df = vectors.where(forall(vector, lambda x: F.abs(x) < float("inf")))
    entries = transform(
        vector, lambda x, i: struct(i.alias("term"), floor(x * scale).alias("weight"))
    )
    sparse_df = valid_df.select(
        col(quoted(id_col)).alias("id"),
        F.filter(entries, lambda e: e["weight"] != 0).alias("e"),
    )
    return sparse_df.select(
        "id", col("e.term").alias("terms"), col("e.weight").alias("weights")
    )


def _postings(
    vectors: pa.RecordBatch, dtype: type
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (term, row indices, weights) for each term. Weights of duplicate terms within a row are summed."""
    terms = vectors["terms"].flatten().to_numpy()
    if not len(terms):
        return
    order = np.argsort(terms, kind="stable")
    terms = terms[order]
    rows = pc.list_parent_indices(vectors["terms"]).to_numpy()[order]
    pair_starts = np.flatnonzero(
        np.append(True, (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1]))
    )
    weights = np.add.reduceat(
        vectors["weights"].flatten().to_numpy()[order].astype(dtype),
        pair_starts,
        dtype=dtype,
    )
    unique_terms, starts = np.unique(terms[pair_starts], return_index=True)
    yield from zip(
        unique_terms.tolist(),
        np.split(rows[pair_starts], starts[1:]),
        np.split(weights, starts[1:]),
    )


def _score_type(queries: pa.RecordBatch, candidates: pa.RecordBatch) -> type:
    """Return the narrowest integer dtype that no partial sum can overflow, using the Cauchy-Schwarz bound."""
    bound = 1.0
    for vectors in (queries, candidates):
        squared_norms = np.ones(len(vectors))
        for _, rows, weights in _postings(vectors, float):
            squared_norms[rows] += weights**2
        bound *= np.sqrt(squared_norms.max())
    return next(
        (
            dtype
            for dtype in (np.int16, np.int32, np.int64)
            if bound < 0.99 * np.iinfo(dtype).max
        ),
        object,
    )


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``k`` scores, breaking ties by lowest column index."""
    k = min(k, scores.shape[1])
    kth_scores = np.partition(scores, -k, axis=1)[:, -k]
    rows, columns = np.divmod(
        np.flatnonzero(scores >= kth_scores[:, None]), scores.shape[1]
    )
    order = np.lexsort((scores[rows, columns] == kth_scores[rows], rows))
    order = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return rows[order], columns[order]


def search_block(
    queries: pa.RecordBatch, candidates: pa.RecordBatch, k: int, skip_own: bool
) -> Iterator[pa.Table]:
    """Yield the top ``k`` hits for each query. ``candidates`` must be sorted by id."""
    dtype = _score_type(queries, candidates)
    ids = candidates["id"].to_numpy()
    index = {}
    for term, rows, weights in _postings(candidates, dtype):
        if len(rows) >= DENSITY_THRESHOLD * len(ids):
            dense = np.zeros(len(ids), dtype)
            dense[rows] = weights
            rows, weights = None, dense
        index[term] = rows, weights

    batch_size = max(1, MAX_SCORE_CELLS // len(ids))
    for batch in (
        queries.slice(start, batch_size) for start in range(0, len(queries), batch_size)
    ):
        scores = np.zeros((len(batch), len(ids)), dtype)
        for term, query_rows, query_weights in _postings(batch, dtype):
            if term in index:
                rows, weights = index[term]
                scores[
                    query_rows if rows is None else np.ix_(query_rows, rows)
                ] += np.outer(query_weights, weights)
        if dtype is object:
            scores = scores.clip(-_LONG.max, _LONG.max).astype(np.int64)
        query_ids = batch["id"].to_numpy()
        sentinel = np.iinfo(scores.dtype).min
        if skip_own:
            scores[query_ids[:, None] == ids] = sentinel
        row, column = _top_k_indices(scores, k)
        hits = [
            batch["row"].take(row),
            query_ids[row],
            ids[column],
            scores[row, column].astype(np.int64),
        ]
        yield pa.table(hits, schema=_HIT_SCHEMA).filter(scores[row, column] != sentinel)


def _assign_blocks(
    vectors: DataFrame, entries_per_block: int
) -> tuple[DataFrame, Column, Column]:
    """Return the valid vectors with a ``row`` id, plus expressions for a row's block id and for all block ids."""
    has_no_nulls = size(array_compact("terms")) + size(
        array_compact("weights")
    ) == 2 * size("terms")
    valid_df = vectors.where(
        col("id").isNotNull() & (size("terms") == size("weights")) & has_no_nulls
    )
    typed_cols = (
        col(name).cast(dtype).alias(name) for name, dtype in _VECTOR_TYPES.items()
    )
    # Materialise the row ids so that block assignment is stable across reads and task retries.
    indexed_df = materialise(
        valid_df.select(monotonically_increasing_id().alias("row"), *typed_cols)
    )
    n_blocks = -(
        -(indexed_df.agg(F.sum(size("terms") + 1)).first()[0] or 1) // entries_per_block
    )
    all_blocks = explode(sequence(lit(0), lit(n_blocks - 1)))
    return indexed_df, pmod(xxhash64("row"), lit(n_blocks)).cast("int"), all_blocks


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own: bool = False,
    entries_per_block: int = ENTRIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product as ``query_id``, ``rank``, ``id``, ``score``.

    Both inputs need integer ``id``, ``terms`` and ``weights``; other columns are ignored. All candidates are ranked,
    including those with zero or negative scores, and ties go to the smaller id. ``skip_own`` excludes candidates with
    the query's id. Rows containing nulls or mismatched array lengths are dropped. Queries and candidates are not
    deduplicated, and an empty input returns no rows. Scores saturate at 64 bits.
    """

    def search_block_pair(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        if not len(query_table) or not len(candidate_table) or k < 1:
            return _HIT_SCHEMA.empty_table()
        blocks = (
            table.combine_chunks().to_batches()[0]
            for table in (query_table, candidate_table.sort_by("id"))
        )
        return pa.concat_tables(search_block(*blocks, k, skip_own))

    queries, query_block, all_query_blocks = _assign_blocks(queries, entries_per_block)
    candidates, candidate_block, all_candidate_blocks = _assign_blocks(
        candidates, entries_per_block
    )
    keys = ("query_block", "candidate_block")
    query_groups = queries.select(
        "*", query_block.alias(keys[0]), all_candidate_blocks.alias(keys[1])
    ).groupBy(*keys)
    candidate_groups = candidates.select(
        "*", all_query_blocks.alias(keys[0]), candidate_block.alias(keys[1])
    ).groupBy(*keys)
    hits = query_groups.cogroup(candidate_groups).applyInArrow(
        search_block_pair, from_arrow_schema(_HIT_SCHEMA)
    )
    # Spark applies the per-query limit of k both before and after the shuffle.
    rank = row_number().over(
        Window.partitionBy("query_row").orderBy(desc("score"), "id")
    )
    return hits.select("query_id", rank.alias("rank"), "id", "score").where(
        col("rank") <= k
    )
