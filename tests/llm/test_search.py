"""Tests for top-k similarity search against a brute-force implementation."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ebbwatch.llm.queries import nearest_embeddings
from ebbwatch.llm.queries_sql import NEAREST_EMBEDDINGS
from ebbwatch.llm.search import MAX_SCORE_CELLS, search_block, top_k
from ebbwatch.sources.tables import create_small_df
from tests.support import assert_same_rows, run_duckdb_query

TYPES = {"id": "bigint", "terms": "array<bigint>", "weights": "array<bigint>"}


def _table(spark, vectors):
    return create_small_df(
        spark, (dict(zip(TYPES, vector)) for vector in vectors), TYPES
    )


def _brute_force_top_k(queries, candidates, k, exclude_self):
    def clamped_dot(left, right):
        dot_product = sum(
            a * b for s, a in zip(*left) for t, b in zip(*right) if s == t
        )
        return max(min(dot_product, 2**63 - 1), 1 - 2**63)

    for query_id, *query in queries:
        eligible = [
            candidate
            for candidate in candidates
            if not exclude_self or candidate[0] != query_id
        ]
        ranked = sorted(
            (-clamped_dot(query, vector), match_id) for match_id, *vector in eligible
        )
        yield from (
            (query_id, rank, match_id, -neg_score)
            for rank, (neg_score, match_id) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize(
    ("largest", "skip_own"), [(2, True), (10**4, False), (10**8, True), (10**12, False)]
)
def test_sparse_top_k_handles_ties_and_duplicates_across_blocks(
    spark, largest, skip_own
):
    rng = random.Random(largest)

    def make_vector(vec_id):
        terms = [int(rng.paretovariate(0.4)) % 2**62 for _ in range(rng.randrange(8))]
        return vec_id, terms, [rng.randint(-largest, largest) for _ in terms]

    candidates = [
        *map(make_vector, range(-20, 150)),
        *((vec_id, [1], [2]) for vec_id in range(200, 290)),
    ]
    candidates += candidates[:5]
    queries = [*candidates[::7], candidates[0]]
    invalid = [
        (None, [1], [9]),
        (300, None, None),
        (301, [1, None], [9, 9]),
        (302, [1], [None]),
        (303, [1, 2], [9]),
    ]
    input_dfs = (
        _table(spark, rows + invalid).selectExpr("*", "0 score", "0 row")
        for rows in (queries, candidates)
    )
    result_df = top_k(*input_dfs, 6, skip_own, entries_per_block=100)
    assert Counter(map(tuple, result_df.collect())) == Counter(
        _brute_force_top_k(queries, candidates, 6, skip_own)
    )


def test_search_block_splits_queries_into_batches():
    matrix = np.random.default_rng(0).integers(-3, 4, (1000, 6))
    ids = np.arange(1000)
    vectors = pa.record_batch(
        {"row": ids, "id": ids, "terms": [np.arange(6)] * 1000, "weights": list(matrix)}
    )
    batches = list(search_block(vectors, vectors, 3, skip_own=False))
    assert len(batches) > 1000**2 // MAX_SCORE_CELLS > 1
    scores = matrix @ matrix.T
    top_ids = np.argsort(-scores, axis=1, kind="stable")[:, :3]
    expected = {
        (query, query, match, scores[query, match])
        for query in range(1000)
        for match in top_ids[query]
    }
    assert {
        tuple(row.values()) for row in pa.concat_tables(batches).to_pylist()
    } == expected


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    df = _table(spark, [(1, [], []), (2, [5], [-3])])
    assert sorted(map(tuple, top_k(df, df, 9, skip_own=True).collect())) == [
        (1, 1, 2, 0),
        (2, 1, 1, 0),
    ]
    assert top_k(df, df.limit(0), 9).count() == top_k(df.limit(0), df, 9).count() == 0


def test_nearest_embeddings_matches_reference_sql(spark, tmp_path, sample_dir):
    rng = random.Random(1)
    edge_cases = [
        None,
        [None] * 4,
        [math.nan, 0, 0, 0],
        [0, math.inf, 0, 0],
        [0.0] * 4,
        [-1e-9, 1 / 64, -1 / 64, 0.999],
    ]
    vectors = [
        (
            rng.choice(edge_cases)
            if rng.random() < 0.3
            else [rng.gauss(0, 1) for _ in range(4)]
        )
        for _ in range(400)
    ]
    rows = (
        {"vec_id": i - 100, "embedding": vector} for i, vector in enumerate(vectors)
    )
    embeddings_df = create_small_df(
        spark, rows, {"vec_id": "bigint", "embedding": "array<float>"}
    )
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    for data_dir in (str(tmp_path), sample_dir):
        assert_same_rows(
            nearest_embeddings(spark, data_dir),
            run_duckdb_query(data_dir, NEAREST_EMBEDDINGS),
        )
