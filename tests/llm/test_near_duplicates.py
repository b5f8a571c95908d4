"""Tests for near-duplicate detection and connected components against brute-force implementations."""

import random
from itertools import combinations

import numpy as np
import pytest

from ebbwatch.llm.components import connected_components
from ebbwatch.llm.minhash import SimilarityConfig, MinHashSketcher
from ebbwatch.llm.near_duplicates import (
    BLOCK_BYTES,
    MIN_BYTES,
    drop_near_duplicates,
    near_duplicate_groups,
)
from ebbwatch.llm.prefix_filter import group_by_prefix
from ebbwatch.llm.queries import duplicate_groups
from ebbwatch.sources.tables import read_table, create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import index_by_key, to_records


def _connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def _brute_force_deduplicate(texts, threshold_pct):
    def build_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    shingles = {doc_id: build_shingles(text) for doc_id, text in texts.items()}
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = (
        (a, b)
        for a, b, n in overlaps
        if n and 100 * n >= threshold_pct * (len(shingles[a]) + len(shingles[b]) - n)
    )
    return {
        doc_id: {
            "doc_id": doc_id,
            "n_shingles": len(shingles[doc_id]),
            "component_id": root,
            "kept": doc_id == root,
        }
        for doc_id, root in _connected_components(shingles, edges).items()
    }


def _generate_near_duplicates(rng, n_words, n_texts):
    """Generate texts by changing up to three words of a random earlier one, so many pairs lie near the threshold."""
    variants = [prose(rng, n_words).split()]
    while len(variants) < n_texts:
        variants.append(list(rng.choice(variants[: rng.choice([3, n_texts])])))
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            variants[-1][rng.randrange(n_words)] = prose(rng, 1)
    return [" ".join(words) for words in variants]


@pytest.mark.parametrize(
    ("percent", "block_bytes"), [(85, 20 * MIN_BYTES), (80, BLOCK_BYTES)]
)
def test_groups_match_brute_force_regardless_of_block_size(spark, percent, block_bytes):
    rng = random.Random(percent)
    numbers = [str(number) for number in range(24)]
    shared_prefix = prose(rng, 60)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "Few WORDS",
        "few\n\twords ",
        "É",
        "é",
        *(" ".join(numbers[:end]) for end in (24, 21, 17)),
    ]
    texts += (
        _generate_near_duplicates(rng, 120, 300)
        + _generate_near_duplicates(rng, 12, 30)
        + _generate_near_duplicates(rng, 20_000, 3)
    )
    texts += [
        f"{shared_prefix} {prose(rng, rng.randint(1, 40))}" for _ in range(80)
    ] + [prose(rng, 50)] * 200
    rng.shuffle(texts)
    groups_df = near_duplicate_groups(
        documents(spark, texts), SimilarityConfig(percent), block_bytes
    )
    assert index_by_key(groups_df, "doc_id") == _brute_force_deduplicate(
        dict(enumerate(texts)), percent
    )


def test_prefix_filter_does_not_group_texts_sharing_only_a_template(spark):
    template = prose(random.Random(5), 100)
    texts = [
        f"{template} {' '.join(f'{doc_id}-{position}' for position in range(10))}"
        for doc_id in range(500)
    ]
    docs_df = (
        documents(spark, [*texts, f"{texts[7]} too"])
        .coalesce(2)
        .selectExpr("*", "1 as weight")
    )
    assert sorted(
        map(tuple, group_by_prefix(docs_df, SimilarityConfig(85)).collect())
    ) == [(7, 7, 1), (7, 500, 1)]


def test_duplicate_groups_query_matches_brute_force(spark, tiny_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in to_records(read_table(spark, tiny_dir, "documents"))
    }
    assert index_by_key(
        duplicate_groups(spark, tiny_dir), "doc_id"
    ) == _brute_force_deduplicate(texts, 85)


def test_deduplication_keeps_one_row_per_group_and_all_null_id_rows(spark):
    rows = [(3, "a b"), (2, "A  b"), (2, "A  b"), (5, "c"), (5, "d"), (6, "d")]
    rows += [(None, "c"), (None, "c"), (7, None), (8, "")]
    docs_df = documents(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    deduplicated_df = drop_near_duplicates(
        docs_df.selectExpr("text", "doc_id", "'own' as kept", "1 as weight")
    )
    assert deduplicated_df.columns == ["text", "doc_id", "kept", "weight"]
    assert sorted((str(row.doc_id), row.text) for row in deduplicated_df.collect()) == [
        *(
            ("2", "A  b"),
            ("5", "c"),
            ("7", None),
            ("8", ""),
            ("None", "c"),
            ("None", "c"),
        )
    ]


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_minhash_signatures_estimate_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    sketcher = MinHashSketcher(SimilarityConfig())
    estimates = []
    for _ in range(200):
        hashes = rng.integers(0, 2**64, size, np.uint64)
        left = np.sort(hashes[: 3 * size // 4])
        right = np.sort(hashes[size // 4 :])
        assert np.isin(sketcher.signature(left), left).all()
        estimates.append(np.mean(sketcher.signature(left) == sketcher.signature(right)))
    assert (
        np.mean(estimates) == pytest.approx(0.5, abs=0.01) and np.std(estimates) < 0.05
    )


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_lsh_banding_meets_false_negative_bound(percent):
    bands, rows_per_band = SimilarityConfig(percent).banding()
    assert (
        1 - (percent / 100) ** rows_per_band
    ) ** bands <= 1e-6 and bands * rows_per_band <= 420


def test_contraction_finds_components_of_path_star_and_pair_graphs(spark):
    nodes = random.Random(1).sample(range(-1000, 1000), 700)
    edges = [
        *zip(nodes[:299], nodes[1:300]),
        *((nodes[300], node) for node in nodes[301:650]),
    ]
    edges += [*zip(nodes[650::2], nodes[651::2]), edges[0], (nodes[0], nodes[0])]
    edges_df = create_small_df(
        spark, ({"a": a, "b": b} for a, b in edges), {"a": "bigint", "b": "bigint"}
    )
    assert dict(
        connected_components(edges_df, links_per_task=60).collect()
    ) == _connected_components(nodes, edges)
