"""Tests for sequence packing: genetic search against known optima, and exact round trips of whole documents."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbwatch.llm.genetic import UNPLACED, Island
from ebbwatch.llm.packing import (
    GeneticSearchConfig,
    assemble_sequences,
    pack_documents,
    pack_pieces,
)
from ebbwatch.llm.queries import BYTE_TOKENIZER, packing_plan
from ebbwatch.sources.tables import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, load_reference_tokenizer, prose
from tests.support import assert_same_rows, to_records


def _brute_force_min_bins(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    options = {
        tuple(sorted((*loads[:i], load + first, *loads[i + 1 :])))
        for i, load in enumerate((*loads, 0))
    }
    return min(
        _brute_force_min_bins(rest, capacity, option)
        for option in options
        if max(option) <= capacity
    )


def _generate_triplet_lengths(count):
    """Generate length triplets that exactly fill ``count`` bins of capacity 1000, a hard case for greedy packing."""
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, count)
    second = rng.integers(250, 260, count)
    return np.concatenate([first, second, 1000 - first - second])


def _sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["offset"]):
        sequences[row["sequence_id"]].append(row)
    for pieces in sequences.values():
        *offsets, end = accumulate((piece["length"] for piece in pieces), initial=0)
        assert [piece["offset"] for piece in pieces] == offsets and end <= capacity
    return sequences


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=8))
def test_packings_are_valid_and_lower_bound_never_exceeds_optimum(lengths):
    island = Island(np.array(lengths), 20, [1])
    for packing in island.evolve([], 3, 10):
        loads = island.fills(packing)
        assert 0 < loads.min() and loads.max() <= 20 and loads.sum() == sum(lengths)
        assert island.fewest_bins() <= _brute_force_min_bins(lengths, 20) <= len(loads)


def test_crossover_injects_whole_bins_and_unassigns_displaced_items():
    island = Island(_generate_triplet_lengths(40), 1000, [2])
    receiver = island.founder(0)
    donor = island.founder(0.5)
    child = island.crossover(receiver, donor)
    injected = child > receiver.max()
    for bin_id in set(child[injected]):
        [donor_bin_id] = set(donor[child == bin_id])
        assert ((donor == donor_bin_id) == (child == bin_id)).all()
        assert island.fills(donor)[donor_bin_id] >= np.median(island.fills(donor))
    assert (
        (child == UNPLACED) == (np.isin(receiver, receiver[injected]) & ~injected)
    ).all()
    repaired = island.reinsert(island.mutate(child))
    assert repaired.min() == 0 and island.fills(repaired).max() <= 1000


def test_genetic_search_outperforms_best_fit_and_is_deterministic(spark):
    lengths = _generate_triplet_lengths(60)
    pieces_df = create_small_df(
        spark, ({"length": length} for length in lengths.tolist()), {"length": "bigint"}
    )
    packed_df = pack_pieces(pieces_df, 1000, GeneticSearchConfig(generations=60))
    greedy_excess = len(set(Island(lengths, 1000, [0]).founder(0))) - 60
    assert 0 <= len(_sequences(to_records(packed_df), 1000)) - 60 < greedy_excess / 2
    assert_same_rows(
        pack_pieces(pieces_df, 1000, GeneticSearchConfig(generations=60)), packed_df
    )


def test_packing_preserves_all_rows_across_shards(spark, many_partitions):
    rng = random.Random(3)
    reference = load_reference_tokenizer(BYTE_TOKENIZER)
    texts = [*EDGE_CASE_TEXTS, "a" + " a" * 62, "a" + " a" * 63, prose(rng, 3000)]
    texts += [prose(rng, i % 30 + 1) for i in range(200)]
    texts, doc_ids = [*texts, *["again"] * 101], [*range(len(texts)), *[-1] * 100, None]
    docs_df = (
        documents(spark, texts, doc_ids)
        .coalesce(2)
        .selectExpr("*", "1 as length", "2 as item")
    )
    packed_df = pack_documents(
        docs_df,
        BYTE_TOKENIZER,
        capacity=64,
        end_id=7,
        search=GeneticSearchConfig(pieces_per_shard=100),
    )

    expected = Counter()
    for doc_id, text in zip(doc_ids, texts):
        tokens = [*reference.encode(text or "", add_special_tokens=False).ids, 7]
        bounds = [0, *range(len(tokens) % 64 or 64, len(tokens) + 1, 64)]
        expected.update(
            (doc_id, i, a, tuple(tokens[a:b]))
            for i, (a, b) in enumerate(zip(bounds, bounds[1:]))
        )
    rows = to_records(packed_df)
    pieces = (
        (
            row["doc_id"],
            row["piece"],
            row["start"],
            tuple(np.frombuffer(row["ids"], "<u4")),
        )
        for row in rows
    )
    assert Counter(pieces) == expected
    sequences = _sequences(rows, 64)
    assert 64 * len(sequences) < 1.05 * sum(row["length"] for row in rows)
    expected_ids = {
        seq_id: b"".join(piece["ids"] for piece in pieces)
        for seq_id, pieces in sequences.items()
    }
    assert {
        row["sequence_id"]: row["ids"]
        for row in to_records(assemble_sequences(packed_df))
    } == expected_ids


def test_edge_case_lengths_are_packed_in_separate_sequences(spark):
    pieces_df = spark.sql(
        "select explode(array(null, 0, 10, 11, 4, 6)) as length, 'x' as item, 'y' as offset"
    )
    rows = {row["length"]: row for row in to_records(pack_pieces(pieces_df, 10))}
    assert (
        len({row["sequence_id"] for row in rows.values()}) == 5
        and rows[4]["sequence_id"] == rows[6]["sequence_id"]
    )
    assert (
        list(rows[6]) == ["length", "item", "sequence_id", "offset"]
        and rows[6]["item"] == "x"
    )


def test_packing_plan_includes_checksums(spark, tmp_path):
    text = prose(random.Random(4), 1000)
    documents(spark, [text, None]).write.parquet(str(tmp_path / "documents.parquet"))
    ids = np.array(
        [*load_reference_tokenizer(BYTE_TOKENIZER).encode(text).ids, 0], "<u4"
    )
    actual = sorted(
        (r["doc_id"], r["piece"], r["ids_crc32"])
        for r in to_records(packing_plan(spark, str(tmp_path)))
    )
    assert actual == [
        (0, 0, zlib.crc32(ids[:-2048])),
        (0, 1, zlib.crc32(ids[-2048:])),
        (1, 0, zlib.crc32(ids[-1:])),
    ]
