"""Tests for the block-max index against brute force and toxicity scoring on held-out data. Insults are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ebbwatch.llm.block_max import BlockMaxIndex
from ebbwatch.llm.queries import is_held_out, toxicity_scores
from ebbwatch.llm.terms import count_terms
from ebbwatch.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    platt_scaling,
    score_toxicity,
)
from ebbwatch.sources.tables import read_table, create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_same_rows, index_by_key, pairwise_auc, to_records

INSULTS = ["zwerp", "quonk", "vyx", "wrzl", "xorbish", "yzzq"]


def _make_labels_df(spark, pairs):
    rows = ({"doc_id": doc_id, "toxic": label} for doc_id, label in pairs)
    return create_small_df(spark, rows, {"doc_id": "bigint", "toxic": "int"})


@pytest.mark.parametrize("block_size", [1, 8, 1000])
def test_block_max_index_returns_exact_nearest_neighbors(block_size):
    rng = np.random.default_rng(block_size)
    matrix = rng.integers(1, 3, (600, 30)) * (
        rng.random((600, 30)) < 0.7 ** np.arange(30) + 0.01
    )
    matrix = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    sparse_vectors = [(np.flatnonzero(row), row[row > 0]) for row in matrix]
    index = BlockMaxIndex(sparse_vectors[:500], 30, block_size)
    for query, row in zip(sparse_vectors[450:], matrix[450:]):
        similarities = (matrix[:500] @ row).round(9)
        expected = np.argsort(-similarities, kind="stable")[:7]
        actual, scores = index.nearest(*query, 7)
        assert actual.tolist() == expected.tolist() and scores == pytest.approx(
            similarities[expected]
        )


def test_count_terms_includes_words_and_stems():
    texts = ["", "Idiots, IDIOTIC!! été-2 ... (idiot)", " a\u00a0b a.", "!!"]
    actual = count_terms(pa.array(texts))
    expected = Counter()
    for i, text in enumerate(texts):
        words = re.findall(r"\w+", text.lower())
        expected.update(
            (i, term)
            for term in words + [f"{word[:5]}*" for word in words if len(word) >= 5]
        )
    assert (
        dict(
            zip(
                zip(actual.texts, actual.names.take(actual.terms).to_pylist()),
                actual.counts,
            )
        )
        == expected
    )


def test_platt_scaling_recovers_logistic_coefficients():
    votes = np.linspace(0, 1, 11)
    probs = 1 / (1 + np.exp(4 - 9 * votes))
    coefficients = platt_scaling(
        np.tile(votes, 2),
        np.repeat([0, 1], 11),
        1e6 * np.concatenate([1 - probs, probs]),
    )
    assert coefficients == pytest.approx((-4, 9), abs=0.01)


@pytest.fixture(scope="module")
def labelled(spark):
    """Return documents and labels. Every fifth text is toxic; one has 30 near-duplicates with irrelevant other words."""
    rng = random.Random(1)
    texts = [
        f"{prose(rng, 100)} {' '.join(rng.sample(INSULTS, 3 * (i % 5 == 0)))}"
        for i in range(400)
    ]
    texts += [f"{texts[0]} harmless words {i}" for i in range(30)]
    pairs = [(doc_id, int(doc_id % 5 == 0 or doc_id >= 400)) for doc_id in range(430)]
    edge_case_pairs = [*pairs[:9], (1, None), (None, 1), (2, 7), (5, 0), (9999, 1)]
    return documents(spark, texts), _make_labels_df(spark, pairs + edge_case_pairs)


def test_detects_toxic_terms_at_any_position_and_reports_evidence(spark, labelled):
    model = fit_toxicity(*labelled)
    clean_text = prose(random.Random(2), 100_000)
    assert {term for term in model.vocabulary if "*" not in term} == set(INSULTS)
    texts = [
        f"{clean_text} ZWERP!! (vyx)",
        "quonk",
        "quonk",
        clean_text,
        "harmless words",
        *EDGE_CASE_TEXTS,
    ]
    rows = to_records(score_toxicity(documents(spark, texts), model))
    assert all(row["score"] > 0.9 for row in rows[:3]) and all(
        0 < row["score"] < 0.1 for row in rows[3:]
    )
    assert (
        sorted(rows[0]["toxic_terms"]) == ["vyx", "zwerp", "zwerp*"]
        and rows[1]["evidence"] == rows[2]["evidence"]
    )
    assert all(
        example["example_id"] % 5 == 0 and example["toxic"] == 1
        for example in rows[0]["evidence"]
    )
    non_toxic_df = drop_toxic(
        documents(spark, texts).selectExpr("*", "1 as score"), model
    )
    assert [(row["text"], row["score"]) for row in to_records(non_toxic_df)] == [
        (text, 1) for text in texts[3:]
    ]


def test_ambiguous_term_is_scored_by_relative_frequency(spark):
    """The term is frequent in toxic texts and appears once in every sixth long clean text."""
    rng = random.Random(3)
    toxic_texts = [
        f"{prose(rng, 30 * (1 + i % 4))} {'quonk ' * (1 + i % 4)}" for i in range(60)
    ]
    clean_texts = [f"{prose(rng, 400)} {'quonk' * (i % 6 == 0)}" for i in range(240)]
    labels_df = _make_labels_df(
        spark, [(doc_id, int(doc_id < 60)) for doc_id in range(300)]
    )
    model = fit_toxicity(documents(spark, toxic_texts + clean_texts), labels_df)
    texts = [
        "You quonk.",
        f"{prose(rng, 30)} quonk " * 3000,
        f"{prose(rng, 500)} quonk",
        " ".join(clean_texts),
    ]
    scores = [
        row["score"]
        for row in to_records(score_toxicity(documents(spark, texts), model))
    ]
    assert min(scores[:2]) > 0.9 and max(scores[2:]) < 0.1


def test_vocabulary_includes_rare_and_common_toxic_terms(spark):
    rng = random.Random(4)
    suffixes = ["zwerp"] * 100 + ["vyx"] * 4 + [""] * 200
    labels_df = _make_labels_df(
        spark, [(doc_id, int(bool(suffix))) for doc_id, suffix in enumerate(suffixes)]
    )
    model = fit_toxicity(
        documents(spark, [f"{prose(rng, 100)} {suffix}" for suffix in suffixes]),
        labels_df,
    )
    assert model.vocabulary == ["zwerp", "zwerp*", "vyx"]


def test_model_respects_configured_size_limits(labelled):
    model = fit_toxicity(
        *labelled, TrainingConfig(max_examples=200, max_postings=12, max_terms=4)
    )
    assert (
        len(model.vocabulary) == 4
        and 100 < model.totals.sum() < 200
        and 4 <= len(model.totals) <= 13
    )


@pytest.mark.parametrize(
    ("pairs", "score"), [([], 0), ([(0, 0), (1, 0)], 1 / 4), ([(0, 1)], 2 / 3)]
)
def test_handles_single_class_or_empty_training_set(spark, pairs, score):
    docs_df = documents(spark, EDGE_CASE_TEXTS).coalesce(1)
    scores = [
        row["score"]
        for row in to_records(
            score_toxicity(
                docs_df, fit_toxicity(docs_df, _make_labels_df(spark, pairs))
            )
        )
    ]
    assert scores == pytest.approx([score] * len(EDGE_CASE_TEXTS))


def test_held_out_scores_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scores = toxicity_scores(spark, sample_dir).toArrow()
    labels_df = read_table(spark, sample_dir, "labels")
    labels_by_id = index_by_key(labels_df, "doc_id")
    held_out_rows = (
        row
        for row in to_records(scores)
        if row["held_out"] and row["doc_id"] in labels_by_id
    )
    eval_rows = [
        row | {"churn": labels_by_id[row["doc_id"]]["toxic"]} for row in held_out_rows
    ]
    assert pairwise_auc(eval_rows, "score") > 0.8
    assert np.mean([row["predicted"] == row["churn"] for row in eval_rows]) > 0.95

    flipped_df = labels_df.withColumn(
        "toxic", labels_df.toxic.bitwiseXOR(is_held_out(labels_df.doc_id).cast("int"))
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    read_table(spark, sample_dir, "documents").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(toxicity_scores(spark, str(tmp_path)), scores)
