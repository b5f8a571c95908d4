"""Score toxicity with a weighted k-nearest-neighbours (kNN) vote over labelled examples.

Abuse is often a few words in a long text, so cosine similarity over all words would only capture the topic. Vectors
therefore contain the TF-IDF-weighted terms associated with toxic labels, plus one background term for the rest of
the text. The background weight grows with how often clean texts of the same length use those terms, so a text with
an isolated ambiguous word is nearest to clean examples. A word absent from clean examples counts at any text length.

The index size is bounded by ``TrainingConfig``. It is shipped with the tasks, so scoring needs no shuffle.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    inline,
    lit,
    size,
    struct,
    xxhash64,
)

from ebbwatch.llm.batches import map_slices
from ebbwatch.llm.block_max import BlockMaxIndex
from ebbwatch.llm.columns import text_or_empty, with_struct_fields
from ebbwatch.llm.minhash import shingle_sets
from ebbwatch.llm.sampling import bounded_sample
from ebbwatch.llm.scratch import spill_to_scratch
from ebbwatch.llm.term_selection import select_discriminative_terms
from ebbwatch.llm.terms import term_vectors, term_vector_column
from ebbwatch.operators.columns import quoted
from ebbwatch.sources.storage import materialise

# Added to each neighbour's distance so that an exact match has a large but finite weight.
DISTANCE_FLOOR = 0.05
# Weight of the base-rate prior, roughly equal to one neighbour at a cosine similarity of 0.55.
PRIOR_VOTE = 3.0
MAX_EVIDENCE_EXAMPLES = 3
VECTOR_CACHE_SIZE = 4096
PREDICTION_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "toxic_terms": pa.list_(pa.string()),
        "evidence": pa.list_(
            pa.struct(
                {
                    "example_id": pa.int64(),
                    "cosine": pa.float64(),
                    "toxic": pa.float64(),
                }
            )
        ),
    }
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. A seeded sample is used above ``max_examples`` labels or ``max_postings`` postings."""

    max_examples: int = 100_000
    max_postings: int = 2_000_000
    max_terms: int = 5_000
    neighbours: int = 9
    # Minimum ratio of a term's frequency in toxic texts to its frequency in clean texts.
    min_rate_ratio: float = 12.0
    # A term outweighs the background term once it is this many times as frequent as in clean texts.
    outweighing_ratio: float = 100.0
    seed: int = 42


def _normalised_tfidf(
    terms: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return L2-normalised TF-IDF. Square-root TF makes it depend on relative counts rather than text length."""
    weights = np.sqrt(counts) * idf[terms]
    return terms, weights / math.sqrt(weights @ weights)


def _iter_sparse_rows(
    vectors: pa.StructArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    terms, counts = vectors.field("terms"), vectors.field("counts")
    offsets, terms, counts = (
        terms.offsets.to_numpy().tolist(),
        terms.values.to_numpy(),
        counts.values.to_numpy(),
    )
    return (
        (terms[start:end], counts[start:end])
        for start, end in zip(offsets, offsets[1:])
    )


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A kNN model. Examples with identical vectors share one index entry, with ``totals`` and ``toxic`` counts."""

    vocabulary: list[str]
    idf: np.ndarray
    dilution: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    totals: np.ndarray
    toxic: np.ndarray
    base_rate: float
    neighbours: int
    intercept: float = -math.inf
    slope: float = 0.0

    def nearest(
        self, terms: np.ndarray, counts: np.ndarray, spare: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``neighbours + spare`` nearest index entries and their cosine similarities."""
        return self.index.nearest(
            *_normalised_tfidf(terms, counts, self.idf), self.neighbours + spare
        )

    def vote(self, cosines: np.ndarray, totals: np.ndarray, toxic: np.ndarray) -> float:
        """Return the toxic fraction of the neighbours' votes, weighted by inverse squared distance.

        Weights are shifted so that an unrelated text has zero weight. Identical examples share the remaining
        neighbour slots.
        """
        slots = np.diff(np.minimum(np.cumsum(totals), self.neighbours), prepend=0)
        weights = slots * (
            (1 + DISTANCE_FLOOR - cosines) ** -2 - (1 + DISTANCE_FLOOR) ** -2
        )
        toxic_weight = (
            weights @ (toxic / np.maximum(totals, 1)) + PRIOR_VOTE * self.base_rate
        )
        return float(toxic_weight / (weights.sum() + PRIOR_VOTE))

    def judge(
        self, terms: np.ndarray, counts: np.ndarray
    ) -> tuple[float, list[str], list[tuple]]:
        """Return the calibrated score, matched terms and nearest examples for one text."""
        indices, cosines = self.nearest(terms, counts)
        totals = self.totals[indices]
        toxic = self.toxic[indices]
        logit = self.intercept + self.slope * self.vote(cosines, totals, toxic)
        evidence = zip(
            self.example_ids[indices].tolist(),
            cosines.tolist(),
            (toxic / totals).tolist(),
        )
        toxic_terms = [self.vocabulary[term] for term in terms[:-1]]
        return (
            (1 + math.tanh(logit / 2)) / 2,
            toxic_terms,
            list(evidence)[:MAX_EVIDENCE_EXAMPLES],
        )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample labelled texts and add ``family``, a single MinHash value that near-duplicates are likely to share."""

    def minhash(texts: pa.Array) -> pa.Array:
        min_hashes = [
            shingles[0] if len(shingles) else 0 for shingles in shingle_sets(texts, 3)
        ]
        return pa.array(np.array(min_hashes, np.uint64).view(np.int64))

    valid_labels = (
        labels.select(col("doc_id").cast("long"), col("toxic").cast("int"))
        .dropna()
        .filter("toxic in (0, 1)")
    )
    deduped_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = bounded_sample(deduped_labels, "doc_id", config.max_examples, config.seed)
    texts = docs.select(col("doc_id").cast("long"), text_or_empty("text").alias("text"))
    examples = (
        texts.join(broadcast(sample), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
    )
    return spill_to_scratch(
        examples.withColumn(
            "family", map_slices(col("text"), lambda: minhash, pa.int64())
        ),
        "examples",
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one text per ``family`` and label, so that rare words in heavily duplicated texts don't look predictive."""
    first_ids = materialise(
        examples.groupBy("family", "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id")
    )
    return examples.join(broadcast(first_ids), "doc_id").select("text", "toxic")


def _compute_idf(docs: DataFrame, vocabulary: list[str]) -> np.ndarray:
    """Compute smoothed IDF over all documents. The last (background) term occurs in each, giving the document count."""
    doc_terms = term_vector_column(text_or_empty("text"), vocabulary)["terms"]
    doc_freqs = np.ones(len(vocabulary) + 1)
    for term, count in (
        docs.select(explode(doc_terms).alias("term")).groupBy("term").count().collect()
    ):
        doc_freqs[term] += count
    return 1 + np.log(doc_freqs[-1] / doc_freqs)


def _build_index_entries(examples: DataFrame, config: TrainingConfig) -> DataFrame:
    """Return distinct vectors with their example counts, keeping the most frequent that fit in ``max_postings``."""
    by_vector = examples.groupBy("vector")
    entries = materialise(
        by_vector.agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("total"),
            F.sum("toxic").alias("toxic"),
        )
    )
    sort_key = struct(
        (-col("total")).alias("rarity"),
        xxhash64("vector", lit(config.seed)).alias("draw"),
    )
    sizes = entries.select(
        inline(array(sort_key)), size("vector.terms").alias("size")
    ).toArrow()
    sizes = sizes.sort_by([("rarity", "ascending"), ("draw", "ascending")])
    cutoffs = sizes.slice(
        np.searchsorted(np.cumsum(sizes["size"]), config.max_postings, side="right"), 1
    ).to_pylist()
    for cutoff in cutoffs:
        entries = entries.filter(
            sort_key
            < struct(
                *(lit(cutoff[n]).cast("long").alias(n) for n in ("rarity", "draw"))
            )
        )
    return entries


def _leave_one_out_votes(entries: DataFrame, model: ToxicityModel) -> np.ndarray:
    """Return (vote, label, count) rows from leave-one-out scoring of the indexed examples."""

    def compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = []
            for entry, vector in zip(
                batch.drop_columns("vector").to_pylist(),
                _iter_sparse_rows(batch["vector"]),
            ):
                indices, cosines = model.nearest(*vector, spare=1)
                is_self = model.example_ids[indices] == entry["doc_id"]
                for label, count in enumerate(
                    (entry["total"] - entry["toxic"], entry["toxic"])
                ):
                    if count:
                        vote = model.vote(
                            cosines,
                            model.totals[indices] - is_self,
                            model.toxic[indices] - label * is_self,
                        )
                        votes.append(
                            {"vote": round(vote, 3), "label": label, "count": count}
                        )
            yield pa.RecordBatch.from_pylist(votes)

    n_partitions = entries.sparkSession.sparkContext.defaultParallelism
    votes = entries.repartition(n_partitions).mapInArrow(
        compute_votes, "vote double, label long, count long"
    )
    return np.array(
        sorted(votes.groupBy("vote", "label").agg(F.sum("count")).collect()), float
    )


def platt_scaling(
    votes: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression of labels on votes with Platt (1999) smoothing, and return (intercept, slope)."""
    n_toxic = counts @ labels
    n_clean = counts @ (1 - labels)
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.stack([np.ones_like(votes), votes], axis=1)
    coefs = np.zeros(2)
    # A small L2 penalty keeps the slope well defined when all votes are equal.
    l2_penalty = np.diag([0, 1e-3])
    for _ in range(200):
        fitted = 1 / (1 + np.exp(-features @ coefs))
        hessian = (
            features.T @ (features * (counts * fitted * (1 - fitted))[:, None])
            + l2_penalty
        )
        step = np.linalg.solve(
            hessian, features.T @ (counts * (fitted - targets)) + l2_penalty @ coefs
        )
        coefs -= step / max(1, np.abs(step).max())
    return float(coefs[0]), float(coefs[1])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the documents listed in ``labels`` (``doc_id``, ``toxic``). IDF is computed over all ``docs``.

    Labels that are null, have no id or aren't 0 or 1 are ignored. An id with conflicting labels is treated as toxic,
    and an id with multiple texts uses the lexicographically smallest. With only one class, every text is scored at
    the smoothed base rate; with no examples, every text scores 0.
    """
    examples = _sample_examples(docs, labels, config)
    clean_rates = select_discriminative_terms(
        _deduplicate_examples(examples), config.min_rate_ratio, config.max_terms
    )
    vocabulary = list(clean_rates)
    idf = _compute_idf(docs, vocabulary)
    dilution = (
        config.outweighing_ratio
        * np.fromiter(clean_rates.values(), float)
        * idf[:-1] ** 2
    )
    entries = _build_index_entries(
        examples.withColumn(
            "vector", term_vector_column(col("text"), vocabulary, dilution)
        ),
        config,
    )

    table = entries.toArrow()
    vectors = list(_iter_sparse_rows(table["vector"].combine_chunks()))
    # Vectors with similar lengths and terms have similar weights, so sorting keeps the block-max bounds tight.
    order = sorted(
        range(len(vectors)),
        key=lambda i: (len(vectors[i][0]), *(part.tolist() for part in vectors[i])),
    )
    ids, totals, toxic = (
        table[name].to_numpy()[order] for name in ("doc_id", "total", "toxic")
    )
    index = BlockMaxIndex(
        [_normalised_tfidf(*vectors[i], idf) for i in order], len(vocabulary) + 1
    )
    base_rate = float(toxic.sum() / max(totals.sum(), 1))
    model = ToxicityModel(
        vocabulary,
        idf,
        dilution,
        index,
        ids,
        totals,
        toxic,
        base_rate,
        config.neighbours,
    )
    if not order:
        return model
    intercept, slope = platt_scaling(*_leave_one_out_votes(entries, model).T)
    return replace(model, intercept=intercept, slope=slope)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` (toxicity probability), ``toxic_terms`` and ``evidence`` (nearest examples) columns.

    Scores depend only on the text, which is never truncated, so duplicate rows get the same score. Null or empty
    texts score like any text without toxic terms. Ties between neighbours go to those with fewer terms. No shuffle
    is needed, and existing columns are preserved unless they share a name with an output column.
    """

    def create_scorer() -> Callable[[pa.Array], pa.Array]:
        vocabulary = pa.array(model.vocabulary, pa.string())

        @lru_cache(VECTOR_CACHE_SIZE)
        def predict(terms: bytes, counts: bytes) -> tuple:
            return model.judge(
                np.frombuffer(terms, np.int32), np.frombuffer(counts, np.int32)
            )

        def score_batch(texts: pa.Array) -> pa.Array:
            vectors = _iter_sparse_rows(term_vectors(texts, vocabulary, model.dilution))
            return pa.array(
                [
                    predict(terms.tobytes(), counts.tobytes())
                    for terms, counts in vectors
                ],
                PREDICTION_TYPE,
            )

        return score_batch

    return with_struct_fields(
        docs, map_slices(text_or_empty(text_col), create_scorer, PREDICTION_TYPE)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below ``threshold``, with only their original columns."""
    original_row = struct(*map(quoted, docs.columns)).alias("own")
    return (
        score_toxicity(docs.select(original_row, "text"), model)
        .filter(col("score") < threshold)
        .select("own.*")
    )
