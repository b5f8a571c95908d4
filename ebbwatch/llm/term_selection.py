"""Select terms that distinguish toxic from clean texts (feature selection as in Yang and Pedersen, 1997)."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, exists, explode, octet_length

from ebbwatch.llm.batches import iter_slices
from ebbwatch.llm.terms import count_terms, term_vector_column
from ebbwatch.sources.storage import materialise

ROUNDS = 3
# Terms with a lower document frequency are not tested.
MIN_DOC_FREQ = 3
_COUNT_COLUMNS = ("texts", "toxic_texts", "uses", "toxic_uses")


def _count_term_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each term's document and occurrence counts per slice, for all texts and for toxic texts only."""
    for batch in batches:
        labels = batch["toxic"].to_numpy()
        for texts in iter_slices(batch["text"]):
            freqs = count_terms(texts)
            toxic = labels[freqs.texts]
            weights = (None, toxic, freqs.counts, freqs.counts * toxic)
            sums = (
                np.bincount(freqs.terms, weight, len(freqs.names)).astype(np.int64)
                for weight in weights
            )
            yield pa.record_batch([freqs.names, *sums], ["term", *_COUNT_COLUMNS])
            labels = labels[len(texts) :]


def _find_candidate_terms(
    examples: DataFrame, min_rate_ratio: float, max_terms: int
) -> tuple[dict[str, float], int]:
    """Return terms overrepresented in toxic texts, with their rate per byte of clean text, and the number tested."""
    label_bytes = dict(
        examples.groupBy("toxic").agg(F.sum(octet_length("text") + 1)).collect()
    )
    if len(label_bytes) < 2:
        return {}, 0
    partial_counts = examples.mapInArrow(
        _count_term_frequencies,
        ", ".join(["term string", *(f"{name} long" for name in _COUNT_COLUMNS)]),
    )
    totals = partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    tested_terms = materialise(totals.filter(col("texts") >= MIN_DOC_FREQ))
    clean_rate = (col("uses") - col("toxic_uses")) / label_bytes[0]
    toxic_rate = col("toxic_uses") / label_bytes[1]
    candidates = tested_terms.filter(toxic_rate >= min_rate_ratio * clean_rate).orderBy(
        desc("toxic_texts"), "term"
    )
    return (
        dict(candidates.limit(max_terms).select("term", clean_rate).collect()),
        tested_terms.count(),
    )


def _log_likelihood(n_toxic: np.ndarray, n_docs: np.ndarray) -> np.ndarray:
    return sum(
        count * np.log(np.maximum(count, 1) / np.maximum(n_docs, 1))
        for count in (n_toxic, n_docs - n_toxic)
    )


def _find_significant_terms(
    doc_terms: DataFrame, term_count: int, min_gain: float
) -> list[int]:
    """Return the ids of terms significantly associated with toxicity (G-test). The last term occurs in every text."""
    n_docs, n_toxic = np.zeros((2, term_count))
    by_term = doc_terms.select(explode("terms").alias("term"), "toxic").groupBy("term")
    for term, *counts in by_term.agg(F.count("*"), F.sum("toxic")).collect():
        n_docs[term], n_toxic[term] = counts
    log_lik = _log_likelihood(n_toxic, n_docs) + _log_likelihood(
        n_toxic[-1] - n_toxic, n_docs[-1] - n_docs
    )
    above_base_rate = n_toxic * n_docs[-1] > n_docs * n_toxic[-1]
    return np.flatnonzero(
        above_base_rate
        & (n_toxic >= MIN_DOC_FREQ)
        & (log_lik - log_lik[-1] >= min_gain)
    ).tolist()


def select_discriminative_terms(
    examples: DataFrame, min_rate_ratio: float, max_terms: int
) -> dict[str, float]:
    """Select up to ``max_terms`` terms and return their occurrence rates per byte of clean text.

    ``examples`` (``text``, ``toxic``) must be independent samples. Each round removes the texts that contain a
    selected term. This lowers the toxic base rate of the remaining texts, so terms from an underrepresented language
    or topic reach significance with fewer examples.
    """
    clean_rates, n_tested = _find_candidate_terms(examples, min_rate_ratio, max_terms)
    if not clean_rates:
        return {}
    vocabulary, selected_ids = list(clean_rates), []
    doc_terms = materialise(
        examples.select(
            term_vector_column(col("text"), vocabulary)["terms"].alias("terms"), "toxic"
        )
    )
    for _ in range(ROUNDS):
        # An unrelated term reaches gain g with probability below exp(-g), so false positives are rare.
        if not (
            new_ids := _find_significant_terms(
                doc_terms, len(vocabulary) + 1, math.log(1 + n_tested)
            )
        ):
            break
        selected_ids += new_ids
        doc_terms = doc_terms.filter(~exists("terms", lambda term: term.isin(new_ids)))
    return {
        vocabulary[term_id]: clean_rates[vocabulary[term_id]]
        for term_id in sorted(selected_ids)
    }
