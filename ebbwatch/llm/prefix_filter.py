"""Prefix filtering: split similar texts into small candidate groups without losing any matches (Xiao et al., 2008).

With every text's shingles sorted in the same global order, near-duplicates must share a shingle within a short
prefix of both. Any order gives the same edges. Sorting the rarest first fills each prefix with distinctive shingles,
so texts that only share a template or a long passage aren't grouped together.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, inline

from ebbwatch.llm.batches import (
    to_list_array,
    map_slices,
    lengths_to_offsets,
    ranges,
    iter_slices,
)
from ebbwatch.llm.minhash import SimilarityConfig, shingle_sets
from ebbwatch.sources.storage import materialise

# Only this many of the most frequent shingles are ranked by count; all others sort before them.
MAX_RANKED_SHINGLES = 250_000
_PREFIX_ENTRY_TYPE = pa.struct(
    {"shingle": pa.int64(), "size": pa.int64(), "largest_partner": pa.int64()}
)


def _common_shingles(
    texts: DataFrame, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingles repeated most often within slices of texts, sorted by value, and their repeat counts."""

    def count_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in iter_slices(batch["text"])
        ):
            shingles, counts = np.unique(
                np.concatenate(list(shingle_sets(chunk, shingle_words))),
                return_counts=True,
            )
            yield pa.record_batch(
                {"shingle": shingles.view(np.int64), "repeats": counts - 1}
            ).filter(counts > 1)

    grouped = (
        texts.select("text")
        .mapInArrow(count_repeats, "shingle long, repeats long")
        .groupBy("shingle")
    )
    ranked = (
        grouped.agg(F.sum("repeats").alias("repeats"))
        .orderBy(desc("repeats"))
        .limit(MAX_RANKED_SHINGLES)
    )
    table = ranked.toArrow().sort_by("shingle")
    return table["shingle"].to_numpy(), table["repeats"].to_numpy()


def compute_prefixes(
    texts: pa.Array,
    common_shingles: np.ndarray,
    repeat_counts: np.ndarray,
    similarity: SimilarityConfig,
) -> pa.Array:
    """Return each text's prefix: the shingles that could be the first one it shares with a near-duplicate.

    ``largest_partner`` bounds the size of a matching set. It decreases along the prefix, as fewer shingles can overlap.
    """
    percent = similarity.min_percent
    prefixes = []
    set_sizes = []
    cum_counts = lengths_to_offsets(repeat_counts)
    for shingles in shingle_sets(texts, similarity.shingle_words):
        shingles = shingles.view(np.int64)
        counts = (
            cum_counts[np.searchsorted(common_shingles, shingles, "right")]
            - cum_counts[np.searchsorted(common_shingles, shingles)]
        )
        prefixes.append(
            shingles[
                np.argsort(counts, kind="stable")[
                    : len(shingles) * (100 - percent) // 100 + 1
                ]
            ]
        )
        set_sizes.append(len(shingles))
    lengths = np.array([len(prefix) for prefix in prefixes])
    entry_set_sizes = np.repeat(set_sizes, lengths)
    max_overlap = entry_set_sizes - ranges(np.zeros_like(lengths), lengths)
    fields = [
        np.concatenate(prefixes),
        entry_set_sizes,
        max_overlap * (100 + percent) // percent - entry_set_sizes,
    ]
    return to_list_array(
        lengths_to_offsets(lengths),
        pa.StructArray.from_arrays(fields, type=_PREFIX_ENTRY_TYPE),
    )


def group_by_prefix(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Group ``texts`` (``doc_id``, ``weight``, ``text``) by ``hub`` so that each near-duplicate pair shares a group."""
    frequencies = _common_shingles(texts, similarity.shingle_words)
    prefixes = map_slices(
        col("text"),
        lambda: lambda chunk: compute_prefixes(chunk, *frequencies, similarity),
        pa.list_(_PREFIX_ENTRY_TYPE),
    )
    entries = materialise(texts.select("doc_id", "weight", inline(prefixes)))
    shingle_stats = entries.groupBy("shingle").agg(
        F.min("doc_id").alias("hub"),
        count("*").alias("texts"),
        F.min("size").alias("smallest"),
        F.max("largest_partner").alias("largest"),
    )
    shared_entries = entries.join(
        materialise(shingle_stats.filter("texts > 1")), "shingle"
    )
    candidates = shared_entries.filter(
        "smallest <= largest_partner and size <= largest"
    )
    return candidates.groupBy("hub", "doc_id").agg(F.max("weight").alias("weight"))
