"""Compute term frequencies. Terms are lowercased words plus prefix stems that group a word's inflected forms."""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from ebbwatch.llm.batches import (
    to_list_array,
    map_slices,
    lengths_to_offsets,
    ranges,
    split_words,
)

STEM_LENGTH = 5
TERM_COUNTS_TYPE = pa.struct(
    {"terms": pa.list_(pa.int32()), "counts": pa.list_(pa.int32())}
)


class TermFrequencies(NamedTuple):
    """Occurrence counts per (text, term) pair, sorted by text and term. ``terms`` are indices into ``names``."""

    names: pa.Array
    texts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


def _extract_terms(chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the alphanumeric words in ``chunks`` and their stems (e.g. ``idiot*``), with each term's chunk index."""
    lowered = pc.utf8_trim(pc.utf8_lower(chunks), ".,").cast(pa.string())
    is_alnum = pc.utf8_is_alnum(lowered).to_numpy(zero_copy_only=False)
    parts = pc.split_pattern_regex(lowered.filter(~is_alnum), r"[^\pL\pM\pN]+")
    words = pa.concat_arrays([lowered.filter(is_alnum), parts.flatten()])
    chunk_ids = np.append(
        np.flatnonzero(is_alnum),
        np.flatnonzero(~is_alnum)[pc.list_parent_indices(parts).to_numpy()],
    )
    lengths = pc.utf8_length(words).to_numpy()
    stems = pc.utf8_slice_codeunits(
        words.filter(lengths >= STEM_LENGTH), 0, STEM_LENGTH
    )
    terms = pa.concat_arrays(
        [words.filter(lengths > 0), pc.binary_join_element_wise(stems, "*", "")]
    )
    return terms, np.append(chunk_ids[lengths > 0], chunk_ids[lengths >= STEM_LENGTH])


def count_terms(texts: pa.Array, vocabulary: pa.Array | None = None) -> TermFrequencies:
    """Count the terms in each full text, restricted to ``vocabulary`` if given. Each distinct word is analysed once."""
    chunks, text_ids = split_words(texts)
    terms, chunk_ids = _extract_terms(chunks.dictionary)
    names = pc.unique(terms) if vocabulary is None else vocabulary
    term_ids = pc.index_in(terms, names).fill_null(-1).to_numpy()
    chunk_ids = chunk_ids[term_ids >= 0]
    term_ids = term_ids[term_ids >= 0]
    terms_per_chunk = np.bincount(chunk_ids, minlength=len(chunks.dictionary))
    codes = chunks.indices.to_numpy()
    matched_indices = np.flatnonzero(terms_per_chunk[codes])
    codes = codes[matched_indices]
    text_ids = text_ids[matched_indices]
    occurrences = term_ids[np.argsort(chunk_ids)][
        ranges(lengths_to_offsets(terms_per_chunk)[codes], terms_per_chunk[codes])
    ]
    pairs, counts = np.unique(
        np.repeat(text_ids, terms_per_chunk[codes]) << 32 | occurrences,
        return_counts=True,
    )
    return TermFrequencies(
        names, pairs >> 32, pairs.astype(np.int32), counts.astype(np.int32)
    )


def term_vectors(
    texts: pa.Array, vocabulary: pa.Array, dilution: np.ndarray
) -> pa.StructArray:
    """Return a sparse vector per text: sorted ``vocabulary`` indices (``terms``) and their ``counts``.

    A background term with the last index represents the rest of the text. Its count is 1, plus ``dilution[term]``
    times the text's length in bytes for each distinct vocabulary term in the text.
    """
    freqs = count_terms(texts, vocabulary)
    ends = np.searchsorted(freqs.texts, np.arange(len(texts)), side="right")
    background = (
        1
        + np.bincount(freqs.texts, dilution[freqs.terms], len(texts))
        * pc.binary_length(texts).to_numpy()
    )
    terms = np.insert(freqs.terms, ends, len(vocabulary))
    counts = np.insert(
        freqs.counts, ends, np.minimum(background, np.iinfo(np.int32).max)
    )
    offsets = lengths_to_offsets(np.diff(ends, prepend=0) + 1)
    return pa.StructArray.from_arrays(
        [to_list_array(offsets, terms), to_list_array(offsets, counts)],
        type=TERM_COUNTS_TYPE,
    )


def term_vector_column(
    text: Column, vocabulary: list[str], dilution: np.ndarray | None = None
) -> Column:
    """Apply ``term_vectors`` to a text column, which must not contain nulls. ``dilution`` defaults to zero."""
    dilution = np.zeros(len(vocabulary)) if dilution is None else dilution
    vectorise = partial(
        term_vectors, vocabulary=pa.array(vocabulary, pa.string()), dilution=dilution
    )
    return map_slices(text, lambda: vectorise, TERM_COUNTS_TYPE)
