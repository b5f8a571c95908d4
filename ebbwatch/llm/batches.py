"""Utilities for processing Arrow batches of text in size-bounded slices within a task."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

SLICE_SIZE = 3 << 20


def iter_slices(values: pa.Array, target_size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``target_size`` string bytes or list elements, never splitting a value."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    end_offsets = np.cumsum(lengths.to_numpy(), dtype=np.int64)
    start = 0
    while start < len(values):
        stop = int(
            np.searchsorted(end_offsets, end_offsets[start] + target_size, side="right")
        )
        yield values[start:stop]
        start = stop


def map_slices(
    values: Column,
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: pa.DataType,
) -> Column:
    """Transform ``values`` slice by slice in an Arrow UDF. Values must be non-null strings or lists.

    ``make_transform`` is called once per task and returns the function to apply. No other column leaves the JVM.
    """

    @arrow_udf(from_arrow_type(return_type))
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = None
        for batch in batches:
            transform = transform or make_transform()
            yield from map(transform, iter_slices(batch))

    return compute(values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + lengths[i])`` for every ``i`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split on ASCII whitespace and return all words in order, along with the index of each word's source text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.not_equal(pc.binary_length(words), 0)
    return (
        words.dictionary_encode().filter(is_nonempty),
        pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy(),
    )
