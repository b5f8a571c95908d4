"""Word shingling, one-permutation MinHash, and exact near-duplicate matching within a bounded block of texts."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ebbwatch.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    iter_slices,
    split_words,
)

SKETCH_TYPE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "fingerprint": pa.binary(),
        "buckets": pa.list_(pa.int64()),
    }
)
# SplitMix64 generator constants.
_STEP, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate similarity threshold and target false negative rate for LSH bucketing."""

    min_percent: int = 80
    shingle_words: int = 5
    # False negative rate for a pair exactly at ``min_percent``; it drops steeply at higher similarity.
    miss_chance: float = 1e-6
    max_bins: int = 420

    def banding(self) -> tuple[int, int]:
        """Return (number of bands, bins per band) for the longest, most selective LSH bands within ``max_bins``."""
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must be above 0 and at most 100")

        def count_bands(band_size: int) -> int:
            match_prob = (self.min_percent / 100) ** band_size
            return (
                1
                if match_prob == 1
                else math.ceil(math.log(self.miss_chance) / math.log1p(-match_prob))
            )

        band_size = 1
        while (band_size + 1) * count_bands(band_size + 1) <= self.max_bins:
            band_size += 1
        return count_bands(band_size), band_size

    def reached(
        self, diff_size: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Check whether two sets meet the Jaccard threshold, given their symmetric difference size and summed sizes."""
        return diff_size * (100 + self.min_percent) <= total_size * (
            100 - self.min_percent
        )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _FIRST_MIX
    values = (values ^ values >> 27) * _SECOND_MIX
    return values ^ values >> 31


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    ASCII letters are lowercased. A text with fewer words gives a single shingle, or none if it has no words.
    """
    for batch in iter_slices(texts):
        words, row_indices = split_words(pc.ascii_lower(batch))
        word_bytes = words.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
            words.indices.to_numpy()
        ]
        shingles = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
        for position in range(width):
            shingles = shingles * _STEP + hashes[position : position + len(shingles)]
        shingles = _mix_hash(shingles)
        offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1)).tolist()
        for start, end in zip(offsets, offsets[1:]):
            if end - start >= width:
                sorted_shingles = np.sort(shingles[start : end - width + 1])
                yield sorted_shingles[
                    np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                ]
            else:
                yield np.array(
                    (
                        [xxhash.xxh3_64_intdigest(hashes[start:end])]
                        if end > start
                        else []
                    ),
                    np.uint64,
                )


class MinHashSketcher:
    """One-permutation hashing (Li et al., 2012) with optimal densification (Shrivastava, 2017).

    Shingles are hashed once, the hash range is split into bins, and each bin keeps its minimum. An empty bin copies
    the first non-empty bin in its own random probe sequence, which is the same for all texts.
    """

    def __init__(self, similarity: SimilarityConfig) -> None:
        self._width = similarity.shingle_words
        self._shape = similarity.banding()
        n_bins = math.prod(self._shape)
        self._bin_size = np.uint64((1 << 64) // n_bins + 1)
        self._bin_mask = (1 << n_bins.bit_length()) - 1
        # _probes[j, i] packs j's rank in bin i's probe sequence (high bits) and j (low bits). Bins probe themselves first.
        probe_keys = _mix_hash(
            np.arange(1, n_bins * n_bins + 1, dtype=np.uint64) * _STEP
        ).reshape(n_bins, n_bins)
        np.fill_diagonal(probe_keys, 0)
        probe_ranks = probe_keys.argsort(axis=0).argsort(axis=0)
        self._probes = (
            probe_ranks << n_bins.bit_length() | np.arange(n_bins)[:, None]
        ).astype(np.uint32)
        self._salts = _mix_hash(np.arange(1, n_bins + 1, dtype=np.uint64))

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return one shingle hash per bin. Two sets match in a bin with probability equal to their Jaccard similarity."""
        bins = (shingles // self._bin_size).astype(np.intp)
        is_first_in_bin = np.append(True, bins[1:] != bins[:-1])
        min_hashes = np.empty(len(self._salts), np.uint64)
        min_hashes[bins[is_first_in_bin]] = shingles[is_first_in_bin]
        return min_hashes[
            self._probes[bins[is_first_in_bin]].min(axis=0) & self._bin_mask
        ]

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count, a 128-bit fingerprint of its shingle set, and one LSH bucket per band."""
        sets = list(shingle_sets(texts, self._width))
        sizes = np.array([len(shingles) for shingles in sets], np.int64)
        signatures = np.array(
            [self.signature(shingles) for shingles in sets if len(shingles)], np.uint64
        )
        salted = _mix_hash(signatures.reshape(-1, len(self._salts)) ^ self._salts)
        buckets = salted.reshape(-1, self._shape[1]).sum(axis=1).view(np.int64)
        fingerprints = pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
        bucket_lists = to_list_array(
            lengths_to_offsets((sizes > 0) * self._shape[0]), buckets
        )
        return pa.StructArray.from_arrays(
            [sizes, fingerprints, bucket_lists], type=SKETCH_TYPE
        )


def _parity_bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """Build a bitmap per set in which each member flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    n_bits = 64 * (1 + sum(map(len, sets)) // (32 * len(sets)))
    parities = (
        np.bincount((shingles % n_bits).astype(np.intp), minlength=n_bits) % 2
        for shingles in sets
    )
    return np.array([np.packbits(parity) for parity in parities]).view(np.uint64)


def find_spanning_edges(
    texts: pa.Array, groups: np.ndarray, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield a minimal set of verified pairs connecting all near-duplicates not already connected by ``groups``.

    Each text is compared with the later texts outside its component. A bitmap prefilter prunes most candidates
    with no false negatives; the rest are verified against their full shingle sets.
    """
    sets = list(shingle_sets(texts, similarity.shingle_words))
    groups = groups.copy()
    sizes = np.array([len(shingles) for shingles in sets])
    bitmaps = _parity_bitmaps(sets)
    for anchor in range(len(sets) - 1):
        candidates = anchor + 1 + np.flatnonzero(groups[anchor + 1 :] != groups[anchor])
        hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[anchor]).sum(
            axis=1, dtype=np.int64
        )
        min_diff_sizes = np.maximum(
            hamming_distances, np.abs(sizes[candidates] - sizes[anchor])
        )
        for candidate in candidates[
            similarity.reached(min_diff_sizes, sizes[candidates] + sizes[anchor])
        ].tolist():
            if groups[candidate] == groups[anchor]:
                continue
            diff_size = len(
                np.setxor1d(sets[anchor], sets[candidate], assume_unique=True)
            )
            if similarity.reached(diff_size, sizes[anchor] + sizes[candidate]):
                groups[groups == groups[candidate]] = groups[anchor]
                yield anchor, candidate
