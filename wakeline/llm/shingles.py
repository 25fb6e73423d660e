"""Task-local helpers for hashing, sketching and intersecting sets of shingles (word n-grams)."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wakeline.llm.arrays import (
    bounded_slices,
    splitmix64_mix,
    lengths_to_offsets,
    list_parent_indices,
    ranges,
    find_run_starts,
)
from wakeline.llm.words import NON_WHITESPACE, split_words

# Number of MinHash values per sketch. Each value is truncated to two bytes.
SKETCH_SIZE = 128

_HASH_MULTIPLIERS = (
    splitmix64_mix(np.arange(1, SKETCH_SIZE + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_MAX_MATRIX_CELLS = 2_000_000

# Matrix multiplication processes roughly this many cells in the time it takes to count one pair.
_MATMUL_SPEEDUP = 400


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_size`` words as sorted 64-bit hashes.

    Text is split on whitespace and lowercased. A shorter text yields one shingle, or none if it has no words.
    """
    vocabulary, word_ids, lengths = split_words(texts, NON_WHITESPACE)
    lowercase_words = (
        pc.utf8_lower(vocabulary).cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, lowercase_words), np.uint64, len(lowercase_words)
    )

    # Append zeros to each text to pad short ones and prevent shingles from crossing into the next text.
    starts = lengths_to_offsets(lengths + shingle_size)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[ranges(starts[:-1], lengths)] = word_hashes[word_ids]
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(shingle_size):
        hashes = splitmix64_mix(hashes + padded[offset : offset + len(hashes)])

    counts = np.where(lengths > 0, np.maximum(lengths - shingle_size + 1, 1), 0)
    sorted_shingles = (
        np.sort(hashes[start : start + count].view(np.int64))
        for start, count in zip(starts, counts)
    )
    return [shingles[find_run_starts(shingles)] for shingles in sorted_shingles]


def compute_fingerprints(sets: list[np.ndarray]) -> pa.Array:
    """Return a 128-bit digest of each set, or null for an empty set."""
    return pa.array(
        [
            xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None
            for shingles in sets
        ],
        pa.binary(),
    )


def sketches(sets: list[np.ndarray]) -> pa.Array:
    """Compute each set's MinHash sketch. The fraction of equal positions in two sketches estimates Jaccard similarity."""
    sizes = np.array([len(shingles) for shingles in sets])
    values = np.concatenate(sets).astype(np.uint32)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    minhashes = np.zeros((len(sets), SKETCH_SIZE), "<u2")
    for position, multiplier in enumerate(_HASH_MULTIPLIERS):
        minhashes[sizes > 0, position] = np.minimum.reduceat(
            values * multiplier, starts
        )
    return pa.array([row.tobytes() for row in minhashes], pa.binary())


def compute_intersection_sizes(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Count the shingles shared by each pair of left and right sets. Each side is (flattened values, set sizes).

    Frequent shingles use matrix multiplication; for the rest, the pairs of sets containing them are counted directly.
    """
    shape = len(left[1]), len(right[1])
    (left_set_ids, left_values), (right_set_ids, right_values) = _sort_by_shingle(
        *left
    ), _sort_by_shingle(*right)
    left_starts = find_run_starts(left_values)
    left_count = np.diff(left_starts, append=len(left_values))
    right_starts = np.searchsorted(right_values, left_values[left_starts])
    right_count = (
        np.searchsorted(right_values, left_values[left_starts], "right") - right_starts
    )
    is_frequent = left_count * right_count * _MATMUL_SPEEDUP > shape[0] * shape[1]

    intersection_sizes = np.zeros(shape, np.int64)
    match_counts = np.repeat(right_count * ~is_frequent, left_count)
    match_starts = np.repeat(right_starts, left_count)
    for chunk in bounded_slices(match_counts, _MAX_MATRIX_CELLS):
        flat_indices = np.repeat(left_set_ids[chunk] * shape[1], match_counts[chunk])
        flat_indices += right_set_ids[ranges(match_starts[chunk], match_counts[chunk])]
        intersection_sizes += np.bincount(
            flat_indices, minlength=intersection_sizes.size
        ).reshape(shape)
    frequent_idx = np.flatnonzero(is_frequent)
    for start, stop in pairwise(
        [
            *range(0, len(frequent_idx), max(1, _MAX_MATRIX_CELLS // max(shape))),
            len(frequent_idx),
        ]
    ):
        chunk = frequent_idx[start:stop]
        left_incidence = _build_incidence_matrix(
            shape[0], left_set_ids, left_starts[chunk], left_count[chunk]
        )
        intersection_sizes += (
            left_incidence.T
            @ _build_incidence_matrix(
                shape[1], right_set_ids, right_starts[chunk], right_count[chunk]
            )
        ).astype(np.int64)
    return intersection_sizes


def _sort_by_shingle(
    values: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(values)
    return list_parent_indices(sizes)[order], values[order]


def _build_incidence_matrix(
    set_count: int, set_ids: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    matrix = np.zeros((len(starts), set_count), np.float32)
    matrix[list_parent_indices(counts), set_ids[ranges(starts, counts)]] = 1
    return matrix
