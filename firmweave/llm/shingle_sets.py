"""In-memory shingle set operations for Jaccard join tasks: hashing, MinHash signatures and intersections."""

from collections.abc import Sequence

import numpy as np
import regex
import xxhash

from firmweave.llm.columns import WORD_PATTERN

# A signature has one token of this dtype per MinHash permutation, identifying the shingle with the minimum hash.
SIGNATURE_TOKENS = 128
TOKEN_DTYPE = np.dtype("<u2")

_WORD_REGEX = regex.compile(WORD_PATTERN)
# An odd constant with well-distributed bits: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MINHASH_PERMUTATIONS = np.array(
    [[xxhash.xxh32_intdigest(b"", seed) | 1] for seed in range(SIGNATURE_TOKENS)],
    np.uint32,
)
# Matrices with one column per shingle are built in blocks of this many columns.
_MATRIX_BLOCK_COLUMNS = 4096


def shingle_set(text: str, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's shingles of ``width`` words.

    A text with fewer words yields one shingle containing all of them. A text with no words is hashed as one shingle.
    """
    words = _WORD_REGEX.findall(text.lower()) or [text]
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
    )
    hashes = np.zeros(max(1, len(words) - width + 1), np.uint64)
    for offset in range(min(width, len(words))):
        hashes = (
            hashes ^ word_hashes[offset : offset + len(hashes)]
        ) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    hashes.sort()
    return hashes[_find_run_starts(hashes)]


def set_digest(shingles: np.ndarray) -> str:
    """Return a 128-bit hex digest of the shingle set."""
    return xxhash.xxh3_128_hexdigest(shingles)


def signature(shingles: np.ndarray) -> bytes:
    """Return a MinHash signature. Two sets match on each token with probability equal to their Jaccard similarity."""
    while len(shingles) > _MATRIX_BLOCK_COLUMNS:
        chunks = np.array_split(shingles, len(shingles) // _MATRIX_BLOCK_COLUMNS + 1)
        shingles = np.unique([_compute_minhash_signature(chunk) for chunk in chunks])
    return (
        (_compute_minhash_signature(shingles) >> np.uint64(48))
        .astype(TOKEN_DTYPE)
        .tobytes()
    )


def intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return a matrix of pairwise intersection sizes. Only the off-diagonal entries are meaningful.

    Shingles that belong to exactly the same sets are merged into one weighted column before the matrix product.
    Near-duplicates produce few such columns, regardless of their length.
    """
    shingles = np.concatenate(sets)
    order = shingles.argsort()
    set_ids = np.repeat(
        np.arange(len(sets), dtype=np.int32), [len(members) for members in sets]
    )[order]
    starts = _find_run_starts(shingles[order])
    set_counts = np.diff(starts, append=len(set_ids))
    set_hashes = np.random.default_rng(0).integers(
        2**64, size=len(sets), dtype=np.uint64
    )
    shared = np.flatnonzero(set_counts > 1)
    _, first_indices, weights = np.unique(
        np.add.reduceat(set_hashes[set_ids], starts)[shared],
        return_index=True,
        return_counts=True,
    )

    sizes = np.zeros((len(sets), len(sets)))
    for begin in range(0, len(first_indices), _MATRIX_BLOCK_COLUMNS):
        block_indices = shared[first_indices[begin : begin + _MATRIX_BLOCK_COLUMNS]]
        columns = np.repeat(np.arange(len(block_indices)), set_counts[block_indices])
        offsets_in_column = np.arange(len(columns)) - _find_run_starts(columns)[columns]
        incidence = np.zeros((len(sets), len(block_indices)))
        incidence[
            set_ids[starts[block_indices][columns] + offsets_in_column], columns
        ] = 1
        sizes += (
            incidence * weights[begin : begin + _MATRIX_BLOCK_COLUMNS]
        ) @ incidence.T
    return sizes


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's connected component, given a symmetric adjacency matrix."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]


def _compute_minhash_signature(shingles: np.ndarray) -> np.ndarray:
    """Return the minimum shingle per permutation. Only the low 32 bits are permuted, so the high bits stay unbiased."""
    return shingles[(_MINHASH_PERMUTATIONS * shingles.astype(np.uint32)).argmin(axis=1)]


def _find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.concatenate(([True], sorted_values[1:] != sorted_values[:-1]))
    )
