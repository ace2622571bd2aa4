"""Pivot permutations of vectors, and an inverted index over them.

Nearby vectors rank a set of pivots by distance in nearly the same order (Chavez, Figueroa and
Navarro, 2008; Amato and Savino, 2008).
"""

from itertools import pairwise

import numpy as np

_ROWS_PER_BATCH = 1_024


def normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit vectors and L2 norms of non-zero vectors, in double precision."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    scaled = vectors / max_abs
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / norms, (norms * max_abs).ravel()


def choose_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select up to ``n_pivots`` unit vectors from the sample by farthest-first traversal.

    This prevents a large cluster of near-duplicates from dominating the pivots.
    """
    unit_vectors, _ = normalize_vectors(sample)
    pivot_indices = [0]
    max_similarity = unit_vectors @ unit_vectors[0]
    while len(pivot_indices) < n_pivots and max_similarity.min() < 1 - 1e-9:
        pivot_indices.append(max_similarity.argmin())
        max_similarity = np.maximum(
            max_similarity, unit_vectors @ unit_vectors[pivot_indices[-1]]
        )
    return unit_vectors[pivot_indices]


def find_nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each vector's ``k`` nearest pivots, nearest first."""
    permutations = np.empty((len(vectors), k), np.int16)
    for start in range(0, len(vectors), _ROWS_PER_BATCH):
        batch = slice(start, start + _ROWS_PER_BATCH)
        permutations[batch] = np.argsort(-(vectors[batch] @ pivots.T), axis=1)[:, :k]
    return permutations


class InvertedIndex:
    """Posting lists mapping each pivot to the vectors whose prefix contains it, with its rank."""

    def __init__(self, permutations: np.ndarray, n_pivots: int):
        self._n_vectors, self._prefix = permutations.shape
        postings = np.argsort(permutations, axis=None, kind="stable")
        vector_indices, ranks = np.divmod(postings, self._prefix)
        weights = (self._prefix - ranks).astype(np.int16)
        self._sizes = np.bincount(permutations.ravel(), minlength=n_pivots)
        pivot_slices = [
            slice(*bounds) for bounds in pairwise([0, *np.cumsum(self._sizes).tolist()])
        ]
        self._vectors = [vector_indices[pivot_slice] for pivot_slice in pivot_slices]
        self._weights = [weights[pivot_slice] for pivot_slice in pivot_slices]

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return Spearman's footrule distance (total pivot rank difference) to every vector.

        A pivot missing from a prefix is ranked just past its end. Disjoint prefixes then have a
        known distance, which each shared pivot reduces, so only the posting lists of the query's
        pivots are read.
        """
        pivots = permutation.tolist()
        vector_indices = np.concatenate([self._vectors[pivot] for pivot in pivots])
        posting_weights = np.concatenate([self._weights[pivot] for pivot in pivots])
        query_weights = np.repeat(
            np.arange(self._prefix, 0, -1, dtype=np.int16), self._sizes[permutation]
        )
        overlap = np.bincount(
            vector_indices, np.minimum(query_weights, posting_weights), self._n_vectors
        )
        return self._prefix * (self._prefix + 1) - 2 * overlap

    def chance_footrule(self) -> float:
        """Return the expected footrule distance between unrelated vectors."""
        prefix = self._prefix
        return prefix * (prefix + 1) * (1 - (2 * prefix + 1) / (3 * len(self._sizes)))
