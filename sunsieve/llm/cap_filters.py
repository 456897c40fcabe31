"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a unit vector passes it if their inner product reaches a threshold (the
height). Similar vectors tend to pass the same filters. A code's directions are all concatenations
of one random codeword per subspace, so a vector's filters can be listed without exhaustive search.

Most filter collisions are false positives. Each posting therefore stores the sign bits of a few
rotated coordinates, which are used to prune unrelated pairs before comparing the full vectors.
"""

import math

import numpy as np

from sunsieve.llm.arrays import find_runs, mix64

_NUM_SUBSPACES = 4
# Lower-dimensional vectors are embedded in this many dimensions, so caps can be selective yet wide.
_MIN_DIMENSIONS = 64
_FILTERS_PER_CODE = 2
# Expected number of unrelated vectors per filter.
_LOAD_FACTOR = 0.02
_TRIAL_PAIRS = 4000
_VECTORS_PER_BATCH = 1024
_SIGN_BITS = 32
# Target recall of the sign check for pairs at the cosine threshold. Extra codes offset the misses.
_SIGN_RECALL = 0.98
# Maximum filter size for the sign check; larger filters are not pruned.
SMALL_FILTER_SIZE = 8

# ``family`` identifies a code and vector dimension; ``direction`` indexes a filter within it.
POSTING_DTYPE = np.dtype(
    [
        ("id", "i8"),
        ("family", "u8"),
        ("direction", "u8"),
        ("signs", "u4"),
        ("crowded", "?"),
    ]
)


def normalize_rows(rows: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero vectors along the last axis, avoiding overflow."""
    rows = rows / np.abs(rows).max(axis=-1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=-1, keepdims=True))


def filter_ids(postings: np.ndarray) -> np.ndarray:
    """Hash each posting's family and direction into a 64-bit filter id."""
    return mix64(mix64(postings["direction"]) + postings["family"])


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        np.unpackbits((left ^ right).view(np.uint8)).reshape(-1, _SIGN_BITS).sum(axis=1)
    )


class ProductCode:
    """A random rotation with ``n_codewords`` random codewords per subspace of the rotated space."""

    def __init__(self, dimensions: int, n_codewords: int, seed: list[int]):
        rng = np.random.default_rng(seed)
        subspace_dim = math.ceil(dimensions / _NUM_SUBSPACES)
        rotation, _ = np.linalg.qr(
            rng.standard_normal((subspace_dim * _NUM_SUBSPACES, dimensions))
        )
        codewords = normalize_rows(
            rng.standard_normal((_NUM_SUBSPACES, n_codewords, subspace_dim))
        ) / math.sqrt(_NUM_SUBSPACES)
        self.directions = (
            codewords @ rotation.reshape(_NUM_SUBSPACES, subspace_dim, -1)
        ).transpose(0, 2, 1)
        self._axes = rotation[:_SIGN_BITS].T

    def signs(self, vectors: np.ndarray) -> np.ndarray:
        """Pack the sign bits of each vector's leading rotated coordinates into one integer."""
        rotated = vectors @ self._axes[: vectors.shape[1]].astype(vectors.dtype)
        return np.packbits(rotated.ravel() > 0).view(np.uint32)

    def decode(
        self, vectors: np.ndarray, height: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired vector and filter indices for every filter that a unit vector passes.

        Codeword prefixes are extended one subspace at a time and pruned when the best remaining
        codewords cannot reach ``height``, so every surviving prefix leads to a matching filter.
        """
        codewords = self.directions[:, : vectors.shape[1]].astype(vectors.dtype)
        scores = codewords.transpose(0, 2, 1) @ vectors.T
        max_scores = scores.max(axis=1)
        slack = max_scores.sum(axis=0) - height
        vector_idx = np.flatnonzero(slack >= 0)
        slack = slack[vector_idx]
        filters = np.zeros(len(vector_idx), np.int64)
        for subspace_scores, subspace_max in zip(scores, max_scores):
            next_slack = (
                subspace_scores.T[vector_idx]
                + (slack - subspace_max[vector_idx])[:, None]
            )
            reachable = np.flatnonzero(next_slack >= 0)
            prefix_idx, codeword_idx = np.divmod(reachable, len(subspace_scores))
            vector_idx = vector_idx[prefix_idx]
            slack = next_slack.take(reachable)
            filters = filters[prefix_idx] * len(subspace_scores) + codeword_idx
        return vector_idx, filters


class CapFilters:
    """Product codes sized so a pair at ``cosine`` becomes a candidate with probability ``recall``.

    The number of filters grows with ``n_vectors`` to keep false positives rare. Under a random
    rotation, collision probability depends only on a pair's angle, so the height and number of
    codes are calibrated on random pairs, independently of the data. Only seeds are sent to tasks,
    which build one code at a time.
    """

    def __init__(
        self, dimensions: int, n_vectors: int, cosine: float, recall: float, seed: int
    ):
        dimensions = max(dimensions, _MIN_DIMENSIONS)
        n_codewords = math.ceil(
            (max(n_vectors, 1) * _FILTERS_PER_CODE / _LOAD_FACTOR)
            ** (1 / _NUM_SUBSPACES)
        )
        trial_code = ProductCode(dimensions, n_codewords, [seed, 0])
        rng = np.random.default_rng([seed, 0, 1])
        left, orthogonal = normalize_rows(
            rng.standard_normal((2, _TRIAL_PAIRS, dimensions))
        )
        orthogonal = normalize_rows(
            orthogonal - left * (left * orthogonal).sum(axis=1, keepdims=True)
        )
        right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal
        self.height = math.sqrt(2 * _NUM_SUBSPACES * math.log(n_codewords) / dimensions)
        while (
            len(trial_code.decode(left, self.height)[0])
            < _FILTERS_PER_CODE * _TRIAL_PAIRS
        ):
            self.height *= 0.99
        decoded = (trial_code.decode(vectors, self.height) for vectors in (left, right))
        collisions = np.intersect1d(
            *(filters * _TRIAL_PAIRS + idx for idx, filters in decoded)
        )
        colliding_pairs = np.unique(collisions % _TRIAL_PAIRS)
        distances = _hamming_distance(trial_code.signs(left), trial_code.signs(right))
        self._max_differing = np.quantile(distances, _SIGN_RECALL, method="higher")
        code_recall = (
            np.sum(distances[colliding_pairs] <= self._max_differing) + 1
        ) / (_TRIAL_PAIRS + 2)
        self.n_codes = math.ceil(math.log(1 - recall) / math.log(1 - code_recall))
        self.postings_per_code = n_vectors * _FILTERS_PER_CODE
        self.dimensions = dimensions
        self._n_words = n_codewords
        self._seed = seed

    def postings(
        self, ids: np.ndarray, vectors: np.ndarray, codes: range
    ) -> np.ndarray:
        """Return a ``POSTING_DTYPE`` record for each vector and filter it passes in ``codes``."""
        chunks = []
        unit_vectors = normalize_rows(vectors).astype(np.float32)
        for code_idx in codes:
            code = ProductCode(self.dimensions, self._n_words, [self._seed, code_idx])
            for start in range(0, len(unit_vectors), _VECTORS_PER_BATCH):
                batch = unit_vectors[start : start + _VECTORS_PER_BATCH]
                vector_idx, directions = code.decode(batch, self.height)
                records = np.zeros(len(vector_idx), POSTING_DTYPE)
                records["id"], records["direction"] = (
                    ids[start + vector_idx],
                    directions,
                )
                records["family"] = code_idx + self.n_codes * unit_vectors.shape[1]
                records["signs"] = code.signs(batch)[vector_idx]
                chunks.append(records.view(np.uint8))
        return np.concatenate(chunks).view(POSTING_DTYPE)

    def promising(self, postings: np.ndarray) -> np.ndarray:
        """Return a mask of candidate postings. The input must include all postings of each filter.

        A posting is a candidate if it is flagged ``crowded``, its filter is larger than
        ``SMALL_FILTER_SIZE``, or its sign bits are close to another posting's in the same filter.
        """
        filters = filter_ids(postings)
        order = np.argsort(filters)
        _, run_lengths = find_runs(filters[order])
        filter_sizes = np.repeat(run_lengths, run_lengths)
        mask = postings["crowded"].copy()
        mask[order[filter_sizes > SMALL_FILTER_SIZE]] = True
        small_idx = order[(filter_sizes > 1) & (filter_sizes <= SMALL_FILTER_SIZE)]
        filters = filters[small_idx]
        signs = postings["signs"][small_idx]
        for offset in range(1, SMALL_FILTER_SIZE):
            left = np.flatnonzero(filters[offset:] == filters[:-offset])
            is_similar = (
                _hamming_distance(signs[left], signs[left + offset])
                <= self._max_differing
            )
            mask[small_idx[left[is_similar]]] = mask[
                small_idx[left[is_similar] + offset]
            ] = True
        return mask
