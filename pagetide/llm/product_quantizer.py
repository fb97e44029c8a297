"""Inverted lists with product-quantized residuals (Jégou, Douze and Schmid, 2011).

Each unit vector is assigned to its nearest coarse centroid. The residual is split into short
subvectors, and each is encoded as the one-byte index of its nearest codeword.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

SUBSPACE_DIMENSIONS = 4
CODEWORDS = 256

_MIN_ROWS_PER_LIST = 4
_CODEBOOK_ROWS = 4096
_CALIBRATION_QUERIES = 2048
_LLOYD_STEPS = 8
_ROW_BATCH_SIZE = 256


def unit_vectors(vectors: Sequence[np.ndarray], width: int) -> np.ndarray:
    """Zero-pad vectors to ``width`` and L2-normalize them. Each must be finite and non-zero."""
    matrix = np.zeros((len(vectors), width))
    for row, vector in zip(matrix, vectors):
        row[: len(vector)] = vector
    # Scaling by a power of two first is exact, and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@dataclass(frozen=True)
class ProductQuantizer:
    """An IVF-PQ quantizer: coarse ``centroids``, a codebook per subspace, and a probe count."""

    centroids: np.ndarray
    codebooks: np.ndarray
    probes: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, lists: int, threshold: float, recall: float
    ) -> "ProductQuantizer":
        """Train on shuffled unit vectors whose width is a multiple of ``SUBSPACE_DIMENSIONS``.

        A held-out subset calibrates ``probes``: the smallest count that reaches ``recall`` both on
        its linked pairs and on synthetic pairs at exactly ``threshold``, the worst case.
        """
        sample = sample.astype(np.float32, copy=False)
        held_out, training = np.split(
            sample, [min(len(sample) // 4, _CALIBRATION_QUERIES)]
        )
        lists = max(min(lists, len(training) // _MIN_ROWS_PER_LIST), 1)
        centroids = _k_means(
            training, _select_initial_centroids(training, lists, threshold)
        )
        codebook_sample = training[:_CODEBOOK_ROWS]
        residuals = _split_subvectors(
            codebook_sample
            - centroids[_find_nearest_centroids(codebook_sample, centroids)]
        )
        codebooks = np.stack(
            [_k_means(subvectors, subvectors[:CODEWORDS]) for subvectors in residuals]
        )
        if len(centroids) == 1:
            return cls(centroids, codebooks, probes=1)
        deduplicated = _select_initial_centroids(held_out, len(held_out), threshold)
        pairs = _generate_synthetic_pairs(
            deduplicated, threshold
        ), _sample_linked_pairs(held_out, threshold)
        return cls(
            centroids,
            codebooks,
            max(_estimate_probe_count(*p, centroids, recall) for p in pairs),
        )

    @property
    def width(self) -> int:
        return self.centroids.shape[1]

    def nearest_lists(self, vectors: np.ndarray) -> np.ndarray:
        """Return the list ids each vector probes. The first is its nearest, assigned list."""
        distances = _distances(vectors.astype(np.float32), self.centroids)
        nearest = np.argpartition(distances, (0, self.probes - 1), axis=1)
        return nearest[:, : self.probes].astype(np.int32)

    def encode(self, vectors: np.ndarray, list_ids: np.ndarray) -> np.ndarray:
        """Encode each vector's residual from its list's centroid as one byte per subspace."""
        residuals = _split_subvectors(
            vectors.astype(np.float32) - self.centroids[list_ids]
        )
        return np.column_stack(
            list(map(_find_nearest_centroids, residuals, self.codebooks))
        ).astype(np.uint8)

    def decode(self, codes: np.ndarray, list_ids: np.ndarray | int) -> np.ndarray:
        """Reconstruct approximate vectors from their codes."""
        residuals = self.codebooks[np.arange(len(self.codebooks)), codes]
        return self.centroids[list_ids] + residuals.reshape(len(codes), -1)

    def asymmetric_distances(
        self, codes: np.ndarray, list_id: int, queries: np.ndarray
    ) -> np.ndarray:
        """Return distances from a list's encoded members (rows) to unquantized queries (columns).

        Per subspace, a lookup table holds the squared distance from every codeword to every query's
        residual, so each member only needs the row for its codeword.
        """
        residuals = _split_subvectors(
            queries.astype(np.float32) - self.centroids[list_id]
        )
        squared_distances = np.zeros((len(codes), len(queries)), np.float32)
        for codebook, subvectors, code in zip(self.codebooks, residuals, codes.T):
            table = _distances(codebook, subvectors) + np.square(codebook).sum(
                axis=1, keepdims=True
            )
            squared_distances += table.take(code, axis=0)
        return np.sqrt(np.maximum(squared_distances, 0))


def _split_subvectors(vectors: np.ndarray) -> np.ndarray:
    return vectors.reshape(len(vectors), -1, SUBSPACE_DIMENSIONS).swapaxes(0, 1).copy()


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return points @ (-2 * centres.T) + np.square(centres).sum(axis=1)


def _split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(_ROW_BATCH_SIZE, len(rows), _ROW_BATCH_SIZE))


def _find_nearest_centroids(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            _distances(batch, centres).argmin(axis=1)
            for batch in _split_into_batches(points)
        ]
    )


def _k_means(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    for _ in range(_LLOYD_STEPS):
        labels = _find_nearest_centroids(points, centres)
        sizes = np.bincount(labels, minlength=len(centres))[:, None]
        sums = np.column_stack(
            [np.bincount(labels, column, len(centres)) for column in points.T]
        )
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres).astype(
            np.float32
        )
    return centres


def _select_initial_centroids(
    sample: np.ndarray, max_centroids: int, threshold: float
) -> np.ndarray:
    """Select initial centroids, skipping near duplicates so each such cluster stays in one list."""
    centroids = np.empty((max_centroids, sample.shape[1]), np.float32)
    n_selected = 0
    for vector in sample:
        if (
            n_selected < max_centroids
            and not (centroids[:n_selected] @ vector >= threshold).any()
        ):
            centroids[n_selected], n_selected = vector, n_selected + 1
    return centroids[:n_selected]


def _generate_synthetic_pairs(
    vectors: np.ndarray, cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Cycle through the vectors, pairing each with a random one at the given cosine similarity."""
    anchors = vectors[np.arange(_CALIBRATION_QUERIES) % len(vectors)]
    orthogonal = np.random.default_rng(0).standard_normal(anchors.shape, np.float32)
    orthogonal -= anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal


def _sample_linked_pairs(
    vectors: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return a bounded, evenly spaced sample of the linked pairs among the vectors."""
    left, right = np.nonzero(np.triu(vectors @ vectors.T >= threshold, 1))
    stride = len(left) // _CALIBRATION_QUERIES + 1
    return vectors[left[::stride]], vectors[right[::stride]]


def _estimate_probe_count(
    left: np.ndarray, right: np.ndarray, centroids: np.ndarray, recall: float
) -> int:
    """Return the probes needed for either vector to reach the other's list in ``recall`` of pairs."""
    if not len(left):
        return 1

    def rank_lists(queries: np.ndarray, neighbors: np.ndarray) -> np.ndarray:
        """Return the rank of each neighbor's list among all lists, by distance from its query."""
        distances = _distances(queries, centroids)
        target_distances = np.take_along_axis(
            distances, _find_nearest_centroids(neighbors, centroids)[:, None], axis=1
        )
        return (distances <= target_distances).sum(axis=1)

    pairs = zip(_split_into_batches(left), _split_into_batches(right))
    required_probes = np.concatenate(
        [np.minimum(rank_lists(*pair), rank_lists(*pair[::-1])) for pair in pairs]
    )
    return int(np.quantile(required_probes, recall, method="higher"))
