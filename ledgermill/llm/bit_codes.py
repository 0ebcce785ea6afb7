"""Binary quantisation with random rotation for inner product estimation (RaBitQ; Gao and Long, SIGMOD 2024).

Each vector's residual from its nearest centroid is randomly rotated, and only its sign bits are kept, packed into
words. Queries are rotated the same way and quantised to a few bit planes. The Hamming distances between a code and
the planes give an unbiased estimate of the inner product, and the code's correction factors give its standard error.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgermill.llm.batches import build_list_array

CODE_COLUMNS = {"cell": "long", "code": "array<long>"} | dict.fromkeys(
    ("scale", "spread", "lean", "radius"), "double"
)

# Optimal step sizes for uniform quantisation of a standard normal value to 1-4 bits (Max, 1960).
_QUANTIZATION_STEPS = {1: 1.596, 2: 0.996, 3: 0.586, 4: 0.335}
_KMEANS_ITERATIONS = 8
_PAIRS_PER_BATCH = 2**16
_TINY = np.finfo(float).tiny


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Return a matrix with one row per vector, truncated or zero-padded to ``dim`` columns."""
    matrix = np.zeros((len(vectors), dim))
    vectors = pc.list_slice(vectors, 0, dim)
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors)
    )
    return matrix


@dataclass(frozen=True)
class Quantiser:
    """RaBitQ encoder. ``rotation`` has orthonormal rows, so it pads to the code length and rotates in one step."""

    centres: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fitted(
        cls, sample: np.ndarray, num_cells: int, min_bits: int, seed: int
    ) -> "Quantiser":
        """Fit on ``sample``. Median centroids land inside near-duplicate clusters, keeping residuals and errors small."""
        rng = np.random.default_rng(seed)
        dim = sample.shape[1]
        centroids = (
            _kmeans_plus_plus_init(sample, num_cells, rng)
            if len(sample)
            else np.zeros((1, dim))
        )
        for _ in range(_KMEANS_ITERATIONS if len(sample) else 0):
            cell_ids = _assign_nearest_centroids(sample, centroids)
            centroids = np.array(
                [
                    np.median(sample[cell_ids == cell_id], axis=0)
                    for cell_id in np.unique(cell_ids)
                ]
            )
        return cls(
            centroids,
            np.linalg.qr(rng.normal(size=(64 * ceil(max(dim, min_bits) / 64), dim)))[
                0
            ].T,
        )

    def encode(self, vectors: pa.Array) -> list[pa.Array]:
        """Encode vectors as ``CODE_COLUMNS``: ``cell``, ``code``, three correction factors and the residual norm.

        ``scale`` removes the bias from the estimates, ``spread`` is their standard error for a unit query, and ``lean``
        is the inner product of the residual with its centroid.
        """
        dim, num_bits = self.rotation.shape
        matrix = as_matrix(vectors, dim)
        cell_ids = _assign_nearest_centroids(matrix, self.centres)
        residuals = matrix - self.centres[cell_ids]
        rotated = residuals @ self.rotation
        sq_norms = (residuals**2).sum(axis=1)
        scale = sq_norms / np.maximum(np.abs(rotated).sum(axis=1), _TINY)
        std_error = np.sqrt(
            np.maximum(num_bits * scale**2 - sq_norms, 0) / (num_bits - 1)
        )
        codes = build_list_array(
            _pack_bits(rotated > 0).view(np.int64).ravel(),
            np.full(len(matrix), num_bits // 64),
        )
        residual_dot_centroid = np.vecdot(residuals, self.centres[cell_ids])
        return [
            pa.array(cell_ids),
            codes,
            *map(
                pa.array, (scale, std_error, residual_dot_centroid, np.sqrt(sq_norms))
            ),
        ]


class CodeBlock:
    """The ``CODE_COLUMNS`` of rows from a single cell, laid out for scanning."""

    def __init__(self, quantiser: Quantiser, rows: pa.Table):
        self._centre = quantiser.centres[rows["cell"][0].as_py()]
        self._rotation = quantiser.rotation
        self._words = (
            pc.list_flatten(rows["code"])
            .to_numpy()
            .view(np.uint64)
            .reshape(len(rows), -1)
            .T.copy()
        )
        self._scale, std_error, residual_dot_centroid = (
            rows[name].to_numpy() for name in ("scale", "spread", "lean")
        )
        self._corrections = np.array(
            [np.ones(len(rows)), residual_dot_centroid, std_error]
        )
        # Code and query quantisation errors are independent. Using their maximum ratio lets the combined error
        # factorise into a per-query term and a per-row term.
        self._error_ratio = (self._scale / np.maximum(std_error, _TINY)).max()

    def ceilings(
        self, queries: np.ndarray, num_planes: int, confidence: float
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each query batch's slice and its per-row upper bounds: estimate plus ``confidence`` standard errors.

        The query component parallel to the cell's centroid is computed exactly; only the orthogonal part is estimated.
        """
        batch_size = ceil(
            _PAIRS_PER_BATCH / max(len(self._scale), self._rotation.shape[1])
        )
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(queries), batch_size)
        ):
            centroid_scores = queries[batch] @ self._centre
            projection_coeffs = centroid_scores / max(
                self._centre @ self._centre, _TINY
            )
            quantised = _RoundedQueries.of(
                (queries[batch] - np.outer(projection_coeffs, self._centre))
                @ self._rotation,
                num_planes,
            )
            margin = confidence * np.hypot(
                quantised.norm, quantised.error * self._error_ratio
            )
            correction = (
                np.column_stack([centroid_scores, projection_coeffs, margin])
                @ self._corrections
            )
            yield batch, quantised.dot_signs(self._words) * self._scale + correction


@dataclass(frozen=True)
class _RoundedQueries:
    """Quantised queries, each approximated by ``unit`` times the sum of its ±1 ``planes`` weighted ..., 4, 2, 1."""

    planes: list[np.ndarray]
    unit: np.ndarray
    norm: np.ndarray
    error: np.ndarray

    @classmethod
    def of(cls, rotated: np.ndarray, num_planes: int) -> "_RoundedQueries":
        norm = np.linalg.norm(rotated, axis=1)
        max_level = 2**num_planes - 1
        step = np.maximum(
            _QUANTIZATION_STEPS[num_planes] * norm / np.sqrt(rotated.shape[1]), _TINY
        )
        levels = np.clip(
            rotated / step[:, None] + (max_level + 1) / 2, 0, max_level
        ).astype(np.uint8)
        signed_levels = 2.0 * levels - max_level
        scale = norm**2 / np.maximum(np.vecdot(signed_levels, rotated), _TINY)
        error = np.sqrt(
            np.maximum(scale**2 * np.vecdot(signed_levels, signed_levels) - norm**2, 0)
        )
        return cls(
            [_pack_bits(levels >> plane & 1) for plane in reversed(range(num_planes))],
            scale,
            norm,
            error,
        )

    def dot_signs(self, words: np.ndarray) -> np.ndarray:
        """Return the inner product of every query with every code, with bits as ±1. ``words`` has one row per word."""
        max_distance = (2 ** len(self.planes) - 1) * 64 * len(words)
        distances = np.zeros(
            (len(self.unit), words.shape[1]), np.min_scalar_type(max_distance)
        )
        for plane in self.planes:
            distances += distances
            for query_word, code_word in zip(plane.T, words):
                distances += np.bitwise_count(query_word[:, None] ^ code_word)
        return (max_distance / 2 - distances) * (2 * self.unit[:, None])


def _kmeans_plus_plus_init(
    sample: np.ndarray, num_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose up to ``num_centroids`` initial centroids with k-means++ (Arthur and Vassilvitskii, SODA 2007).

    Rows are sampled in proportion to their squared distance from the nearest chosen centroid, because a cluster without
    its own centroid would inflate the radius of a neighbouring cell.
    """
    centroids = [rng.choice(sample)]
    sq_distances = np.inf
    while (
        len(centroids) < num_centroids
        and (
            sq_distances := np.minimum(
                sq_distances, ((sample - centroids[-1]) ** 2).sum(axis=1)
            )
        ).any()
    ):
        centroids.append(
            sample[np.argmax(sq_distances / rng.exponential(size=len(sample)))]
        )
    return np.array(centroids)


def _assign_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids**2).sum(axis=1) - 2 * vectors @ centroids.T, axis=1)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.uint64)
