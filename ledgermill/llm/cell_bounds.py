"""Cell pruning for top-k search over a vector index.

A cell's rows lie in a ball around its centroid, which gives an upper bound on their inner products with any query. The
k-th best score in a sample of the rows is a lower bound on the k-th best score overall. A cell whose upper bound is
below that lower bound can be skipped without losing any matches.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa

from ledgermill.llm.batches import build_list_array
from ledgermill.llm.bit_codes import as_matrix

# Well above the relative rounding error of an inner product.
ROUNDING_TOLERANCE = 1e-9

_SCORES_PER_BATCH = 2**20


@dataclass(frozen=True)
class CellBounds:
    """The non-empty ``cells`` with their ``centres`` and ``radii``, and a ``sample`` of rows with their ids."""

    cells: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    sample: np.ndarray
    sample_ids: np.ndarray

    def routes(self, queries: pa.Array, query_ids: pa.Array, k: int) -> list[pa.Array]:
        """Return the cells to probe for each query, by descending centroid score, and each cell's score upper bound."""
        matrix = as_matrix(queries, self.centres.shape[1])
        num_batches = ceil(len(matrix) * (1 + len(self.sample)) / _SCORES_PER_BATCH)
        batched_inputs = (
            np.array_split(values, num_batches)
            for values in (matrix, query_ids.to_numpy())
        )
        sizes, *flat_columns = map(
            np.concatenate,
            zip(*(self._routed(*batch, k) for batch in zip(*batched_inputs))),
        )
        return [build_list_array(values, sizes) for values in flat_columns]

    def _routed(
        self, queries: np.ndarray, query_ids: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        centroid_scores = queries @ self.centres.T
        radii = self.radii + ROUNDING_TOLERANCE * (
            self.radii + np.linalg.norm(self.centres, axis=1)
        )
        probe_order = np.argsort(-centroid_scores, kind="stable")
        upper_bounds = np.take_along_axis(
            centroid_scores + np.outer(np.linalg.norm(queries, axis=1), radii),
            probe_order,
            axis=1,
        )
        should_probe = upper_bounds >= self._floors(queries, query_ids, k)[:, None]
        return (
            should_probe.sum(axis=1),
            self.cells[probe_order[should_probe]],
            upper_bounds[should_probe],
        )

    def _floors(self, queries: np.ndarray, query_ids: np.ndarray, k: int) -> np.ndarray:
        if len(self.sample) < k:
            return np.full(len(queries), -np.inf)
        return np.partition(
            np.where(
                query_ids[:, None] == self.sample_ids, -np.inf, queries @ self.sample.T
            ),
            -k,
        )[:, -k]
