"""An array-backed frequent-pattern tree (FP-tree; Han, Pei and Yin, SIGMOD 2000), built level by level."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from ledgermill.llm.batches import sizes_to_offsets

ROOT = -1


@dataclass(frozen=True)
class PatternTree:
    """Stores each node's ``parent``, ``item`` and ``weight``, the total multiplicity of the rows passing through it."""

    parent: np.ndarray
    item: np.ndarray
    weight: np.ndarray

    @classmethod
    def of_rows(
        cls, items: np.ndarray, lengths: np.ndarray, multiplicities: np.ndarray
    ) -> "PatternTree":
        """Build a tree from flattened rows of 0-based ``items``. Rows with a common prefix share its nodes."""
        num_item_ids = items.max(initial=0) + 1
        row_offsets = sizes_to_offsets(lengths)
        rows = np.arange(len(lengths))
        current_nodes = np.full(len(lengths), ROOT)
        edges = np.zeros(len(items), np.int64)
        weight = np.zeros(len(items), np.int64)
        num_nodes = 0
        for depth in range(lengths.max(initial=0)):
            is_active = lengths[rows] > depth
            rows = rows[is_active]
            current_nodes = current_nodes[is_active]
            level_edges, edge_idx = np.unique(
                current_nodes * num_item_ids + items[row_offsets[rows] + depth],
                return_inverse=True,
            )
            edges[num_nodes : num_nodes + len(level_edges)], current_nodes = (
                level_edges,
                num_nodes + edge_idx,
            )
            np.add.at(weight, current_nodes, multiplicities[rows])
            num_nodes += len(level_edges)
        return cls(*np.divmod(edges[:num_nodes], num_item_ids), weight[:num_nodes])

    def lineages(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield every (node, ancestor) pair once, in batches: parents first, then grandparents, and so on."""
        nodes = ancestors = np.arange(len(self.parent))
        while (has_parent := self.parent[ancestors] != ROOT).any():
            nodes = nodes[has_parent]
            ancestors = self.parent[ancestors[has_parent]]
            yield nodes, ancestors
