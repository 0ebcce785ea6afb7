"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration relabels every node with the ID of the lowest-hash node among itself and its neighbours, then
relabels the edges to match. The graph shrinks by a constant factor on average, so the number of iterations is
logarithmic in its size, regardless of its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from ledgermill.plans.joins import lookup_join
from ledgermill.plans.staging import StagedFrame, stage, stage_as_table

# Reusing a hash seed contracts a star graph in two iterations; reseeding keeps long paths shrinking.
_STEPS_PER_HASH = 3


def connected_components(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``node`` and ``component`` for every node linked to another node. Edges are treated as undirected.

    The component ID is an arbitrary node from that component.
    """
    edges = stage(_to_undirected_edges(links, src_col, dst_col))
    label_maps: list[StagedFrame] = []
    while edges.row_count or not label_maps:
        # With checkpoints alone, the size estimate would be cubed in every iteration until query planning stalls.
        label_map = stage_as_table(
            _find_min_neighbours(edges.frame, seed=len(label_maps) // _STEPS_PER_HASH)
        )
        label_maps.append(label_map)
        edges = stage(
            _to_undirected_edges(
                _relabel_nodes(
                    _relabel_nodes(edges.frame, "a", label_map), "b", label_map
                ),
                "a",
                "b",
            )
        )

    # Compose the label maps in reverse order, so each join is only as large as that iteration's graph.
    labels = label_maps.pop().frame
    for label_map in reversed(label_maps):
        labels = _relabel_nodes(
            label_map.frame.toDF("original", "later"), "later", stage(labels)
        ).toDF("node", "name")
    return labels.toDF("node", "component")


def _to_undirected_edges(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    without_self_loops = links.filter(col(src_col) != col(dst_col))
    return without_self_loops.select(
        least(src_col, dst_col).alias("a"), greatest(src_col, dst_col).alias("b")
    ).distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = (
        struct(xxhash64(lit(seed), col_name).alias("hash"), col(col_name).alias("name"))
        for col_name in ("a", "b")
    )
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), least(*endpoints).alias("lower_end")
        )
        .groupBy("node")
        .agg(F.min("lower_end")["name"].alias("name"))
    )


def _relabel_nodes(df: DataFrame, column: str, label_map: StagedFrame) -> DataFrame:
    """Replace the node IDs in ``column`` using ``label_map``. Unmapped nodes are left unchanged."""
    joined = lookup_join(
        df.withColumn("node", col(column)), label_map, ["node"], "left"
    )
    return joined.withColumn(column, coalesce("name", "node")).drop("node", "name")
