from collections import defaultdict

from ledgermill.plans.components import connected_components
from tests.support import collect_tuples


def components(spark, edges):
    nodes_by_component = defaultdict(set)
    for node, component in collect_tuples(
        connected_components(spark.createDataFrame(edges, "x int, y int"), "x", "y")
    ):
        nodes_by_component[component].add(node)
    return sorted(nodes_by_component.values(), key=min)


def test_finds_star_cycle_and_long_path_components(spark):
    star = [(leaf, 0) for leaf in range(1, 500)]
    cycle = [(500, 501), (501, 502), (502, 500), (500, 502)]
    path = [(node, node + 1) for node in range(1000, 30_000)]
    assert components(spark, star + cycle + path) == [
        set(range(500)),
        {500, 501, 502},
        set(range(1000, 30_001)),
    ]


def test_ignores_self_loops_and_edges_with_null_endpoints(spark):
    assert components(spark, [(1, 1), (2, None), (None, 3)]) == []
