from collections import defaultdict

import numpy as np
import pytest

from ledgermill.operators.network import queries
from ledgermill.operators.network.exposure import run_multi_source_bfs
from ledgermill.operators.network.flow_rank import compute_flow_rank
from ledgermill.operators.network.flows import compute_net_flows
from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    make_payment,
    settings,
    stored_rows,
    transactions,
    collect_tuples,
)


@pytest.fixture(params=["realistic", "awkward without broadcasts"])
def folder(spark, request, data_dir, awkward_dir):
    with settings(spark, {} if request.param == "realistic" else NO_BROADCAST):
        yield data_dir if request.param == "realistic" else awkward_dir


def confirmed(data_dir, min_amount):
    rows = stored_rows(data_dir, "chain_transactions")
    return [
        row
        for row in rows
        if row["status"] == "confirmed" and (row["amount_usd"] or 0) >= min_amount
    ]


def links(rows):
    edges = (
        (row["from_address"], row["to_address"], row["amount_usd"]) for row in rows
    )
    return [
        (sender, receiver, amount)
        for sender, receiver, amount in edges
        if len({sender, receiver, None}) == 3
    ]


def exact_page_rank(edges):
    index = {
        address: i
        for i, address in enumerate({node for edge in edges for node in edge[:2]})
    }
    weights = np.zeros((len(index), len(index)))
    for sender, receiver, amount in edges:
        weights[index[receiver], index[sender]] += amount
    weights[:, weights.sum(axis=0) == 0] = 1
    damped_transitions = 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(len(index)) - damped_transitions, np.full(len(index), 0.15 / len(index))
    )
    return dict(zip(index, scores))


def test_self_transfer_does_not_affect_net_flow_or_counterparty_count(spark):
    rows = [
        make_payment("a", 5.0, to_address="a"),
        make_payment("a", 2.0, to_address=None),
        make_payment("a", 1.0, to_address="b"),
    ]
    assert sorted(collect_tuples(compute_net_flows(transactions(spark, rows)))) == [
        ("a", 3, 1, 8, 5, -3, 1),
        ("b", 0, 1, 0, 1, 1, 1),
    ]


def test_clusters_match_reference_connected_components(spark, folder):
    edges = links(confirmed(folder, 1e4))
    cluster_by_address = {}
    for sender, receiver, _ in edges:
        merged = cluster_by_address.get(sender, {sender}) | cluster_by_address.get(
            receiver, {receiver}
        )
        cluster_by_address.update(dict.fromkeys(merged, merged))
    expected = [
        (
            address,
            min(cluster),
            len(cluster),
            sum(amount for sender, _, amount in edges if sender in cluster),
        )
        for address, cluster in cluster_by_address.items()
    ]
    assert_same_rows(
        collect_tuples(queries.high_value_clusters(spark, folder)), expected
    )


def test_exposure_matches_bfs_from_each_source(spark, folder):
    rows = confirmed(folder, 1e4)
    chains_by_sender = defaultdict(list)
    adjacency = defaultdict(set)
    for row in rows:
        chains_by_sender[row["from_address"]].append(row["chain"])
    for sender, receiver, _ in links(rows):
        adjacency[sender].add(receiver)

    source_distances = defaultdict(list)
    for source, chains in chains_by_sender.items():
        is_high_risk = (
            source is not None and len(chains) > 10 and len(set(chains) - {None}) > 2
        )
        frontier, visited, hops = {source} if is_high_risk else set(), set(), 0
        while frontier:
            for address in frontier:
                source_distances[address].append((hops, source))
            visited |= frontier
            frontier, hops = {
                neighbour for address in frontier for neighbour in adjacency[address]
            } - visited, hops + 1
    expected = [
        (address, *min(distances)) for address, distances in source_distances.items()
    ]
    assert expected
    assert_same_rows(
        collect_tuples(queries.risk_exposure_hops(spark, folder)), expected
    )


def test_bfs_reaches_every_node_in_long_cycle(spark):
    cycle = transactions(
        spark, [make_payment(f"n{i}", to_address=f"n{(i + 1) % 12}") for i in range(12)]
    )
    distances = run_multi_source_bfs(cycle.filter("from_address = 'n0'"), cycle)
    assert dict(collect_tuples(distances, "address", "hops")) == {
        f"n{i}": i for i in range(12)
    }


def test_flow_rank_is_within_half_a_percent_of_exact_pagerank(spark, folder):
    edges = links(confirmed(folder, 1e-9))
    ranked = collect_tuples(queries.address_flow_rank(spark, folder))
    assert {address: score for address, score, _ in ranked} == pytest.approx(
        exact_page_rank(edges), rel=0.005
    )
    assert sum(score for _, score, _ in ranked) == pytest.approx(1)

    senders_by_receiver = defaultdict(set)
    for sender, receiver, _ in edges:
        senders_by_receiver[receiver].add(sender)
    assert all(
        in_degree == len(senders_by_receiver[address])
        for address, _, in_degree in ranked
    )


def test_flow_rank_converges_on_long_path_with_tiny_amounts(spark):
    fan_in_edges = [(f"leaf{i}", "n0", 1e-9) for i in range(400)]
    path_into_cycle = [(f"n{i}", f"n{i + 1}", 1e-9) for i in range(12)] + [
        ("n12", "n11", 1e-9)
    ]
    edges = fan_in_edges + path_into_cycle
    df = transactions(
        spark,
        [
            make_payment(sender, amount, to_address=receiver)
            for sender, receiver, amount in edges
        ],
    )
    assert dict(
        collect_tuples(compute_flow_rank(df), "address", "score")
    ) == pytest.approx(exact_page_rank(edges), rel=0.005)


def test_flow_rank_treats_infinite_amounts_as_equal_large_weights(spark):
    def collect_ranks(large_amount):
        edges = [
            ("a", "b", 5.0),
            ("c", "d", large_amount),
            ("c", "e", large_amount),
            ("c", "b", 5.0),
        ]
        return collect_tuples(
            compute_flow_rank(
                transactions(
                    spark,
                    [
                        make_payment(src, amount, to_address=dst)
                        for src, dst, amount in edges
                    ],
                )
            )
        )

    assert_same_rows(collect_ranks(float("inf")), collect_ranks(1e30))
