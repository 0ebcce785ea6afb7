from random import Random

import numpy as np
import pytest

from ledgermill.llm import link_propagation
from ledgermill.llm.link_propagation import (
    ALLOW,
    BLOCK,
    SCORE_COLUMNS,
    Propagation,
    classify_hosts,
)
from ledgermill.llm.queries import URL_RULES, url_verdicts
from ledgermill.llm.url_filter import UrlRule, classify_pages
from ledgermill.plans.joins import LookupJoiner
from ledgermill.plans.staging import stage_as_table
from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    collect_dicts,
    settings,
    collect_tuples,
)


def pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return df.selectExpr("*", "'x' AS host", "'x' AS verdict", "'x' AS seed")


def solve_exact_scores(edges, num_hosts, damping, trusted, blocked):
    """Yield each score column's name and its exact PageRank solution, indexed by host ID from 0."""
    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*edges))] = 1
    np.fill_diagonal(adjacency, 0)
    forward, reverse = (
        matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        for matrix in (adjacency, adjacency.T)
    )
    for name, transition, seeds in zip(
        SCORE_COLUMNS, (forward, reverse, forward.T), (trusted, blocked, blocked)
    ):
        yield name, np.linalg.solve(
            np.eye(num_hosts) - damping * transition.T,
            (1 - damping) * np.isin(range(num_hosts), seeds),
        )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "https://A.Example.ORG/en/17?x=/#y": (
            "a.example.org",
            "/en/17",
            "example.org/en/1",
            BLOCK,
        ),
        "https://example.org/en/2": ("example.org", "/en/2", "org/", ALLOW),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "http://x.com/de/\n1#top": ("x.com", "/de/\n1", "com/de/", BLOCK),
        "http://x.com/DE/": ("x.com", "/DE/", None, ALLOW),
        "http://x.telecom/de/": ("x.telecom", "/de/", None, ALLOW),
        "http://Ü.org?next=http://y.com/de/": ("Ü.org", "", None, ALLOW),
        "http://best-casino.net/": ("best-casino.net", "/", None, BLOCK),
        "http://roads.net/": ("roads.net", "/", None, ALLOW),
        "x.com/de/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = [(None, url, None) for url in cases] * 2
    classified_df = classify_pages(pages(spark, rows), URL_RULES)
    assert_same_rows(
        collect_tuples(classified_df, "host", "path", "rule", "verdict"),
        list(cases.values()) * 2,
    )


def test_blocks_hosts_linking_to_blocked_host_unless_trust_outweighs_distrust(spark):
    links = {
        "bad.test": ["victim.test"],
        "feeder.test": ["BAD.test"],
        "outer.test": ["feeder.test"],
        "good.test": ["news.test"],
        "news.test": ["bad.test"],
        "victim.test": [],
    }
    rows = [
        (
            0,
            f"https://{host}/",
            "<a href='/local'>"
            + "".join(f'<a HREF="https://{target}/x">' for target in targets),
        )
        for host, targets in links.items()
    ]
    classified_df = classify_pages(
        pages(spark, rows), [UrlRule(ALLOW, "good.test"), UrlRule(BLOCK, "bad.test")]
    )
    blocked = {
        host
        for host, verdict in collect_tuples(classified_df, "host", "verdict")
        if verdict == BLOCK
    }
    assert blocked == {"bad.test", "feeder.test", "outer.test"}


@pytest.mark.parametrize("unrelated", [0, 5000])
def test_unrelated_seeds_do_not_affect_scores_or_verdicts(spark, unrelated):
    chain = ["bad.test", "feeder.test", "outer.test", "far.test"]
    rows = [
        (0, f"https://{host}/", f'<a href="https://{target}/">')
        for host, target in zip(chain, ["victim.test", *chain])
    ]
    rows += [
        (1, f"https://{'casino' if i % 2 else 'site'}{i}.org/", None)
        for i in range(unrelated)
    ]
    classified_df = classify_pages(
        pages(spark, rows), [UrlRule(ALLOW, "org"), UrlRule(BLOCK, "bad.test")]
    ).filter("page_id = 0")
    actual = {
        host: (verdict, distrust)
        for host, verdict, distrust in collect_tuples(
            classified_df, "host", "verdict", "distrust"
        )
    }
    assert actual == {
        host: (BLOCK, pytest.approx(0.15 * 0.85**hops))
        for hops, host in enumerate(chain)
    }


def test_scores_match_exact_pagerank_on_graph_with_hub(spark):
    rng, num_hosts, damping = Random(0), 40, 0.4
    edges = [
        (rng.randrange(num_hosts), rng.choice([0, rng.randrange(num_hosts)]))
        for _ in range(150)
    ]
    links_df = spark.createDataFrame(
        [(str(a), str(b)) for a, b in edges] + [(None, "1")],
        "source string, target string",
    )
    seeds_df = spark.createDataFrame(
        [("1", ALLOW), ("2", ALLOW), ("0", BLOCK), ("0", ALLOW)],
        "host string, seed string",
    )
    with settings(spark, NO_BROADCAST):
        scores = {
            int(row["host"]): row
            for row in collect_dicts(
                classify_hosts(links_df, seeds_df, Propagation(damping, 1e-3))
            )
        }

    for name, expected in solve_exact_scores(
        edges, num_hosts, damping, trusted=[1, 2], blocked=[0]
    ):
        assert [
            scores.get(host, {}).get(name, 0) for host in range(num_hosts)
        ] == pytest.approx(expected, abs=1e-3)


def test_blocks_link_farms_of_any_size_but_not_directory_with_one_bad_link(spark):
    farm_edges = [
        (f"{size}/{member}", f"bad {size}")
        for size in (12, 13, 1000)
        for member in range(size)
    ]
    directory_edges = [
        ("reader", "directory"),
        ("directory", "bad 1"),
        *(("directory", f"site {i}") for i in range(99)),
    ]
    links_df = spark.createDataFrame(
        farm_edges + directory_edges, "source string, target string"
    )
    bad_hosts = [f"bad {size}" for size in (1, 12, 13, 1000)]
    classified_df = classify_hosts(
        links_df,
        spark.createDataFrame(
            [(host, BLOCK) for host in bad_hosts], "host string, seed string"
        ),
    )
    assert {
        host
        for host, verdict in collect_tuples(classified_df, "host", "verdict")
        if verdict == BLOCK
    } == {*dict(farm_edges), *bad_hosts}


def test_cycle_converges_within_error_bound_with_few_staged_tables(spark, monkeypatch):
    staged_dfs = []
    monkeypatch.setattr(
        link_propagation,
        "stage_as_table",
        lambda df, **kwargs: staged_dfs.append(df) or stage_as_table(df, **kwargs),
    )
    links_df = spark.sql("VALUES ('a', 'b'), ('b', 'a') AS links(source, target)")
    trust = dict(
        collect_tuples(
            classify_hosts(links_df, spark.sql("SELECT 'a' AS host, 'allow' AS seed")),
            "host",
            "trust",
        )
    )
    assert trust == pytest.approx(
        {"a": 1 / 1.85, "b": 0.85 / 1.85}, abs=Propagation().max_error
    )
    assert len(staged_dfs) <= 12


@pytest.mark.parametrize(
    ("edges", "most_steps"),
    [
        ([(0, 1), (1, 0)], 9),
        (np.random.default_rng(0).integers(300, size=(3000, 2)).tolist(), 33),
        (
            [
                (0, 2),
                (2, 3),
                (3, 2),
                (0, 4),
                (4, 5),
                (5, 6),
                (6, 4),
                (7, 8),
                (8, 7),
                (8, 1),
                (0, 1),
            ],
            33,
        ),
    ],
    ids=["two hosts", "well linked", "traps"],
)
def test_extrapolates_scores_on_cyclic_graphs_within_error_bound(
    spark, monkeypatch, edges, most_steps
):
    joined_columns = []
    original_join = LookupJoiner.join_sized
    monkeypatch.setattr(
        LookupJoiner,
        "join_sized",
        lambda *args: joined_columns.append(args[1].columns) or original_join(*args),
    )
    links_df = spark.createDataFrame(
        [(str(a), str(b)) for a, b in edges], "source string, target string"
    )
    seeds_df = spark.createDataFrame(
        [("0", ALLOW), ("1", BLOCK)], "host string, seed string"
    )
    scores = {
        int(row["host"]): row
        for row in collect_dicts(classify_hosts(links_df, seeds_df))
    }
    num_hosts = np.max(edges) + 1
    for name, expected in solve_exact_scores(
        edges, num_hosts, Propagation().damping, trusted=[0], blocked=[1]
    ):
        actual = [scores.get(host, {}).get(name, 0) for host in range(num_hosts)]
        assert actual == pytest.approx(expected, abs=Propagation().max_error)
    assert sum("trust" in columns for columns in joined_columns) <= most_steps


def test_ignores_text_mentions_and_allows_suspicious_hosts_if_trusted_or_reviewed(
    spark, tmp_path
):
    html_by_host = {
        "warning.test": 'Beware of mail from x@bad.test <a href="mailto:x@bad.test">and https://bad.test/</a>',
        "long.test": "<p>words</p>" * 100_000 + '<a href="//bad.test">',
        "school.test": '<a href="https://adult-education.test/">',
        **dict.fromkeys(
            ["adult-education.test", "adult-literacy.test", "adult-films.test"]
        ),
    }
    rows = [
        (0, f"https://{host}/{'p' * 100_000}", html)
        for host, html in html_by_host.items()
    ]
    pages(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    reviewed_seeds = [
        ("bad.test", BLOCK),
        ("school.test", ALLOW),
        ("Adult-Literacy.test", ALLOW),
        (None, BLOCK),
    ]
    spark.createDataFrame(reviewed_seeds, "host string, seed string").write.parquet(
        f"{tmp_path}/seeds"
    )
    results = collect_tuples(
        url_verdicts(spark, str(tmp_path), seeds_path=f"{tmp_path}/seeds"),
        "host",
        "verdict",
        "path",
    )
    assert {host for host, verdict, _ in results if verdict == BLOCK} == {
        "long.test",
        "adult-films.test",
    }
    assert [len(path) for *_, path in results] == [100_001] * len(html_by_host)


def test_empty_input_returns_no_rows(spark):
    assert classify_pages(pages(spark, []), URL_RULES).count() == 0
