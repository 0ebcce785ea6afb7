import re
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from ledgermill.catalog import Job
from ledgermill.llm.pattern_tree import PatternTree
from ledgermill.llm.queries import source_divergence
from ledgermill.llm.source_divergence import SourceAudit
from tests import support
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text
from tests.support import (
    NO_BROADCAST,
    assert_matches_sql,
    assert_same_rows,
    collect_tuples,
)

CLASHING_COLUMNS = (
    "term",
    "count",
    "group",
    "share",
    "floor",
    "path",
    "rank",
    "documents",
)


def make_corpus_df(spark, rows):
    df = spark.createDataFrame(
        rows, "lang string, source string, text string"
    ).coalesce(3)
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("extra")))


def reference_source_divergence(rows, min_documents, top_k):
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        terms = [
            term.decode()
            for term in re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())
        ]
        counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_smoothed_shares(term_counts, vocabulary):
        total = sum(term_counts[term] + 5 for term in vocabulary)
        return {
            term: 1 + 10**9 * (term_counts[term] + 5) // total for term in vocabulary
        }

    def rank_descending(values):
        sorted_items = sorted(
            values.items(), key=lambda entry: (-entry[1], entry[0].encode())
        )
        return [
            (item, value, rank)
            for rank, (item, value) in enumerate(sorted_items, start=1)
        ]

    distances, distinctive_terms = [], []
    for lang, counts_by_source in counts.items():
        vocabulary = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]
        overall_shares = compute_smoothed_shares(
            sum(counts_by_source.values(), Counter()), vocabulary
        )
        shares_by_source = {
            source: compute_smoothed_shares(term_counts, vocabulary)
            for source, term_counts in counts_by_source.items()
        }
        for source, shares in shares_by_source.items():
            l1_distances = {
                name: sum(abs(shares[term] - other[term]) for term in shares)
                for name, other in shares_by_source.items()
            }
            del l1_distances[source]
            excess = {
                term: shares[term] - overall_shares[term]
                for term in shares
                if counts_by_source[source][term]
            }
            distances += [
                (lang, source, *entry) for entry in rank_descending(l1_distances)
            ]
            distinctive_terms += [
                (lang, source, *entry)
                for entry in rank_descending(excess)[:top_k]
                if entry[1] > 0
            ]
    return distances, distinctive_terms


@pytest.fixture(scope="module")
def rows():
    rng = Random(0)
    sources = ["hot"] * 6 + [None, "", "é", "😀", "￮", *"abcdefg"]
    random_rows = [
        (rng.choice(["en", None]), rng.choice(sources), generate_text(seed, seed % 50))
        for seed in range(400)
    ]
    same_text_rows = [
        ("en", source, generate_text(1)) for source in ("twin 1", "twin 2")
    ]
    sparse_rows = [
        ("en", "silent", None),
        ("solo", "only", "word"),
        ("rare", "a", "once"),
        ("rare", "b", "12 + 3"),
    ]
    return (
        random_rows
        + same_text_rows
        + sparse_rows
        + [("solo", "only", "word")] * 3
        + [("", "odd", text) for _, text in EDGE_CASE_ROWS] * 3
    )


@pytest.mark.parametrize(("groups_per_block", "plan"), [(128, {}), (4, NO_BROADCAST)])
def test_audit_matches_reference_on_edge_case_rows(spark, rows, groups_per_block, plan):
    expected_distances, expected_terms = reference_source_divergence(rows, 3, 7)
    with support.settings(spark, plan):
        audit = SourceAudit(
            make_corpus_df(spark, rows),
            min_documents=3,
            groups_per_block=groups_per_block,
        )
        assert_same_rows(collect_tuples(audit.distances()), expected_distances)
        assert_same_rows(collect_tuples(audit.telling_terms(7)), expected_terms)


def test_shares_are_exact_for_counts_in_the_trillions(spark):
    count = 3 * 10**12 + 1
    total = 7 * 10**13
    n_terms = 10**8
    counts_df = spark.sql(
        f"SELECT {count} AS count, {total} AS total, {n_terms}L AS terms"
    )
    share = SourceAudit(counts_df)._share(col("count"), "total")
    assert counts_df.select(share).first()[0] == 1 + 10**9 * (count + 5) // (
        total + 5 * n_terms
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.lists(st.integers(0, 3), max_size=6), st.integers(1, 10**12)))
)
def test_pattern_tree_has_one_node_per_prefix_and_counts_every_item_pair(paths):
    items = np.array([item for path, _ in paths for item in path], np.int64)
    lengths, multiplicities = (
        np.array([(len(path), count) for path, count in paths], np.int64)
        .reshape(-1, 2)
        .T
    )
    tree = PatternTree.of_rows(items, lengths, multiplicities)
    assert len(tree.item) == len(
        {tuple(path[: end + 1]) for path, _ in paths for end in range(len(path))}
    )

    actual, expected = Counter(), Counter()
    for nodes, ancestors in tree.lineages():
        for node, ancestor in zip(nodes, ancestors):
            actual[tree.item[ancestor], tree.item[node]] += tree.weight[node]
    for path, count in paths:
        for pair in combinations(path, 2):
            expected[pair] += count
    assert actual == expected


def test_job_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        source_divergence(spark, data_dir), Job(source_divergence).plain_sql, data_dir
    )


def test_handles_empty_input(spark):
    audit = SourceAudit(make_corpus_df(spark, []))
    assert audit.distances().count() == audit.telling_terms().count() == 0
