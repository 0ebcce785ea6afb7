from itertools import combinations
from random import Random

import numpy as np
import pytest

from ledgermill.llm import jaccard_join, segment_census, segment_index
from ledgermill.llm.jaccard_join import JaccardJoin
from ledgermill.llm.segment_census import Routes
from ledgermill.llm.shingle_segments import SizeBands
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import NO_BROADCAST, assert_same_rows, settings, collect_tuples


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(shingle_sets, threshold_pct):
    bitmasks = {
        shingle: 1 << i
        for i, shingle in enumerate(frozenset().union(*shingle_sets.values()))
    }
    pairs = combinations(
        [
            (doc_id, sum(map(bitmasks.get, shingle_set)))
            for doc_id, shingle_set in sorted(shingle_sets.items())
            if shingle_set
        ],
        2,
    )
    sizes = (
        (a, b, (x & y).bit_count(), (x | y).bit_count()) for (a, x), (b, y) in pairs
    )
    return [
        (a, b, intersection / union)
        for a, b, intersection, union in sizes
        if 100 * intersection >= threshold_pct * union
    ]


def brute_force_components(rows, width=5, threshold_pct=80):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b, _ in brute_force_similar_pairs(shingle_sets, threshold_pct):
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return [
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]))
        for doc_id in shingle_sets
    ]


def apply_random_edits(text, num_edits, random):
    words = text.split()
    for _ in range(num_edits):
        position = random.choice([len(words), random.randrange(len(words) + 1)])
        words[position : position + random.randrange(2)] = [
            f"w{random.randrange(10**6)}"
        ] * random.randrange(2)
    return " ".join(words)


def fill_template(template, random):
    """Replace every twentieth word with one of six values, giving a pairwise Jaccard similarity of about 0.65."""
    return " ".join(
        word if i % 20 != 10 else f"v{random.randrange(6)}"
        for i, word in enumerate(template)
    )


def generate_near_duplicate_clusters(edits_per_word):
    """Generate clusters of successively edited texts of varying length, with similarities above and below the threshold."""
    random, texts = Random(0), []
    for seed in range(70):
        cluster = [generate_text(seed, 1 + int(1.09**seed))]
        for _ in range(7):
            parent = random.choice(cluster)
            cluster.append(
                apply_random_edits(
                    parent,
                    random.randint(0, 2 + int(edits_per_word * len(parent.split()))),
                    random,
                )
            )
        texts += cluster
    random.shuffle(texts)
    return list(enumerate(texts))


@pytest.fixture
def comparisons(monkeypatch):
    """Record every candidate pair that is verified by set intersection."""
    pairs, original_verify = [], JaccardJoin._verified

    def verify_spy(join, candidates_df, shingle_sets):
        pairs.extend(map(frozenset, collect_tuples(candidates_df, "a", "b")))
        return original_verify(join, candidates_df, shingle_sets)

    monkeypatch.setattr(JaccardJoin, "_verified", verify_spy)
    return pairs


def test_components_match_brute_force_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "MAX_BROADCAST_ROWS", 0)
    rows = generate_near_duplicate_clusters(0.12)
    with settings(spark, NO_BROADCAST):
        actual = collect_tuples(
            JaccardJoin(documents(spark, rows)).components(),
            "doc_id",
            "n_shingles",
            "component_id",
        )
    assert_same_rows(actual, brute_force_components(rows))


@pytest.mark.parametrize(
    ("width", "percent", "short_list"), [(1, 80, 64), (3, 55, 64), (2, 60, 0)]
)
def test_pairs_match_brute_force(spark, monkeypatch, width, percent, short_list):
    monkeypatch.setattr(segment_index, "SHORT_LIST", short_list)
    rows = generate_near_duplicate_clusters(0.4)
    min_doc_id_by_set = {
        shingles(text, width): doc_id for doc_id, text in reversed(rows)
    }
    expected = brute_force_similar_pairs(
        {doc_id: shingle_set for shingle_set, doc_id in min_doc_id_by_set.items()},
        percent,
    )
    assert_same_rows(
        collect_tuples(JaccardJoin(documents(spark, rows), width, percent).pairs()),
        expected,
    )


@pytest.mark.parametrize("percent", [10, 55, 80, 100])
def test_size_bands_have_more_segments_than_slack_and_cover_smallest_match(percent):
    bands = SizeBands(percent)
    sizes = np.arange(1, 100_000)
    for lower in (False, True):
        assert (
            bands.segment_count(bands.band(sizes, lower)) > bands.slack(sizes, lower)
        ).all()
    smallest_match_band = bands.band(-(-sizes * percent // 100), False)
    assert (
        (smallest_match_band == bands.band(sizes, False))
        | (smallest_match_band == bands.band(sizes, True))
    ).all()


def test_star_cluster_and_shared_boilerplate_need_few_comparisons(spark, comparisons):
    words = generate_text(0, 150).split()
    random = Random(0)
    edit_positions = [random.sample(range(len(words)), 3) for _ in range(1000)]
    near_duplicates = [
        " ".join(
            f"w{copy_id}" if i in positions else word for i, word in enumerate(words)
        )
        for copy_id, positions in enumerate(edit_positions)
    ]
    boilerplate_texts = [
        f"{generate_text(1, 90)} {generate_text(seed, 60)}" for seed in range(2, 1002)
    ]
    components_df = JaccardJoin(
        documents(
            spark, enumerate([*near_duplicates, " ".join(words), *boilerplate_texts])
        )
    ).components()
    assert sorted(collect_tuples(components_df, "component_id")) == [(0,)] * 1001 + [
        (doc_id,) for doc_id in range(1001, 2001)
    ]
    assert len(comparisons) < 5000


def test_near_duplicates_without_original_avoid_all_pairs_comparison(
    spark, comparisons
):
    random = Random(1)
    rows = [
        (doc_id, apply_random_edits(generate_text(0, 150), 5, random))
        for doc_id in range(600)
    ]
    actual = collect_tuples(
        JaccardJoin(documents(spark, rows)).components(),
        "doc_id",
        "n_shingles",
        "component_id",
    )
    assert_same_rows(actual, brute_force_components(rows))
    assert len(comparisons) < 600 * 599 / 2 / 5


def test_templated_texts_need_few_comparisons_and_repeat_none(
    spark, comparisons, monkeypatch
):
    monkeypatch.setattr(segment_index, "BLOCK_SETS", 128)
    random, rows, expected = Random(0), [], []
    for template, count in (
        (generate_text(0, 300).split(), 1000),
        (generate_text(1, 3000).split(), 100),
    ):
        templated_rows = [
            (len(rows) + i, fill_template(template, random)) for i in range(count)
        ]
        rows, expected = rows + templated_rows, expected + brute_force_components(
            templated_rows
        )
    actual = collect_tuples(
        JaccardJoin(documents(spark, rows)).components(),
        "doc_id",
        "n_shingles",
        "component_id",
    )
    assert_same_rows(actual, expected)
    assert (
        len(set(comparisons)) == len(comparisons) < 0.01 * (1000 * 999 + 100 * 99) / 2
    )


def test_segment_counts_are_unchanged_by_multi_hop_shuffle(spark, monkeypatch):
    df = documents(spark, generate_near_duplicate_clusters(0.12))
    single_hop = JaccardJoin(df)._census
    monkeypatch.setattr(segment_census, "TEXT_BYTES_PER_BUCKET", 10_000)
    monkeypatch.setattr(segment_census, "MAX_FAN_OUT", 4)
    multi_hop = JaccardJoin(df)._census
    assert multi_hop.rows.count() == df.count() and sorted(
        collect_tuples(multi_hop.private)
    ) == sorted(collect_tuples(single_hop.private))


@pytest.mark.parametrize("buckets", [1, 2048, 2049, 5_000_000])
def test_hash_routes_to_same_bucket_from_any_task_with_bounded_fan_out(buckets):
    routes = Routes.to(buckets)
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 100_000)
    bucket_ids = [np.full(len(hashes), task_id) for task_id in (0, 12_345)]
    for hop in range(1, routes.hops + 1):
        same_bucket_mask = bucket_ids[0] == bucket_ids[0][0]
        bucket_ids = [
            routes.next_stop(hashes, current_ids, hop) for current_ids in bucket_ids
        ]
        assert len(set(bucket_ids[0][same_bucket_mask])) <= segment_census.MAX_FAN_OUT
    assert (bucket_ids[0] == bucket_ids[1]).all() and len(
        set(bucket_ids[0])
    ) > 0.9 * min(buckets, len(hashes))


def test_edge_case_rows(odd_documents):
    join = JaccardJoin(odd_documents)
    expected = [
        (doc_id, len(shingles(text)), 5 if doc_id == 2**62 else doc_id)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        collect_tuples(join.components(), "doc_id", "n_shingles", "component_id"),
        expected,
    )
    deduplicated_df = join.deduplicated()
    assert deduplicated_df.columns == odd_documents.columns
    assert_same_rows(
        collect_tuples(deduplicated_df, "doc_id", "text"),
        list(set(EDGE_CASE_ROWS[:-1])),
    )


def test_empty_input(no_documents):
    assert JaccardJoin(no_documents).deduplicated().count() == 0
