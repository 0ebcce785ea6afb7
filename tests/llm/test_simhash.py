from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when, xxhash64
from xxhash import xxh64_intdigest

from ledgermill.llm.hamming_join import find_pairs_within_radius, find_candidate_matches
from ledgermill.llm.queries import simhash_duplicates
from ledgermill.llm.simhash import SimHashJoin, with_fingerprints
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    settings,
    stored_rows,
    collect_tuples,
)


def fingerprint(text, width=3):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + width]
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = [
        format(xxh64_intdigest(b" ".join(shingle), 42), "064b") for shingle in shingles
    ]
    return sum(
        1 << 63 - i
        for i, bits in enumerate(zip(*hashes))
        if 2 * bits.count("1") > len(hashes)
    )


def to_signed_int64(code):
    return code - (code >> 63 << 64)


def brute_force_similar_pairs(codes, radius):
    pairs = (
        (a, b, ((a ^ b) % 2**64).bit_count())
        for a, b in combinations(sorted(set(codes)), 2)
    )
    return [pair for pair in pairs if pair[2] <= radius]


def brute_force_components(rows, radius=2):
    codes = {doc_id: fingerprint(text) for doc_id, text in rows}
    members = {
        code: {doc_id for doc_id in codes if codes[doc_id] == code}
        for code in codes.values()
    }
    for a, b, _ in brute_force_similar_pairs(members, radius):
        merged = members[a] | members[b]
        members |= {codes[doc_id]: merged for doc_id in merged}
    return [(doc_id, code, min(members[code])) for doc_id, code in codes.items()]


def generate_nearby_codes(base_code, bit_positions, count, max_flips, rng):
    flip_sets = (
        rng.sample(bit_positions, rng.randint(0, max_flips)) for _ in range(count)
    )
    return {
        to_signed_int64(base_code ^ sum(1 << bit for bit in flipped_bits))
        for flipped_bits in flip_sets
    }


def make_codes_df(spark, codes):
    return spark.createDataFrame(
        pa.table({"code": pa.array(sorted(codes), pa.int64())})
    )


@pytest.mark.parametrize("width", [1, 3])
def test_fingerprints_match_reference(odd_documents, width):
    actual = collect_tuples(
        with_fingerprints(odd_documents, width), "doc_id", "fingerprint"
    )
    assert_same_rows(
        actual,
        [
            (doc_id, to_signed_int64(fingerprint(text, width)))
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )


def test_single_shingle_matches_xxhash64_and_tied_bits_are_zero(spark):
    common_bits = xxhash64(lit("a É c")).bitwiseAND(xxhash64(lit("É c d")))
    expected = when(col("doc_id") == 0, xxhash64(lit("a É"))).otherwise(common_bits)
    result_df = with_fingerprints(documents(spark, [(0, " A\tÉ\n"), (1, "a  É C d")]))
    assert result_df.filter(col("fingerprint") == expected).count() == 2


@pytest.mark.parametrize(
    ("radius", "bucket_limit"), [(0, 1000), (1, 1000), (2, 2), (5, 64)]
)
def test_pairs_within_radius_match_brute_force_at_any_rebucketing_depth(
    spark, radius, bucket_limit
):
    rng, codes = Random(radius), set()
    for bit_positions in (
        range(64),
        range(32),
        range(28, 36),
        range(52, 64),
        range(5),
        [0, 15, 16, 31, 32, 47, 48, 63],
    ):
        codes |= generate_nearby_codes(rng.getrandbits(64), bit_positions, 120, 4, rng)
    codes |= generate_nearby_codes(0, range(64), 100, 2, rng) | generate_nearby_codes(
        2**64 - 1, range(64), 100, 2, rng
    )
    pairs_df = find_pairs_within_radius(
        make_codes_df(spark, codes), radius, bucket_limit
    )
    assert sorted(collect_tuples(pairs_df)) == brute_force_similar_pairs(codes, radius)


def test_codes_sharing_upper_32_bits_avoid_all_pairs_comparison(spark):
    rng = Random(0)
    codes = {rng.getrandbits(32) for _ in range(20_000)}
    with settings(spark, NO_BROADCAST):
        candidates = np.array(
            collect_tuples(find_candidate_matches(make_codes_df(spark, codes), 2))
        )
    assert len(candidates) < 10 * len(codes)

    similar_pairs = candidates[
        np.isin(np.bitwise_count(candidates[:, 0] ^ candidates[:, 1]), [1, 2])
    ]
    masks = {1 << low | 1 << high for low in range(32) for high in range(32)}
    expected = {
        (code, code ^ mask)
        for code in codes
        for mask in masks
        if code < code ^ mask in codes
    }
    assert expected and set(map(tuple, np.sort(similar_pairs).tolist())) == expected


def test_components_and_pairs_match_brute_force_on_edit_chains(spark):
    rng, rows = Random(0), []
    for seed in range(12):
        words = generate_text(seed, 600).split()
        for _ in range(20):
            words[rng.randrange(len(words))] = f"w{rng.random()}"
            rows.append((rng.getrandbits(40), " ".join(words)))
    join = SimHashJoin(documents(spark, rows))
    expected = brute_force_components(rows)
    assert 12 < len({component for *_, component in expected}) < 120
    assert_same_rows(
        collect_tuples(join.components(), "doc_id", "component_id"),
        [row[::2] for row in expected],
    )

    min_id_by_code = {
        code: doc_id for doc_id, code, _ in sorted(expected, reverse=True)
    }
    expected_pairs = [
        (*sorted((min_id_by_code[a], min_id_by_code[b])), distance)
        for a, b, distance in brute_force_similar_pairs(min_id_by_code, 2)
    ]
    assert_same_rows(collect_tuples(join.pairs()), expected_pairs)


def test_job_matches_brute_force(spark, tiny_dir):
    rows = [(row["doc_id"], row["text"]) for row in stored_rows(tiny_dir, "documents")]
    expected = [
        (doc_id, f"{code:016x}", component)
        for doc_id, code, component in brute_force_components(rows)
    ]
    assert_same_rows(
        collect_tuples(
            simhash_duplicates(spark, tiny_dir), "doc_id", "fingerprint", "component_id"
        ),
        expected,
    )


def test_clusters_and_deduplicates_edge_case_rows(odd_documents):
    join = SimHashJoin(odd_documents)
    expected_blank = [(doc_id, 1) for doc_id in (1, 2, 3, None)]
    expected_non_blank = [
        (doc_id, 5 if doc_id == 2**62 else doc_id)
        for doc_id, text in EDGE_CASE_ROWS
        if text and text.strip()
    ]
    assert_same_rows(
        collect_tuples(join.components(), "doc_id", "component_id"),
        expected_blank + expected_non_blank,
    )
    deduplicated_df = join.deduplicated()
    assert deduplicated_df.columns == odd_documents.columns
    assert_same_rows(
        collect_tuples(deduplicated_df, "doc_id", "text"),
        list({*EDGE_CASE_ROWS[:-1]} - {*EDGE_CASE_ROWS[1:3], (None, None)}),
    )


def test_handles_empty_input_and_rejects_out_of_range_radius(spark, no_documents):
    assert SimHashJoin(no_documents).components().count() == 0
    with pytest.raises(ValueError, match="radius"):
        find_pairs_within_radius(make_codes_df(spark, []), 8)
