import os
from array import array
from collections import Counter
from math import ceil
from random import Random
from zlib import crc32

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgermill.llm.length_patterns import best_fit_decreasing, choose_patterns
from ledgermill.llm.packing import assemble_sequences, pack_pieces
from ledgermill.llm.queries import packed_sequences
from ledgermill.llm.token_pieces import tokenize_into_pieces
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.support import assert_same_rows, collect_dicts, stored_rows, collect_tuples

histograms = st.dictionaries(st.integers(1, 40), st.integers(1, 9))


def expand_patterns(patterns):
    return [
        list(lengths.elements())
        for lengths, repeats in patterns
        for _ in range(repeats)
    ]


def reference_best_fit(histogram, capacity):
    loads = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        candidates = [load for load in loads if load + length <= capacity]
        if candidates:
            loads[loads.index(max(candidates))] += length
        else:
            loads.append(length)
    return sorted(loads)


@settings(deadline=None)
@given(histograms)
def test_patterns_include_each_piece_once_within_capacity(histogram):
    sequences = expand_patterns(choose_patterns(histogram, 40))
    assert Counter(length for sequence in sequences for length in sequence) == histogram
    assert all(0 < sum(sequence) <= 40 for sequence in sequences)


@settings(deadline=None)
@given(histograms)
def test_histogram_best_fit_matches_reference(histogram):
    assert sorted(
        map(sum, expand_patterns(best_fit_decreasing(histogram, 40)))
    ) == reference_best_fit(histogram, 40)


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 100), st.integers(1, 300), max_size=8))
def test_complements_never_use_more_sequences_than_best_fit(histogram):
    assert len(expand_patterns(choose_patterns(histogram, 100))) <= len(
        expand_patterns(best_fit_decreasing(histogram, 100))
    )


def test_complement_is_dropped_when_long_pieces_need_its_short_pieces():
    assert (
        len(
            expand_patterns(
                choose_patterns(
                    {270: 300, 619: 300, 1006: 100, 1191: 300, 1260: 300}, 2048
                )
            )
        )
        == 650
    )


def test_exact_complements_outperform_best_fit_at_large_counts():
    histogram = {
        length: count * 10**9 for length, count in {51: 6, 27: 6, 26: 6, 23: 12}.items()
    }
    assert sum(repeats for _, repeats in choose_patterns(histogram, 100)) == 9 * 10**9
    assert (
        sum(repeats for _, repeats in best_fit_decreasing(histogram, 100)) == 11 * 10**9
    )


@pytest.mark.parametrize("typical", [30, 300, 700])
def test_packing_is_near_optimal_on_lognormal_lengths(typical):
    rng = Random(0)
    histogram = Counter(
        int(typical * rng.lognormvariate(0, 1)) % 2048 + 1 for _ in range(50_000)
    )
    lower_bound = ceil(sum(histogram.elements()) / 2048)
    assert (
        sum(repeats for _, repeats in choose_patterns(histogram, 2048))
        <= 1.001 * lower_bound + 1
    )


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_documents_round_trip_through_sequences(
    odd_documents, tokenizer_dir, vocabulary
):
    path = os.path.join(tokenizer_dir, vocabulary)
    capacity = 512
    packed_df = pack_pieces(
        tokenize_into_pieces(odd_documents, path, capacity, end_id=0), capacity
    )
    sequences = {
        row["sequence_id"]: array("I", row["ids"])
        for row in collect_dicts(assemble_sequences(packed_df))
    }
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == capacity
    )

    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0)
        expected += [
            (doc_id, start // capacity, start, ids[start : start + capacity])
            for start in range(0, len(ids), capacity)
        ]
    placements = collect_tuples(
        packed_df, "doc_id", "piece", "start", "sequence_id", "offset", "length"
    )
    actual = [
        (*piece, tuple(sequences[sequence_id][offset : offset + length]))
        for *piece, sequence_id, offset, length in placements
    ]
    assert_same_rows(actual, expected)


def test_sequences_are_contiguous_and_count_is_near_lower_bound(spark, data_dir):
    packed_df = packed_sequences(spark, data_dir)
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(
        collect_tuples(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert (
        max(sequence_lengths.values()) <= 2048
        and len(sequence_lengths) <= ceil(sequence_lengths.total() / 2048) + 1
    )


def test_checksums_match_token_ids(spark, tiny_dir, tokenizer_dir):
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    expected = []
    for row in stored_rows(tiny_dir, "documents"):
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(ids), 2048):
            id_bytes = b"".join(
                token_id.to_bytes(4, "little") for token_id in ids[start : start + 2048]
            )
            expected.append((row["doc_id"], start, crc32(id_bytes)))
    assert_same_rows(
        collect_tuples(
            packed_sequences(spark, tiny_dir), "doc_id", "start", "ids_crc32"
        ),
        expected,
    )


def test_handles_empty_input_and_rejects_oversized_piece(
    spark, no_documents, tokenizer_dir
):
    pieces_df = tokenize_into_pieces(
        no_documents, os.path.join(tokenizer_dir, "word_bpe_49k.json"), 8, end_id=0
    )
    assert assemble_sequences(pack_pieces(pieces_df, 8)).count() == 0
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        pack_pieces(spark.sql("SELECT 0 AS doc_id, 0 AS piece, 9 AS length"), 8)
