import os
import tracemalloc
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from ledgermill.llm import merge_dropout
from ledgermill.llm.hashing import GOLDEN_GAMMA, mix64
from ledgermill.llm.merge_dropout import decode, encode
from ledgermill.llm.piece_vocabulary import load_vocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, stored_rows, collect_tuples

characters = st.sampled_from("  the\n=é") | st.characters(
    codec="utf-8", exclude_characters="▁"
)


@pytest.fixture(scope="module")
def model(tokenizer_dir):
    return os.path.join(tokenizer_dir, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=model)


@pytest.fixture(scope="module")
def segment(library):
    vocabulary = load_vocabulary(library.serialized_model_proto())

    def tokenize(texts, dropout):
        keys = np.arange(len(texts), dtype=np.uint64)
        return merge_dropout.segment(vocabulary, texts, keys, dropout).to_pylist()

    return tokenize


def test_encode_without_dropout_matches_sentencepiece(spark, model, library, tiny_dir):
    corpus_rows = [
        (row["doc_id"], row["text"]) for row in stored_rows(tiny_dir, "documents")
    ]
    rows = [
        (doc_id, text and text.replace("▁", ""))
        for doc_id, text in EDGE_CASE_ROWS + corpus_rows
    ]
    for text, ids in collect_tuples(
        encode(documents(spark, rows), model, dropout=0), "text", "ids"
    ):
        assert ids == library.encode(text or "")


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text(characters), min_size=1))
def test_tokenization_of_arbitrary_text_matches_sentencepiece(segment, library, texts):
    assert segment(texts, 0) == library.encode(texts, num_threads=1)


@pytest.mark.parametrize("dropout", [0.1, 1.0])
def test_edge_case_texts_round_trip_through_both_decoders(
    odd_documents, model, library, dropout
):
    decoded_rows = collect_tuples(
        decode(encode(odd_documents, model, dropout), model),
        "text",
        "ids",
        "decoded",
        "round_trips",
    )
    assert len(decoded_rows) == len(EDGE_CASE_ROWS)
    for text, ids, decoded, round_trips in decoded_rows:
        assert round_trips and decoded == (library.decode(ids) or "") == (text or "")


def test_long_and_short_word_paths_drop_the_same_merges(segment, monkeypatch):
    random = Random(0)
    texts = [
        "".join(random.choices(["th", "e", "a", "tion", "=", " "], k=200))
        for _ in range(50)
    ]
    vectorized_ids = segment(texts, 0.3)
    monkeypatch.setattr(merge_dropout, "_WORD_WIDTHS", (1,))
    assert segment(texts, 0.3) == vectorized_ids


def reference_bpe_encode(library, text, key, dropout):
    """Encode ``text`` by repeatedly applying the highest-scoring merge that survives hash-based dropout.

    Every character must be in the vocabulary.
    """
    symbols = list(f" {text}".replace(" ", "▁"))
    while True:
        candidates = []
        for i, (left, right) in enumerate(zip(symbols, symbols[1:])):
            piece_id = library.piece_to_id(left + right)
            position = 1 + len("".join(symbols[:i]))
            hash_input = (key + position * int(GOLDEN_GAMMA)) % 2**64 ^ (
                piece_id << 32 | library.piece_to_id(left)
            )
            if (
                piece_id != library.unk_id()
                and mix64(np.array([hash_input], np.uint64))[0] / 2**64 >= dropout
            ):
                candidates.append((-library.get_score(piece_id), i))
        if not candidates:
            return list(map(library.piece_to_id, symbols))
        i = min(candidates)[1]
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]


@pytest.mark.parametrize("dropout", [0.1, 0.5])
def test_dropout_matches_reference_implementation(segment, library, dropout):
    texts = [
        "The  quick brown fox, internationalisation == 42!",
        "the" * 40,
        *(generate_text(seed, 12) for seed in range(6)),
    ]
    assert segment(texts, dropout) == [
        reference_bpe_encode(library, text, key, dropout)
        for key, text in enumerate(texts)
    ]


@pytest.mark.parametrize("run_chars", [2, 7, 100])
def test_chunking_does_not_change_token_ids(segment, monkeypatch, run_chars):
    texts = [
        generate_text(0),
        "",
        "中文的一个句子，" * 30,
        "ab" * 200,
        "a    b" * 40,
        EDGE_CASE_ROWS[9][1],
    ]
    unchunked_ids = segment(texts, 0.2)
    monkeypatch.setattr(merge_dropout, "RUN_CHARS", run_chars)
    assert segment(texts, 0.2) == unchunked_ids


@pytest.mark.parametrize(
    "passage", [generate_text(0), "中文的一个句子，"], ids=["spaced", "unspaced"]
)
def test_peak_memory_is_bounded_for_long_texts(library, monkeypatch, passage):
    vocabulary = load_vocabulary(library.serialized_model_proto())
    text = passage * (1_000_000 // len(passage))
    monkeypatch.setattr(merge_dropout, "RUN_CHARS", 20_000)
    tracemalloc.start()
    try:
        merge_dropout.segment(vocabulary, [text], np.zeros(1, np.uint64), 0.1)
        assert tracemalloc.get_traced_memory()[1] < 12 * len(text)
    finally:
        tracemalloc.stop()


def test_single_merge_is_dropped_at_the_dropout_rate(segment):
    (ids,) = segment([" ".join("a" * 20_000)], 0.1)
    assert len(ids) == pytest.approx(22_000, abs=150)


def test_tokenization_varies_with_seed_and_key_but_not_partitioning(spark, model):
    duplicates_df = documents(
        spark, [(doc_id, generate_text(0)) for doc_id in range(20)]
    )

    def collect_token_ids(df, seed):
        return {
            doc_id: tuple(ids)
            for doc_id, ids in collect_tuples(
                encode(df, model, seed=seed), "doc_id", "ids"
            )
        }

    baseline = collect_token_ids(duplicates_df, 0)
    assert baseline == collect_token_ids(duplicates_df.repartition(7), 0)
    assert (
        len({*baseline.values(), *collect_token_ids(duplicates_df, 1).values()}) == 40
    )


def test_decode_handles_invalid_token_ids(spark, model, library):
    # These id lists are corrupted on purpose.
    invalid_rows = [
        (None,),
        ([],),
        ([None, -1, 10**6, library.bos_id()],),
        ([library.piece_to_id("<0xFF>")],),
    ]
    decoded_df = decode(spark.createDataFrame(invalid_rows, "ids array<int>"), model)
    assert_same_rows(
        collect_tuples(decoded_df, "decoded"), [("",), ("",), ("",), ("�",)]
    )


def test_empty_input(no_documents, model):
    assert decode(encode(no_documents, model), model).count() == 0
