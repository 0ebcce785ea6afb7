import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgermill.catalog import Job
from ledgermill.llm import target_resampling
from ledgermill.llm.queries import target_sample
from ledgermill.llm.target_resampling import NgramFeatureConfig, resample
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_matches_sql, assert_same_rows, collect_tuples


def split_words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def hash_ngrams(text, features):
    words = split_words(text)
    widths = range(features.fewest_words, features.most_words + 1)
    ngrams = (
        words[start : start + width]
        for width in widths
        for start in range(len(words) - width + 1)
    )
    return [crc32(b" ".join(ngram)) % features.buckets for ngram in ngrams]


def reference_resample(rows, target_texts, percent, seed, features):
    doc_buckets = [hash_ngrams(text, features) for _, text in rows]
    corpus_counts = Counter(bucket for buckets in doc_buckets for bucket in buckets)
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text, features)
    )
    corpus_total, target_total = (
        counts.total() + features.buckets for counts in (corpus_counts, target_counts)
    )
    scored = []
    for (doc_id, text), buckets in zip(rows, doc_buckets):
        ratios = (
            (target_counts[bucket] + 1)
            * corpus_total
            / ((corpus_counts[bucket] + 1) * target_total)
            for bucket in buckets
        )
        log_weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios)
        id_hash = int(
            sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[
                :8
            ],
            16,
        )
        score = log_weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        scored.append(
            [doc_id, len(buckets), log_weight, score, None, len(split_words(text))]
        )
    eligible = sorted(
        (row for row in scored if row[5] >= 20),
        key=lambda row: (-row[3], row[0] is None, row[0]),
    )
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], start=1):
        row[4] = rank
    return list(map(tuple, scored))


@pytest.mark.parametrize(
    ("percent", "features"),
    [(10, NgramFeatureConfig()), (100, NgramFeatureConfig(2, 3, 97))],
)
def test_resample_matches_reference_on_edge_case_rows(spark, percent, features):
    rows = EDGE_CASE_ROWS + [
        (doc_id, generate_text(doc_id, doc_id % 40)) for doc_id in range(100, 200)
    ]
    target_texts = [generate_text(5), None, "", "Ünï CÖDÉ under_score r2-d2"]
    result_df = resample(
        documents(spark, rows),
        documents(spark, enumerate(target_texts)),
        percent,
        seed=7,
        features=features,
    )
    assert_same_rows(
        collect_tuples(result_df),
        reference_resample(rows, target_texts, percent, 7, features),
    )


def test_score_ties_are_broken_by_id_with_empty_target(spark, no_documents):
    rows = [(doc_id, generate_text(0, 20)) for doc_id in range(2000)]
    expected = reference_resample(rows, [], 50, 0, NgramFeatureConfig())
    assert len({score for _, _, _, score, rank, _ in expected if rank}) < 900
    assert_same_rows(
        collect_tuples(resample(documents(spark, rows), no_documents, 50)), expected
    )


@settings(deadline=None)
@given(
    st.text(st.sampled_from("aZ9 ,_\né😀") | st.characters(codec="utf-8")),
    st.integers(1, 12),
    st.integers(1, 4),
)
def test_features_are_independent_of_text_chunk_size(text, chunk_chars, min_ngram_size):
    features = NgramFeatureConfig(min_ngram_size, 4)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(target_resampling, "RUN_CHARS", chunk_chars)
        (n_words,), (buckets,), (counts,) = (
            column.to_pylist() for column in features._tally(pa.array([text]))
        )
    assert n_words == len(split_words(text)) and dict(zip(buckets, counts)) == Counter(
        hash_ngrams(text, features)
    )


def test_job_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        target_sample(spark, data_dir), Job(target_sample).plain_sql, data_dir
    )


def test_handles_empty_input_and_rejects_percentage_above_100(
    no_documents, odd_documents
):
    assert resample(no_documents, odd_documents).count() == 0
    with pytest.raises(ValueError, match="percentage"):
        resample(odd_documents, odd_documents, 101)
