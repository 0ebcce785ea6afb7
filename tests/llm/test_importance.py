import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ledgermill.llm.frames import read_corpus_table
from ledgermill.llm.importance import compute_log_ratios, count_ngrams, resample
from ledgermill.llm.queries import importance_sample
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import collect_dicts, collect_tuples


def ngrams(text):
    tokens = re.findall(r"\w+|[^\w\s]+", text.lower())
    return [*tokens, *pairwise(tokens)]


def test_weights_match_unhashed_likelihood_ratios(spark):
    raw_texts = ["The cat sat.", "the cat ran", "$$ buy now $$", "cat"]
    num_buckets = 2**20
    log_ratios = compute_log_ratios(
        documents(spark, enumerate(raw_texts[:2])),
        documents(spark, enumerate(raw_texts)),
        num_buckets,
    )
    weights = dict(
        collect_tuples(
            resample(documents(spark, enumerate(raw_texts)), log_ratios, 0.5),
            "doc_id",
            "log_weight",
        )
    )

    target_counts, raw_counts = (
        Counter(ngram for text in texts for ngram in ngrams(text))
        for texts in (raw_texts[:2], raw_texts)
    )

    def log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + num_buckets)
        return math.log(
            (target_counts[ngram] + num_buckets * raw_prob)
            / (target_counts.total() + num_buckets)
            / raw_prob
        )

    assert weights == pytest.approx(
        {
            doc_id: sum(map(log_ratio, ngrams(text)))
            for doc_id, text in enumerate(raw_texts)
        }
    )


def test_sampling_is_proportional_to_weights_and_deterministic_per_seed(spark):
    corpus_df = documents(
        spark,
        [(doc_id, "heavy" if doc_id % 2 else "light") for doc_id in range(20_000)],
    )
    log_ratios = math.log(3) * count_ngrams(documents(spark, [(0, "heavy")]))

    def sample_ids(df, seed):
        return {
            doc_id
            for (doc_id,) in collect_tuples(
                resample(df, log_ratios, 0.05, seed).filter("selected"), "doc_id"
            )
        }

    baseline_ids = sample_ids(corpus_df, 0)
    assert (
        len(baseline_ids) == 1000
        and 0.7 < sum(doc_id % 2 for doc_id in baseline_ids) / 1000 < 0.79
    )
    assert (
        baseline_ids
        == sample_ids(corpus_df.repartition(5), 0)
        != sample_ids(corpus_df, 1)
    )


def test_draw_order_matches_gumbel_keys(spark):
    rows = [(doc_id, "word " * (doc_id % 3)) for doc_id in range(300)]

    def gumbel_key(doc_id, text):
        digest = 42
        for part in (
            (7).to_bytes(4, "little"),
            doc_id.to_bytes(8, "little"),
            text.encode(),
        ):
            digest = xxh64_intdigest(part, digest)
        return 0.5 * len(ngrams(text)) - math.log(
            -math.log(((digest >> 12) + 0.5) / 2**52)
        )

    resampled_df = resample(documents(spark, rows), np.full(10, 0.5), 0.1, seed=7)
    sorted_rows = sorted(rows, key=lambda row: -gumbel_key(*row))
    expected = [
        (draw, doc_id, draw < 30) for draw, (doc_id, _) in enumerate(sorted_rows)
    ]
    assert (
        sorted(collect_tuples(resampled_df, "draw", "doc_id", "selected")) == expected
    )


def test_prefers_unseen_high_quality_documents(spark, data_dir):
    sample_df = importance_sample(spark, data_dir, max_examples=120)
    labelled_df = sample_df.join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
    selection_rates = dict(
        collect_tuples(
            labelled_df.selectExpr("quality", "int(selected) AS taken")
            .groupBy("quality")
            .avg("taken")
        )
    )
    assert selection_rates[1] > 0.9 and selection_rates[0] < 0.4


def test_edge_case_rows_with_empty_target(odd_documents, no_documents):
    rows = collect_dicts(
        resample(odd_documents, compute_log_ratios(no_documents, odd_documents), 0.5)
    )
    assert sorted(row["draw"] for row in rows) == list(range(len(EDGE_CASE_ROWS)))
    assert sum(row["selected"] for row in rows) == len(EDGE_CASE_ROWS) // 2
    assert all(abs(row["log_weight"]) < 1e-6 for row in rows)
    assert {row["n_ngrams"] for row in rows if row["doc_id"] in (1, 2, 3)} == {0}


def test_empty_input(no_documents):
    assert resample(no_documents, np.zeros(10), 0.5).count() == 0
