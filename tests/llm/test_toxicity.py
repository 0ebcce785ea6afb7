from itertools import combinations
from math import exp
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, lit
from xxhash import xxh3_64_intdigest

from ledgermill.llm.frames import sample_labelled_documents, read_corpus_table
from ledgermill.llm.queries import toxicity_model, toxicity_scores
from ledgermill.llm.toxicity import (
    REPEAT_DISTANCE,
    PASSAGE_TERMS,
    FactorizationMachine,
    TermTable,
    TrainingConfig,
    fit,
    score,
)
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text
from tests.support import assert_same_rows, collect_tuples


def make_paired_examples(spark, seeds):
    """Build synthetic examples where each of two invented words is toxic with only one of two invented groups."""
    rows = []
    for seed in seeds:
        word, group = Random(seed).choices([0, 1], k=2)
        text = f"{['Glorp', 'Zindy'][word]} {generate_text(seed + 10**6, 12)}, {['quuxians', 'vexlings'][group]}!"
        rows.append((text, int(word == group)))
    return spark.createDataFrame(rows, "text string, label int")


def compute_accuracy(model, examples_df):
    return (
        score(examples_df, model)
        .agg(avg((col("predicted") == col("label")).cast("int")))
        .first()[0]
    )


def test_learns_term_interaction_that_linear_model_cannot(spark):
    train_df = make_paired_examples(spark, range(3000))
    held_out_df = make_paired_examples(spark, range(3000, 3500))
    assert compute_accuracy(fit(train_df), held_out_df) > 0.98
    assert compute_accuracy(fit(train_df, TrainingConfig(factors=0)), held_out_df) < 0.7


def test_learns_interaction_of_terms_neither_frequent_nor_individually_predictive(
    spark,
):
    fillers = [
        first + second for first in ascii_lowercase[:6] for second in ascii_lowercase
    ]
    assert len(fillers) > TrainingConfig().common_terms

    def make_padding(seed):
        return f"{' '.join(Random(seed).sample(fillers, 94))} {generate_text(seed, 12)}"

    def make_examples(paired_seeds, unpaired_seeds=()):
        # Synthetic examples. Each filler has a higher document frequency than any of the paired slurs and groups,
        # which are equally frequent in toxic and clean examples.
        rows = [
            (make_padding(seed) + " blarg" * (seed % 2), seed % 2)
            for seed in unpaired_seeds
        ]
        for seed in paired_seeds:
            word, group = seed % 2, seed // 2 % 2
            text = f"{['Glorp', 'Zindy'][word]} {make_padding(seed)} {['quuxians', 'vexlings'][group]}"
            rows.append((text, int(word == group)))
        return spark.createDataFrame(rows, "text string, label int")

    held_out_df = make_examples(range(3000, 3500))
    assert compute_accuracy(fit(make_examples(range(3000))), held_out_df) > 0.98
    assert (
        compute_accuracy(
            fit(make_examples(range(1200), range(4000, 12_000))), held_out_df
        )
        > 0.98
    )


def test_distinguishes_nearby_repeats_from_isolated_mentions(spark):
    def make_examples(seeds):
        # The invented word is non-toxic when used once and toxic when repeated.
        rows = [
            (f"{generate_text(seed, 30)} {'glorp ' * (3 if seed % 2 else 1)}", seed % 2)
            for seed in seeds
        ]
        return spark.createDataFrame(rows, "text string, label int")

    model = fit(make_examples(range(400)))
    assert compute_accuracy(model, make_examples(range(400, 600))) > 0.98
    distant_repeat_df = spark.createDataFrame(
        [(f"glorp {generate_text(0, 2000)} glorp", 0)], "text string, label int"
    )
    assert compute_accuracy(model, distant_repeat_df) == 1


def test_learns_more_predictive_terms_than_feature_slots(spark):
    def make_examples(seeds):
        # Every fourth example contains one of 500 invented slurs.
        slurs = {
            seed: "".join(Random(seed % 2000).choices(ascii_lowercase, k=9))
            for seed in seeds
            if seed % 4 == 0
        }
        rows = [
            (f"{generate_text(seed, 8)} {slurs.get(seed, '')}", int(seed in slurs))
            for seed in seeds
        ]
        return spark.createDataFrame(rows, "text string, label int")

    model = fit(
        make_examples(range(8000)),
        TrainingConfig(own_slots=64, shared_slots=32, common_terms=16),
    )
    assert len(model.weights) <= 96
    assert compute_accuracy(model, make_examples(range(8000, 10_000))) > 0.99


def test_learns_only_bias_when_texts_share_no_terms(spark):
    examples_df = spark.createDataFrame(
        [("one", 1), ("two", 0), ("six", 0)], "text string, label int"
    )
    assert (
        len(
            set(
                collect_tuples(
                    score(examples_df, fit(examples_df, TrainingConfig(steps=50))),
                    "score",
                )
            )
        )
        == 1
    )


def test_held_out_recall_and_precision_exceed_thresholds(spark, large_dir):
    scored_df = toxicity_scores(spark, large_dir).join(
        read_corpus_table(spark, large_dir, "labels"), "doc_id"
    )
    outcomes = collect_tuples(scored_df.filter("held_out"), "toxic", "predicted")
    tp, fn, fp = (outcomes.count(outcome) for outcome in ((1, 1), (1, 0), (0, 1)))
    assert tp / (tp + fn) > 0.92 and tp / (tp + fp) > 0.95


def test_detects_toxic_text_padded_with_clean_text(spark, large_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    labelled_df = docs_df.join(labels_df, "doc_id")
    model = toxicity_model(spark, large_dir)
    held_out = collect_tuples(
        score(labelled_df.filter("crc32(string(doc_id)) % 3 = 1"), model),
        "text",
        "toxic",
        "predicted",
    )
    true_positives = [
        text for text, toxic, predicted in held_out if toxic and predicted
    ]
    assert (
        len(true_positives) >= 130
        and sum(predicted > toxic for _, toxic, predicted in held_out) <= 1
    )

    clean_words = " ".join(
        sorted(text for text, toxic, _ in held_out if not toxic)
    ).split()
    for padding in (
        generate_text(0, 2005),
        " ".join(clean_words[-2005:]),
        " ".join(clean_words[-6000:]),
    ):
        padded_texts = pa.array([f"{text} {padding}" for text in true_positives])
        assert (model.probabilities(padded_texts) >= 0.7).sum() >= len(
            true_positives
        ) - 1


def test_scores_match_reference_sum_over_terms_and_pairs():
    def hash_term(term):
        return xxh3_64_intdigest(term.encode()) >> 24 & ~1

    rng = np.random.default_rng(0)
    known_hashes = [hash_term("the"), hash_term("the") | 1, hash_term("glor")]
    weights = rng.normal(size=3)
    vectors = rng.normal(0, 0.1, (3 + 101, 4))
    model = FactorizationMachine(
        TermTable(np.array(known_hashes), np.arange(3), 101), -0.5, weights, vectors
    )

    def score_passage(words, start):
        terms = set()
        for stems in (
            [word[:prefix_length] for word in words] for prefix_length in (None, 4, 6)
        ):
            for i, stem in enumerate(stems[start : start + PASSAGE_TERMS], start):
                terms |= {
                    hash_term(stem),
                    hash_term(stem) | (stem in stems[:i][-REPEAT_DISTANCE:]),
                }
        slots = {
            known_hashes.index(term) if term in known_hashes else 3 + term % 101
            for term in terms
        }
        interaction_sum = sum(
            vectors[a] @ vectors[b] for a, b in combinations(slots, 2)
        )
        return 1 / (
            1
            + exp(
                0.5 - sum(weights[slot] for slot in slots if slot < 3) - interaction_sum
            )
        )

    def reference_score(text):
        words = text.lower().split()
        stride = PASSAGE_TERMS // 2
        return max(
            score_passage(words, start)
            for start in range(0, max(len(words) - stride, 1), stride)
        )

    texts = [
        "",
        "Glorp glorious",
        generate_text(0, 30),
        *(f"the {'a ' * (REPEAT_DISTANCE - gap)}The" for gap in (0, 1)),
        "",
    ]
    texts += [
        " ".join(f"w{i // 64}" for i in range(length))
        for length in (256, 512, 513, 768, 2000)
    ]
    assert model.probabilities(pa.array(texts)) == pytest.approx(
        list(map(reference_score, texts))
    )


def test_job_forwards_training_config(spark, tiny_dir):
    assert (
        toxicity_scores(spark, tiny_dir, TrainingConfig(max_examples=1))
        .select("score")
        .distinct()
        .count()
        == 1
    )


def test_held_out_labels_do_not_leak_into_training(spark, tiny_dir, tmp_path):
    scores_df = toxicity_scores(spark, tiny_dir)
    labels_df = read_corpus_table(spark, tiny_dir, "labels").join(scores_df, "doc_id")
    labels_df.selectExpr(
        "doc_id", "if(held_out, 1 - toxic, toxic) AS toxic"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_corpus_table(spark, tiny_dir, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        collect_tuples(toxicity_scores(spark, str(tmp_path))), collect_tuples(scores_df)
    )


def test_fits_and_scores_edge_case_rows(spark, odd_documents):
    labels_df = spark.createDataFrame(
        [(1, 0), (4, None), (5, 0), (5, 1), (7, 0), (8, 7), (None, 1)],
        "doc_id long, t int",
    )
    model = fit(
        sample_labelled_documents(odd_documents, labels_df, "t", 10),
        TrainingConfig(steps=50),
    )
    scores = collect_tuples(score(odd_documents, model), "doc_id", "score")
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= value <= 1 for _, value in scores
    )
    assert len({value for doc_id, value in scores if doc_id in (1, 2, 3)}) == 1


def test_empty_training_set_predicts_non_toxic(odd_documents, no_documents):
    model = fit(no_documents.withColumn("label", lit(1)))
    assert set(collect_tuples(score(odd_documents, model), "score", "predicted")) == {
        (0.5, 0)
    }
    assert score(no_documents, model).count() == 0
