"""Data selection by importance resampling against a target corpus (Xie et al., NeurIPS 2023).

The target and raw corpora are each modelled as a bag of hashed unigrams and bigrams. A document's importance weight is
the ratio of its likelihoods under the two models. The Gumbel top-k trick (add Gumbel noise to the log weights and take
the top k) samples k documents without replacement, in proportion to their weights.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, log, shiftrightunsigned, xxhash64

from ledgermill.llm.batches import (
    prepare_workers,
    slices,
    stage_arrow_results,
    with_arrow_columns,
)
from ledgermill.llm.frames import with_row_number_by_key, text_or_empty
from ledgermill.llm.hashing import GOLDEN_GAMMA, Terms, mix64

BUCKETS = 10_000


def compute_log_ratios(
    target_df: DataFrame, raw_df: DataFrame, num_buckets: int = BUCKETS
) -> np.ndarray:
    """Return each bucket's log probability ratio of ``target_df`` to ``raw_df``, fitted on the ``text`` of all rows.

    The target model is smoothed towards the raw model, so an empty target gives uniform weights.
    """
    raw_counts = count_ngrams(raw_df, num_buckets)
    target_counts = count_ngrams(target_df, num_buckets)
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + num_buckets)
    target_probs = (target_counts + num_buckets * raw_probs) / (
        target_counts.sum() + num_buckets
    )
    return np.log(target_probs / raw_probs)


def count_ngrams(documents: DataFrame, num_buckets: int = BUCKETS) -> np.ndarray:
    """Count the unigrams and bigrams in each hash bucket, pre-aggregating per partition before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in slices(batches, "text"):
            counts += np.bincount(
                _hash_ngrams(batch["text"], num_buckets)[1], minlength=num_buckets
            )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "ngrams": counts[counts > 0]}
        )

    prepare_workers(documents.sparkSession)
    counts_df = documents.select(text_or_empty("text").alias("text")).mapInArrow(
        count_partition, "bucket long, ngrams long"
    )
    totals = np.zeros(num_buckets, np.int64)
    for bucket, ngram_count in counts_df.groupBy("bucket").sum("ngrams").collect():
        totals[bucket] = ngram_count
    return totals


def resample(
    documents: DataFrame, log_ratios: np.ndarray, fraction: float, seed: int = 0
) -> DataFrame:
    """Sample ``fraction`` of the documents, weighted by the output of :func:`compute_log_ratios`.

    Returns ``doc_id``, ``n_ngrams``, ``log_weight``, ``gumbel_key``, ``draw`` (the zero-based sampling rank) and
    ``selected`` for every input row. Null or empty text has log weight 0. The noise depends only on the seed, id and
    text, so reruns are deterministic; duplicate rows tie and get consecutive ranks. A null id is treated like any
    other id. Other columns are ignored, and empty input gives an empty result.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"The share must lie between 0 and 1, not {fraction}")

    def compute_log_weights(texts: pa.Array) -> list[pa.Array]:
        row_indices, buckets = _hash_ngrams(texts, len(log_ratios))
        log_weights = np.bincount(
            row_indices, log_ratios[buckets], minlength=len(texts)
        )
        return [
            pa.array(np.bincount(row_indices, minlength=len(texts))),
            pa.array(log_weights, pa.float64()),
        ]

    texts_df = documents.select("doc_id", "text")
    weighted_df = with_arrow_columns(
        texts_df,
        [text_or_empty("text")],
        "n_ngrams long, log_weight double",
        compute_log_weights,
    )
    gumbel_key = col("log_weight") + _gumbel_noise(
        xxhash64(lit(seed), "doc_id", "text")
    )
    staged = stage_arrow_results(
        weighted_df.withColumns({"gumbel_key": gumbel_key, "urn": lit(0)}).drop("text")
    )
    ranked_df = with_row_number_by_key(
        staged.frame, "urn", [desc("gumbel_key"), col("doc_id")], "draw"
    ).drop("urn")
    return ranked_df.withColumn(
        "selected", col("draw") < round(fraction * staged.row_count)
    )


def _hash_ngrams(texts: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every unigram and bigram."""
    terms = Terms.of(texts)
    unigrams = terms.hashes()
    bigram_starts = np.flatnonzero(terms.rows[1:] == terms.rows[:-1])
    hashes = np.concatenate(
        [
            unigrams,
            mix64(unigrams[bigram_starts] * GOLDEN_GAMMA + unigrams[bigram_starts + 1]),
        ]
    )
    return np.concatenate([terms.rows, terms.rows[bigram_starts]]), (
        hashes % num_buckets
    ).astype(np.int64)


def _gumbel_noise(random_bits: Column) -> Column:
    return -log(-log((shiftrightunsigned(random_bits, 12) + 0.5) / 2.0**52))
