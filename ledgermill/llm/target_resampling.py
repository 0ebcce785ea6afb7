"""Resample documents towards a target word distribution, using integer scores that other engines can reproduce.

Implements importance resampling on hashed n-grams (Xie et al., NeurIPS 2023). An untrained ``tokenizers`` pre-tokenizer
provides word offsets, and the resulting n-grams are hashed into buckets with CRC-32. Each text is tokenized only once,
into a staged bucket histogram that is used for both the corpus distribution and the text's importance weight.
"""

import math
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    conv,
    count_if,
    desc,
    floor,
    lit,
    log,
    make_valid_utf8,
    posexplode,
    sha2,
    when,
)
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from ledgermill.llm.batches import (
    build_list_array,
    sizes_to_offsets,
    stage_arrow_results,
    with_arrow_columns,
)
from ledgermill.llm.frames import with_row_number_by_key, text_or_empty

# Fixed-point scale: log ratios and noise are stored in thousandths of a natural log unit.
SCALE = 1000
# The pre-tokenizer needs about 100 bytes per character, so long texts are processed in chunks of about this length.
RUN_CHARS = 2**16

# All non-alphanumeric ASCII characters, assuming A-Z have already been lowercased.
_SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
_NEXT_SEPARATOR = re.compile(rf"[{_SEPARATORS}]|\Z")


@dataclass(frozen=True)
class NgramFeatureConfig:
    """Feature hashing config: space-joined n-grams of ``fewest_words`` to ``most_words`` words are hashed into ``buckets``."""

    fewest_words: int = 1
    most_words: int = 1
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if not (
            1 <= self.fewest_words <= self.most_words and 1 <= self.buckets <= 2**24
        ):
            raise ValueError(
                "A feature needs at least one word, and there must be from 1 to 2**24 buckets"
            )

    def histograms(self, documents: DataFrame, *keep_cols: str) -> DataFrame:
        """Return ``keep_cols``, ``n_words`` and a sparse histogram (``buckets``, ``counts``) of each row's ``text``."""
        text = make_valid_utf8(text_or_empty("text"))
        output_schema = "n_words long, buckets array<int>, counts array<int>"
        return with_arrow_columns(
            documents.select(*keep_cols, "text"),
            [text],
            output_schema,
            self._tally,
            drop=["text"],
        )

    def _tally(self, texts: pa.Array) -> list[pa.Array]:
        pre_tokenizer = Split(Regex(f"[^{_SEPARATORS}]+"), "removed", invert=True)
        word_counts, checksums = zip(
            *(
                self._checksums(text, pre_tokenizer)
                for text in pc.ascii_lower(texts).to_pylist()
            )
        )
        row_ids = np.repeat(np.arange(len(texts)), list(map(len, checksums)))
        buckets = np.frombuffer(b"".join(checksums), np.uint32) % self.buckets
        row_bucket_keys, counts = np.unique(
            row_ids * self.buckets + buckets, return_counts=True
        )
        sizes = np.bincount(row_bucket_keys // self.buckets, minlength=len(texts))
        list_arrays = (
            build_list_array(values.astype(np.int32), sizes)
            for values in (row_bucket_keys % self.buckets, counts)
        )
        return [pa.array(word_counts, pa.int64()), *list_arrays]

    def _checksums(self, text: str, pre_tokenizer: Split) -> tuple[int, array]:
        """Return the word count and the CRC-32 of every n-gram, including n-grams that span chunk boundaries."""
        n_words, checksums, words = 0, array("I"), []
        for chunk in _split_into_chunks(text):
            overlap = min(len(words), self.most_words - 1)
            words = words[len(words) - overlap :]
            words += [
                chunk[start:end].encode()
                for _, (start, end) in pre_tokenizer.pre_tokenize_str(chunk)
            ]
            n_words += len(words) - overlap
            for ngram_size in range(self.fewest_words, self.most_words + 1):
                first_idx = max(overlap - ngram_size + 1, 0)
                ngrams = zip(
                    *(words[first_idx + offset :] for offset in range(ngram_size))
                )
                checksums.extend(map(crc32, map(b" ".join, ngrams)))
        return n_words, checksums


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 0,
    features: NgramFeatureConfig = NgramFeatureConfig(),
) -> DataFrame:
    """Sample ``percent`` (rounded down) of the ``documents`` with at least ``min_words``, favouring those similar to ``target``.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score``, ``rank`` and ``n_words`` for every row. The weight is the
    sum of the features' log ratios (see :func:`compute_log_ratios`), and the score adds Gumbel noise that depends only
    on ``seed`` and the ID. Sampled rows are ranked from 1 by descending score, then by ID; other rows have a null rank.

    The full ``text`` of both inputs is counted, including duplicate rows. Text that is null or has no words has no
    features and weight 0. A null ID gets the same noise as an empty string and sorts last in ties, and duplicate rows
    get consecutive ranks. An empty target is treated as a uniform distribution over buckets, empty ``documents``
    returns an empty result, and other columns are ignored.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"The percentage must be from 0 to 100, not {percent}")
    is_eligible = col("n_words") >= min_words
    staged_corpus = stage_arrow_results(features.histograms(documents, "doc_id"))
    target_counts, corpus_counts = (
        sum_histograms(df, features.buckets)
        for df in (features.histograms(target), staged_corpus.frame)
    )
    scored_df = _with_importance_weights(
        staged_corpus.frame, compute_log_ratios(target_counts, corpus_counts)
    ).withColumn("score", col("weight") + _gumbel_noise(seed))

    staged_scores = stage_arrow_results(
        scored_df.withColumn("eligible", is_eligible), eligible=count_if(is_eligible)
    )
    ranked_df = with_row_number_by_key(
        staged_scores.frame,
        "eligible",
        [desc("score"), asc_nulls_last("doc_id")],
        "place",
    )
    rank = when(
        is_eligible
        & (col("place") < percent * staged_scores.metrics["eligible"] // 100),
        col("place") + 1,
    )
    return ranked_df.select(
        "doc_id", "n_features", "weight", "score", rank.alias("rank"), "n_words"
    )


def sum_histograms(histograms_df: DataFrame, num_buckets: int) -> list[int]:
    """Return the total count per bucket. Tasks pre-aggregate locally, and at most one row per bucket is collected."""
    exploded_df = histograms_df.select(
        posexplode("buckets").alias("at", "bucket"), "counts"
    )
    totals = dict(
        exploded_df.groupBy("bucket").agg(F.sum(col("counts")[col("at")])).collect()
    )
    return [totals.get(bucket, 0) for bucket in range(num_buckets)]


def compute_log_ratios(
    target_counts: list[int], corpus_counts: list[int]
) -> np.ndarray:
    """Return the log ratio of target probability to corpus probability for each bucket, scaled and rounded down.

    Add-one smoothing keeps every probability positive.
    """
    target_total, corpus_total = (
        float(sum(counts) + len(counts)) for counts in (target_counts, corpus_counts)
    )
    ratios = (
        (target + 1) * corpus_total / ((corpus + 1) * target_total)
        for target, corpus in zip(target_counts, corpus_counts)
    )
    return np.array([math.floor(SCALE * math.log(ratio)) for ratio in ratios], np.int64)


def _with_importance_weights(
    histograms_df: DataFrame, log_ratios: np.ndarray
) -> DataFrame:
    def compute_row_totals(buckets: pa.Array, counts: pa.Array) -> list[pa.Array]:
        offsets = sizes_to_offsets(pc.list_value_length(buckets).to_numpy())
        flat_counts = counts.flatten().to_numpy()
        weighted_log_ratios = flat_counts * log_ratios[buckets.flatten().to_numpy()]
        return [
            pa.array(np.diff(sizes_to_offsets(values)[offsets]))
            for values in (flat_counts, weighted_log_ratios)
        ]

    histogram_cols = ["buckets", "counts"]
    return with_arrow_columns(
        histograms_df,
        list(map(col, histogram_cols)),
        "n_features long, weight long",
        compute_row_totals,
        drop=histogram_cols,
    )


def _gumbel_noise(seed: int) -> Column:
    digest = sha2(concat(lit(f"{seed}:"), text_or_empty("doc_id")), 256)
    uniform = (conv(digest.substr(1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return floor(-SCALE * log(-log(uniform)))


def _split_into_chunks(text: str) -> Iterator[str]:
    """Yield consecutive chunks of the text, split at word boundaries."""
    start = 0
    while start < len(text):
        end = _NEXT_SEPARATOR.search(text, start + RUN_CHARS).start()
        yield text[start:end]
        start = end
