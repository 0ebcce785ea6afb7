"""Jobs that run the corpus operators on a data directory.

They read its ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` tables.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_overlap,
    avg,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    size,
)

from ledgermill.functions.columns import alias_columns
from ledgermill.llm import (
    importance,
    merge_dropout,
    neighbours,
    quality_rules,
    secret_scan,
    sharding,
    toxicity,
)
from ledgermill.llm.frames import (
    sample_labelled_documents,
    read_corpus_table,
    text_or_empty,
)
from ledgermill.llm.jaccard_join import JaccardJoin
from ledgermill.llm.link_propagation import ALLOW, BLOCK
from ledgermill.llm.packing import assemble_sequences, pack_pieces
from ledgermill.llm.simhash import SimHashJoin, as_hex
from ledgermill.llm.source_divergence import SourceAudit
from ledgermill.llm.starter_findings import generate_starter_findings
from ledgermill.llm.target_resampling import NgramFeatureConfig, resample
from ledgermill.llm.token_pieces import tokenize_into_pieces
from ledgermill.llm.url_filter import SUSPICIOUS_HOST_KEYWORDS, UrlRule, classify_pages
from ledgermill.sources.tables import overwrite_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def importance_sample(
    spark: SparkSession,
    data_dir: str,
    fraction: float | None = None,
    max_examples: int = 100_000,
    seed: int = 0,
) -> DataFrame:
    """Weight every document by its similarity to those labelled high quality, and draw a weighted sample.

    The target model is fitted on at most ``max_examples`` labelled documents, and the raw model on all documents.
    The sampling ``fraction`` defaults to the proportion of labelled documents that are high quality.
    """
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    if fraction is None:
        fraction = labels.agg(
            coalesce(avg((col("quality") == 1).cast("int")), lit(1.0))
        ).first()[0]
    target = sample_labelled_documents(
        documents, labels.filter(col("quality") == 1), "quality", max_examples
    )
    return importance.resample(
        documents, importance.compute_log_ratios(target, documents), fraction, seed
    )


def quality_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[quality_rules.Rule] = quality_rules.DEFAULT_RULES,
    stop_words: Sequence[str] = quality_rules.STOP_WORDS,
) -> DataFrame:
    """Return each document's text metrics, whether it passes the quality rules, and which rules it fails."""
    evaluated_df = quality_rules.apply_rules(
        read_corpus_table(spark, data_dir, "documents"), rules, stop_words
    )
    base_failed = arrays_overlap(
        "failed_rules", lit([rule.name for rule in quality_rules.BASE_RULES])
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated_df.select(
        "doc_id", *metric_cols, base_failed.alias("base_failed"), "kept", "failed_rules"
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[UrlRule] = URL_RULES,
    suspicious_keywords: Sequence[str] = SUSPICIOUS_HOST_KEYWORDS,
    seeds_path: str | None = None,
) -> DataFrame:
    """Allow or block every page by the URL rules, falling back to the trust and distrust propagated to its host.

    ``seeds_path`` points to a Parquet table of reviewed hosts whose ``seed`` column is ``allow`` or ``block``.
    """
    seeds = spark.read.parquet(seeds_path) if seeds_path else None
    return classify_pages(
        read_corpus_table(spark, data_dir, "pages"),
        rules,
        suspicious_keywords,
        seeds=seeds,
    )


def shard_manifest(
    spark: SparkSession, data_dir: str, num_shards: int = 16
) -> DataFrame:
    """Assign each document a shard and slot by id, and report the shard it would get if one more were added.

    ``size`` is the text's length in UTF-8 bytes plus one for a separator. Null text is treated as empty.
    """
    utf8 = text_or_empty("text").cast("binary")
    metadata_columns = {
        "size": octet_length(utf8).cast("long") + 1,
        "text_crc32": crc32(utf8),
        "law": lit("key"),
    }
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", *alias_columns(metadata_columns)
    )
    assigned = sharding.assign_shards(
        records, sharding.equal_weights(num_shards), ties=["text_crc32", "size"]
    )
    return assigned.withColumn(
        "grown_shard",
        sharding.shard_for_key(col("doc_id"), sharding.equal_weights(num_shards + 1)),
    )


def dropout_encoding(
    spark: SparkSession,
    data_dir: str,
    dropout: float = 0.1,
    seed: int = 0,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Encode every document into SentencePiece ids with BPE dropout, and check that they decode back to its text."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = merge_dropout.encode(
        documents,
        _resolve_tokenizer_path(tokenizer_dir, "piece_bpe_32k.model"),
        dropout,
        seed,
    )
    return encoded.select("doc_id", size("ids").alias("n_tokens"), "ids", "round_trips")


def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    config: toxicity.TrainingConfig = toxicity.TrainingConfig(),
) -> DataFrame:
    """Score every document for toxicity. Labels of the ``held_out`` third are excluded from training."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score(documents, toxicity_model(spark, data_dir, config))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def secret_findings(
    spark: SparkSession, data_dir: str, findings_path: str | None = None
) -> DataFrame:
    """Detect and redact the credentials in every document.

    The forest is trained on the labelled findings in the Parquet table at ``findings_path``, or on the starter set.
    """
    findings = (
        spark.read.parquet(findings_path)
        if findings_path
        else generate_starter_findings(spark)
    )
    documents = read_corpus_table(spark, data_dir, "documents")
    scanned = secret_scan.scan_for_secrets(
        documents, secret_scan.fit_forest(findings), path="source"
    )
    return scanned.select(
        "doc_id",
        "n_candidates",
        size("secrets").alias("n_secrets"),
        "secrets",
        "redacted",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenise all documents and assign each piece a training sequence and offset."""
    return packing_manifest(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that are linked by a Jaccard similarity of 0.8 or more on five-word shingles."""
    return JaccardJoin(read_corpus_table(spark, data_dir, "documents")).components()


def nearest_neighbours(
    spark: SparkSession, data_dir: str, query_stride: int = 20, k: int = 20
) -> DataFrame:
    """Return the top ``k`` neighbours by inner product for each vector whose id is divisible by ``query_stride``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors),
        vectors.filter(col("vec_id") % query_stride == 0),
        k,
    )


def simhash_duplicates(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Group the documents whose SimHash fingerprints of three-word shingles are at most ``max_distance`` bits apart."""
    join = SimHashJoin(
        read_corpus_table(spark, data_dir, "documents"), max_distance=max_distance
    )
    return join.components().withColumn("fingerprint", as_hex(col("fingerprint")))


def target_sample(
    spark: SparkSession,
    data_dir: str,
    percent: int = 10,
    seed: int = 2024,
    features: NgramFeatureConfig = NgramFeatureConfig(),
) -> DataFrame:
    """Weight every document by its n-gram similarity to the ``benchmark`` texts, and sample ``percent`` of them."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return resample(documents, benchmark, percent, seed=seed, features=features)


def source_divergence(
    spark: SparkSession, data_dir: str, min_documents: int = 30, top_terms: int = 50
) -> DataFrame:
    """For each language and source, rank the other sources by distance and its own terms by over-representation.

    ``part`` is ``pair`` for the former and ``term`` for the latter, and ``item`` is the other source or the term.
    """
    audit = SourceAudit(read_corpus_table(spark, data_dir, "documents"), min_documents)
    pairs, terms = (
        ranking.toDF("lang", "source", "item", "value", "rank").withColumn(
            "part", lit(part)
        )
        for part, ranking in (
            ("pair", audit.distances()),
            ("term", audit.telling_terms(top_terms)),
        )
    )
    return pairs.union(terms).select("lang", "source", "part", "item", "value", "rank")


def toxicity_model(
    spark: SparkSession,
    data_dir: str,
    config: toxicity.TrainingConfig = toxicity.TrainingConfig(),
) -> toxicity.FactorizationMachine:
    """Fit the toxicity model on the labelled documents in ``data_dir``, excluding the held-out set."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    examples = sample_labelled_documents(
        documents, labels.filter(~_is_held_out()), "toxic", config.max_examples
    )
    return toxicity.fit(examples, config)


def packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's sequence and offset, with a checksum instead of its token ids."""
    return pack_pieces(_pieces(documents, tokenizer_dir).drop("ids"), SEQUENCE_TOKENS)


def store_sequences(
    documents: DataFrame, output_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Overwrite the ``sequences`` and ``manifest`` tables in ``output_dir``, and return the manifest.

    A sequence's ``ids`` are little-endian unsigned 32-bit integers. The manifest matches :func:`packing_manifest`.
    """
    packed = pack_pieces(_pieces(documents, tokenizer_dir), SEQUENCE_TOKENS)
    overwrite_table(assemble_sequences(packed), f"{output_dir}/sequences.parquet")
    return overwrite_table(packed.drop("ids"), f"{output_dir}/manifest.parquet")


def _pieces(documents: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_path = _resolve_tokenizer_path(tokenizer_dir, "word_bpe_49k.json")
    pieces = tokenize_into_pieces(
        documents, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
