"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. All stages except the last preserve
the input columns. Null or empty text fails the quality rules; later stages pass it through. Duplicate rows are treated
identically, and the third stage deduplicates them. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from ledgermill.llm import quality_rules, secret_scan, toxicity
from ledgermill.llm.frames import read_corpus_table
from ledgermill.llm.jaccard_join import JaccardJoin
from ledgermill.llm.queries import packing_manifest, store_sequences, toxicity_model
from ledgermill.llm.starter_findings import generate_starter_findings
from ledgermill.plans.staging import new_staging_path
from ledgermill.sources.tables import overwrite_table

_TEXT_COLUMN = "document.text"


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass every quality rule."""
    return (
        quality_rules.apply_rules(_wrap_in_struct(docs), text=_TEXT_COLUMN)
        .filter("kept")
        .select("document.*")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents classified as non-toxic by a model trained on the labelled documents in ``sf_dir``."""
    scored_df = toxicity.score(
        _wrap_in_struct(docs), toxicity_model(spark, sf_dir), text=_TEXT_COLUMN
    )
    return scored_df.filter(col("predicted") == 0).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return JaccardJoin(docs).deduplicated()


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials from each text and update ``n_chars`` for the redacted documents."""
    forest = secret_scan.fit_forest(generate_starter_findings(spark))
    scanned_df = secret_scan.scan_for_secrets(
        _wrap_in_struct(docs),
        forest,
        _TEXT_COLUMN,
        "document.source" if "source" in docs.columns else None,
    )
    document = col("document").withField("text", col("redacted"))
    if "n_chars" in docs.columns:
        n_chars = when(size("secrets") > 0, length("redacted")).otherwise(
            col("document.n_chars")
        )
        document = document.withField("n_chars", n_chars)
    return scanned_df.select(document.alias("document")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk a position in a training sequence."""
    return packing_manifest(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packing manifest.

    Each stage's output is materialised as Parquet. If given, ``output_dir`` becomes a data directory containing the
    cleaned ``documents``, the training ``sequences`` with their token ids, and the returned ``manifest``.
    Each table is written to ``<table>.parquet``, overwriting the output of any previous run.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    stage_paths = [new_staging_path(spark, name) for name, _ in STAGES]
    if output_dir:
        # Skip the last stage: store_sequences does the same packing and also keeps the token ids.
        stage_paths[-2:] = [f"{output_dir}/documents.parquet"]
    for (_, apply_stage), path in zip(STAGES, stage_paths):
        docs = overwrite_table(apply_stage(spark, docs, sf_dir), path)
    return store_sequences(docs, output_dir) if output_dir else docs


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Nest all columns in one struct to avoid name collisions with columns added by an operator."""
    return docs.select(struct("*").alias("document"))
