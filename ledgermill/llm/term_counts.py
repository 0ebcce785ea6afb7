"""Count vocabulary term frequencies by language and source."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgermill.llm.batches import prepare_workers, slices
from ledgermill.llm.frames import text_or_empty

GROUP_COLUMNS = ["lang", "source"]
# Each task aggregates and flushes its buffered counts once the buffer reaches this many rows.
COUNTS_PER_FLUSH = 1_500_000

# Lowercases A-Z and maps all non-letter ASCII characters to spaces.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else ord(" ") for byte in range(256)
).lower()


def select_group_and_text(documents: DataFrame) -> DataFrame:
    """Select ``lang``, ``source`` and ``text``, replacing nulls with empty strings."""
    return documents.select(
        [text_or_empty(name).alias(name) for name in (*GROUP_COLUMNS, "text")]
    )


def count_vocabulary_terms(documents: DataFrame, min_documents: int) -> DataFrame:
    """Return a positive ``count`` per ``lang``, ``source`` and ``term``.

    Only terms that occur in at least ``min_documents`` documents of the language are included. A term is a run of
    ASCII letters and non-ASCII characters, with A-Z lowercased. ``lang_count`` is the term's count across all sources,
    and ``is_first`` flags one row per language and term. Counts are pre-aggregated map-side before the single shuffle,
    so large sources and frequent terms do not cause reducer skew.
    """
    prepare_workers(documents.sparkSession)
    texts = select_group_and_text(documents).withColumn(
        "text", col("text").cast("binary")
    )
    partial_counts = texts.mapInArrow(
        _tally, "lang string, source string, term string, count long, documents long"
    )
    term_window = Window.partitionBy("lang", "term")
    return (
        partial_counts.repartition("lang", "term")
        .groupBy(*GROUP_COLUMNS, "term")
        .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
        .withColumns(
            {
                "documents": F.sum("documents").over(term_window),
                "lang_count": F.sum("count").over(term_window),
            }
        )
        .filter(col("documents") >= min_documents)
        .withColumn("is_first", col("source") == F.min("source").over(term_window))
        .drop("documents")
    )


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in slices(batches, "text"):
        buffer.append(_count_terms_per_document(batch))
        if sum(map(len, buffer)) >= COUNTS_PER_FLUSH:
            yield from _sum_term_counts(buffer)
            buffer = []
    if buffer:
        yield from _sum_term_counts(buffer)


def _count_terms_per_document(batch: pa.RecordBatch) -> pa.RecordBatch:
    normalized = pa.array(
        [text.translate(_TERM_TRANSLATION_TABLE) for text in batch["text"].to_pylist()],
        pa.binary(),
    )
    term_lists = pc.ascii_split_whitespace(normalized.view(pa.string()))
    terms = term_lists.flatten().dictionary_encode()
    doc_term_keys = (
        pc.list_parent_indices(term_lists).to_numpy() << 32 | terms.indices.to_numpy()
    )
    keys, counts = np.unique(doc_term_keys, return_counts=True)
    doc_terms = (
        batch.select(GROUP_COLUMNS)
        .take(keys >> 32)
        .append_column("term", terms.dictionary.take(keys & 0xFFFFFFFF))
    )
    return doc_terms.append_column("count", pa.array(counts))


def _sum_term_counts(document_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    grouped = pa.Table.from_batches(document_counts).group_by(
        [*GROUP_COLUMNS, "term"], use_threads=False
    )
    totals = grouped.aggregate([("count", "sum"), ([], "count_all")])
    totals = totals.rename_columns({"count_sum": "count", "count_all": "documents"})
    return totals.filter(pc.not_equal(totals["term"], "")).to_batches(
        max_chunksize=2**16
    )
