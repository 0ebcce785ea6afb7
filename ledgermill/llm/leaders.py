"""Deduplicate a table of documents, given the representative row that an operator chose for each group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, broadcast, col, isnull, struct, xxhash64

from ledgermill.llm.frames import text_or_empty, unique_column_name
from ledgermill.plans.staging import stage_as_table
from ledgermill.plans.top_rows import first_per_key

# Broadcast narrow tables of up to this many rows to avoid shuffling texts and shingle sets.
MAX_BROADCAST_ROWS = 500_000


def row_key() -> Column:
    """Return a key that is unique per combination of id and text, and sorts by id with nulls last."""
    return struct(
        isnull("doc_id").alias("lacks_id"),
        "doc_id",
        xxhash64(text_or_empty("text")).alias("text"),
    )


def keep_representatives(
    documents: DataFrame,
    assignments: DataFrame,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return each group's representative document exactly once.

    ``assignments`` maps every document's ``row`` key to the key of its representative, ``leader``.
    """
    key_counts = assignments.groupBy(
        "row", (col("row") == col("leader")).alias("leads")
    ).count()
    duplicates = stage_as_table(
        key_counts.filter(~col("leads") | (col("count") > 1)), repeated=bool_or("leads")
    )
    key_col = unique_column_name(documents, "_row")
    keyed_df = documents.withColumn(key_col, row_key())
    duplicate_keys = duplicates.frame.withColumnRenamed("row", key_col)
    if duplicates.row_count <= max_broadcast_rows:
        duplicate_keys = broadcast(duplicate_keys)
    deduplicated_df = keyed_df.join(duplicate_keys, key_col, "left_anti")
    if duplicates.metrics["repeated"]:
        repeated_df = keyed_df.join(
            duplicate_keys.filter("leads"), key_col, "left_semi"
        ).select(key_col, struct("*").alias("whole"))
        deduplicated_df = deduplicated_df.unionByName(
            first_per_key(repeated_df, [key_col], [key_col]).select("whole.*")
        )
    return deduplicated_df.drop(key_col)
