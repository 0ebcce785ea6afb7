"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    isnotnull,
    lit,
    log2,
    monotonically_increasing_id,
    sequence,
    size,
    spark_partition_id,
    transform,
    xxhash64,
)

from ledgermill.functions.columns import coalesce_zero, quoted
from ledgermill.plans.staging import stage_as_table


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)`` with ``value`` evaluated once, even if ``body`` uses it in a higher-order function."""
    return transform(array(value), lambda x: body(x))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an integer array using ``combine``, with 0 as the initial value.

    Uses recursive doubling (Hillis-Steele), since appending results one by one would copy the array at every step.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        return transform(
            acc,
            lambda x, i: combine(x, coalesce_zero(get(acc, i - (2**step).cast("int")))),
        )

    return let(
        values,
        lambda arr: aggregate(
            sequence(lit(0), floor(log2(size(arr) + 1))), arr, scan_step
        ),
    )


def cumulative_sums(values: Column) -> Column:
    return running(values, lambda x, acc: x + acc)


def with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated once. The optimiser would inline a plain column into later filters."""
    return df.withColumn(name, explode(array(value)))


def with_row_number_by_key(
    df: DataFrame, key: str, order_by: Sequence[Column], name: str
) -> DataFrame:
    """Add a zero-based row number per key, in ``order_by`` order. Requires a bounded number of non-null keys.

    A key may have any number of rows: range partitioning spreads both skewed keys and tied rows across partitions.
    The broadcast offset table has at most one row per key plus one per partition.
    """
    df = df.drop(name)
    partition_col, row_id_col, offset_col = (
        unique_column_name(df, base_name) for base_name in ("_task", "_place", "_shift")
    )
    sorted_df = (
        df.withColumn(row_id_col, monotonically_increasing_id())
        .repartitionByRange(key, *order_by, row_id_col)
        .sortWithinPartitions(key, *order_by)
        .withColumns(
            {
                partition_col: spark_partition_id(),
                row_id_col: monotonically_increasing_id(),
            }
        )
    )
    staged_df = stage_as_table(sorted_df).frame
    preceding_partitions = (
        Window.partitionBy(key)
        .orderBy(partition_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_stats_df = staged_df.groupBy(key, partition_col).agg(
        count("*").alias("_rows"), F.min(row_id_col).alias("_first")
    )
    offsets_df = partition_stats_df.select(
        key,
        partition_col,
        (
            coalesce_zero(F.sum("_rows").over(preceding_partitions)) - col("_first")
        ).alias(offset_col),
    )
    joined_df = staged_df.join(broadcast(offsets_df), [key, partition_col])
    return joined_df.select(
        *map(quoted, df.columns), (col(row_id_col) + col(offset_col)).alias(name)
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``text`` and ``label`` (0 or 1) for at most ``max_examples`` labelled ids, sampled by hash.

    The limit allows the ids to be broadcast, which avoids shuffling the corpus. Null ids and labels other than 0 and 1
    are ignored, and an id with both labels counts as 1.
    """
    valid_labels_df = labels.filter(isnotnull("doc_id") & col(label_col).isin(0, 1))
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max(label_col).cast("int").alias("label")
    )
    sampled_df = doc_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    return (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_df), "doc_id")
        .select("text", "label")
    )


def text_or_empty(col_name: str) -> Column:
    return coalesce(col(col_name).cast("string"), lit(""))
