"""Top-N rows per key.

A plain window is safe here even with heavily skewed keys. Spark applies a small limit on ``row_number``
within every task before the shuffle, so a key contributes only that many rows per task. For a larger limit, the key
is salted and the limit is first applied within each salt bucket.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number, spark_partition_id

from ledgermill.functions.columns import ColumnOrName
from ledgermill.plans.staging import get_shuffle_partitions


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, ordered by ``order_by``, with a 1-based row number in ``rank_col``."""

    def take_top_n(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        row_num = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_num).filter(col(rank_col) <= n)

    spark = df.sparkSession
    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salted_df = df.withColumn(
            "_lane", spark_partition_id() % get_shuffle_partitions(spark)
        )
        df = take_top_n(salted_df, *keys, "_lane").drop("_lane")
    return take_top_n(df, *keys)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")
