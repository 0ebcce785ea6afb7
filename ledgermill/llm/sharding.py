"""Assign records to weighted shards using rendezvous hashing (Thaler and Ravishankar, 1998).

Each shard is scored by hashing the record key with the shard ID and scaling by the shard's weight, and the highest score
is selected. Scores are independent, so adding or removing a shard only moves records to or from that shard.
"""

from collections.abc import Mapping, Sequence
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    lit,
    log,
    shiftrightunsigned,
    struct,
    xxhash64,
    zip_with,
)

from ledgermill.llm.frames import let, with_row_number_by_key
from ledgermill.sources.folders import Folder

Weights = Mapping[int, float]
"""Mapping of shard ID to relative capacity."""


def equal_weights(num_shards: int) -> Weights:
    return dict.fromkeys(range(num_shards), 1.0)


def shard_for_key(key: Column, weights: Weights) -> Column:
    """Return the shard ID for ``key``. Keys are hashed as strings, so the result is stable across integer types."""
    if not weights or not all(0 < weight < inf for weight in weights.values()):
        raise ValueError(
            "There must be at least one shard, and every weight must be positive and finite"
        )

    def select_shard(key_hash: Column) -> Column:
        def score_shard(shard: Column, weight: Column) -> Column:
            uniform = (
                shiftrightunsigned(xxhash64(key_hash, shard), 12) + 0.5
            ) / 2.0**52
            return struct((weight / -log(uniform)).alias("bid"), shard.alias("shard"))

        return array_max(
            zip_with(
                lit(list(weights)), lit(list(map(float, weights.values()))), score_shard
            )
        )["shard"]

    return let(_key_hash(key), select_shard)


def assign_shards(
    df: DataFrame, weights: Weights, key: str = "doc_id", ties: Sequence[str] = ()
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based index within the shard in deterministic pseudo-random order.

    Records with the same key (including null) go to the same shard and get consecutive slots, ordered by the ``ties``
    columns. No shard or key has to fit in a single task. Existing ``shard`` and ``slot`` columns are overwritten, and
    empty input returns an empty result.
    """
    sort_cols = [_key_hash(col(key)), col(key), *map(col, ties)]
    return with_row_number_by_key(
        df.withColumn("shard", shard_for_key(col(key), weights)),
        "shard",
        sort_cols,
        "slot",
    )


def find_moved_records(
    df: DataFrame, old_weights: Weights, new_weights: Weights, key: str = "doc_id"
) -> DataFrame:
    """Return the records reassigned by a change of shards or weights, with ``from_shard`` and ``to_shard`` added."""
    shard_cols = {
        "from_shard": shard_for_key(col(key), old_weights),
        "to_shard": shard_for_key(col(key), new_weights),
    }
    return df.withColumns(shard_cols).filter(col("from_shard") != col("to_shard"))


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard (``shard=N``). Each file contains a contiguous range of slots."""
    Folder(sharded_df.sparkSession, path).check_replaceable()
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("shard").parquet(path)


def _key_hash(key: Column) -> Column:
    return xxhash64(key.cast("string"))
