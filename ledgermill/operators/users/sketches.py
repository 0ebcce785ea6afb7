"""Approximate user counts from fixed-size sketches, avoiding the shuffle of every sender that exact counts need."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    xxhash64,
)

from ledgermill.functions.dates import utc_date
from ledgermill.functions.rules import has_sender, has_timestamp
from ledgermill.plans.staging import get_shuffle_partitions

# A theta sketch of 2^13 hashes is exact up to 8,192 users and has a standard error of 1.1% above that.
# Unlike a HyperLogLog estimate, its result does not depend on row order.
_LOG2_SKETCH_ENTRIES = 13
# The count error of a frequent-items sketch is less than this factor * row count / number of counters.
_SKETCH_ERROR_FACTOR = 3.5


def build_daily_user_sketches(transactions: DataFrame) -> DataFrame:
    """Return the transaction count and a mergeable theta sketch of senders per chain and day."""
    # Hash the address first, because the sketch would otherwise ignore empty strings.
    sender_sketch = theta_sketch_agg(xxhash64("from_address"), _LOG2_SKETCH_ENTRIES)
    return (
        transactions.filter(has_sender() & has_timestamp())
        .groupBy("chain", utc_date("timestamp").alias("activity_date"))
        .agg(count("*").alias("txn_count"), sender_sketch.alias("senders"))
    )


def estimate_active_users_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and monthly active users per chain by merging :func:`build_daily_user_sketches` output."""
    activity_date = col("activity_date")
    period_starts = {
        "day": activity_date,
        "week": trunc(activity_date, "week"),
        "month": trunc(activity_date, "month"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        daily_sketches.select("*", inline(array(*periods)))
        .groupBy("chain", "grain", "period_start")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            theta_sketch_estimate(
                theta_union_agg("senders", _LOG2_SKETCH_ENTRIES)
            ).alias("active_users"),
        )
    )


def find_heavy_hitters(transactions: DataFrame, share: float = 0.01) -> DataFrame:
    """Return every sender with more than ``share`` of a chain's transactions, and none with less than ``share / 2``.

    The sketch is sized for an error below ``share / 4``, and the filter threshold is ``0.75 * share``.
    """
    if not 0 < share < 1:
        raise ValueError(f"share must lie between 0 and 1, not {share}")
    num_candidates = math.ceil(2 / share)
    num_counters = math.ceil(_SKETCH_ERROR_FACTOR / (share / 4))
    partial_sketch = call_function(
        "approx_top_k_accumulate", col("from_address"), lit(num_counters)
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(num_counters)
    )
    top_k = call_function("approx_top_k_estimate", merged_sketch, lit(num_candidates))
    return (
        transactions.filter(has_sender())
        # Merge in two stages so that a single task does not receive one sketch per input split.
        .withColumn(
            "lane",
            spark_partition_id() % get_shuffle_partitions(transactions.sparkSession),
        )
        .groupBy("chain", "lane")
        .agg(partial_sketch.alias("sketch"), count("*").alias("txns"))
        .groupBy("chain")
        .agg(top_k.alias("top"), F.sum("txns").alias("chain_txns"))
        .select(
            "chain", inline("top").alias("from_address", "estimated_txns"), "chain_txns"
        )
        .filter(col("estimated_txns") >= 0.75 * share * col("chain_txns"))
    )
