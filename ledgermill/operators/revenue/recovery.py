"""Recovery metrics for failed payments that succeed on retry."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    isnotnull,
    struct,
    to_json,
    try_divide,
    unix_micros,
    when,
)

from ledgermill.functions.columns import is_valid_number, coalesce_zero
from ledgermill.functions.dates import micros_between, timedelta_to_micros, week_start
from ledgermill.functions.money import micros_to_dollars, micros
from ledgermill.functions.rules import (
    has_sender,
    has_timestamp,
    is_confirmed,
    is_failed,
)
from ledgermill.plans.joins import FINGERPRINT_COLUMN, fingerprint, lookup_join
from ledgermill.plans.sliced_window import RowSample, SlicedWindow, running_min
from ledgermill.plans.staging import stage

_ROUTE_KEYS = ("from_address", "to_address", "amount_usd")


def failed_payment_recovery(
    transactions: DataFrame, max_retry_delay: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Return failed and recovered counts, lost volume and mean recovery time per chain and week.

    A failure is recovered if a confirmed payment with the same sender, receiver and amount but a different
    transaction hash follows it within ``max_retry_delay``, on any chain.
    """
    is_recovered = col("wait_micros") <= timedelta_to_micros(max_retry_delay)
    recovered_count = coalesce_zero(F.sum(when(is_recovered, col("copies"))))
    lost_micros = when(is_recovered, 0.0).otherwise(
        micros("amount_usd") * col("copies")
    )
    total_recovery_seconds = F.sum(
        when(is_recovered, col("wait_micros") / 1e6 * col("copies"))
    )
    return (
        _compute_retry_delays(transactions)
        .groupBy("chain", week_start("timestamp").alias("week_start"))
        .agg(
            F.sum("copies").alias("failed_count"),
            recovered_count.alias("recovered_count"),
            micros_to_dollars(F.sum(lost_micros)).alias("lost_volume_usd"),
            try_divide(total_recovery_seconds, recovered_count).alias(
                "avg_recovery_seconds"
            ),
        )
    )


def _compute_retry_delays(transactions: DataFrame) -> DataFrame:
    """Return each distinct failure with its row count (``copies``) and the delay to its next successful retry, if any.

    Joining failures to successes would be quadratic on a busy route. Instead, each route is scanned in descending
    time order with a running minimum that tracks the next success. Failures sort first on equal timestamps, so they
    only match strictly later successes.
    """
    attempts = stage(_filter_attempts_on_failed_routes(transactions))
    order_cols = ["earliness", "succeeded", "transaction_hash", "chain"]
    sample = RowSample.of(
        attempts.frame.select("route", *order_cols), attempts.row_count
    )

    # If the next success has the same hash as the failure, the retry is the first later success with a different hash.
    next_ts_if_hash_differs = when(
        col("next.transaction_hash") != col("transaction_hash"), col("next.timestamp")
    )
    successes = attempts.frame.filter("succeeded").withColumn(
        "success", struct("timestamp", "transaction_hash")
    )
    timeline = (
        SlicedWindow(successes, sample, "route", order_cols)
        .previous(value="success", depth=1, name="next")
        .withColumn("next", get("next", 0))
        .select(*successes.columns, next_ts_if_hash_differs.alias("change"))
        .unionByName(attempts.frame.filter(~col("succeeded")), allowMissingColumns=True)
    )
    return (
        SlicedWindow(timeline, sample, "route", order_cols)
        .running(next=running_min("success"), next_change=running_min("change"))
        .filter(~col("succeeded"))
        .withColumn(
            "wait_micros",
            micros_between(
                "timestamp", coalesce(next_ts_if_hash_differs, "next_change")
            ),
        )
    )


def _filter_attempts_on_failed_routes(transactions: DataFrame) -> DataFrame:
    """Return deduplicated attempts on routes with a failure, where a route is a (sender, receiver, amount) key.

    Most routes have no failures, so they are filtered out early.
    """
    is_valid = (
        has_sender()
        & isnotnull("to_address")
        & has_timestamp()
        & is_valid_number("amount_usd")
    )
    attempt_cols = [*_ROUTE_KEYS, "timestamp", "transaction_hash", "chain"]
    settled = transactions.filter(is_valid & (is_confirmed() | is_failed())).select(
        *attempt_cols, is_confirmed().alias("succeeded"), fingerprint(*_ROUTE_KEYS)
    )
    failed_routes = (
        settled.filter(~col("succeeded")).select(FINGERPRINT_COLUMN).distinct()
    )
    return (
        lookup_join(settled, failed_routes, [FINGERPRINT_COLUMN], "left_semi")
        .groupBy(*attempt_cols, "succeeded")
        .agg(count("*").alias("copies"))
        .withColumns(
            {
                "route": to_json(struct(*_ROUTE_KEYS)),
                "earliness": -unix_micros("timestamp"),
            }
        )
        .drop("from_address", "to_address")
    )
