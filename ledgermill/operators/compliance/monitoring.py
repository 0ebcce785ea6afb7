"""Transaction monitoring rules over wallet payment history. All rules split hot wallets across tasks to handle skew."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, least, lit, stack, struct, unix_micros, when

from ledgermill.functions.columns import coalesce_zero
from ledgermill.functions.dates import micros_between, timedelta_to_micros
from ledgermill.functions.money import micros_to_dollars, mean_dollars, micros
from ledgermill.functions.rules import (
    HIGH_VALUE_USD,
    has_positive_amount,
    has_sender,
    has_timestamp,
    is_confirmed,
    is_high_value,
    is_just_below_threshold,
    has_distinct_addresses,
)
from ledgermill.operators.compliance.tiers import filter_high_value_payments
from ledgermill.operators.features.payment_windows import TIME_ORDER
from ledgermill.plans.joins import lookup_join
from ledgermill.plans.sliced_window import (
    RowSample,
    SlicedWindow,
    row_number,
    running_min,
    prepare_for_slicing,
)
from ledgermill.plans.staging import stage
from ledgermill.plans.trailing import compute_trailing_totals

VELOCITY_WINDOWS = {"24h": timedelta(hours=24), "7d": timedelta(days=7)}


def sender_velocity(
    transactions: DataFrame, windows: Mapping[str, timedelta] = VELOCITY_WINDOWS
) -> DataFrame:
    """Compute the payment count and volume over each trailing window, per sender and payment timestamp."""
    payments = transactions.filter(is_confirmed() & has_sender() & has_timestamp())
    metric_columns = []
    for label in windows:
        metric_columns += [
            col(f"count_{label}").alias(f"txn_count_{label}"),
            micros_to_dollars(f"micros_{label}").alias(f"volume_{label}_usd"),
        ]
    totals = compute_trailing_totals(
        payments, "from_address", "timestamp", "amount_usd", windows
    )
    return totals.select("from_address", "timestamp", *metric_columns)


def detect_amount_spikes(
    transactions: DataFrame,
    threshold: float = HIGH_VALUE_USD,
    factor: float = 10,
    baseline_payments: int = 7,
    min_history: int = 3,
) -> DataFrame:
    """Return high-value payments that exceed ``factor`` times the mean of the sender's preceding payments.

    The mean covers up to ``baseline_payments`` payments. A payment is evaluated only if at least ``min_history``
    payments precede it.
    """
    is_eligible = (
        is_confirmed() & has_sender() & has_timestamp() & has_positive_amount()
    )
    payments = transactions.filter(is_eligible).select(
        "from_address", *TIME_ORDER, micros("amount_usd").alias("micros")
    )
    sender_window = SlicedWindow(
        *prepare_for_slicing(payments), "from_address", TIME_ORDER
    )
    numbered = sender_window.running(txn_number=row_number())

    baseline_count = least(col("txn_number") - 1, lit(baseline_payments))
    baseline_micros = sum(
        coalesce_zero(get("earlier", index)) for index in range(baseline_payments)
    )
    # Cross-multiply instead of dividing, so rounding cannot flag a payment of exactly ``factor`` times the baseline.
    is_spike = col("micros") * baseline_count > factor * baseline_micros
    return (
        sender_window.previous(
            numbered, value="micros", depth=baseline_payments, name="earlier"
        )
        .filter(
            is_high_value(threshold)
            & (col("txn_number") > max(min_history, 1))
            & is_spike
        )
        .select(
            "from_address",
            "txn_number",
            "transaction_hash",
            "timestamp",
            "amount_usd",
            mean_dollars(baseline_micros, baseline_count).alias("baseline_usd"),
        )
        .withColumn("spike_ratio", col("amount_usd") / col("baseline_usd"))
    )


def detect_structuring(
    transactions: DataFrame,
    threshold: float = HIGH_VALUE_USD,
    window_duration: timedelta = timedelta(hours=24),
    min_payments: int = 3,
) -> DataFrame:
    """Return senders with at least ``min_payments`` payments just below the threshold in one trailing window.

    Each sender is reported with the window that has the most such payments. Splitting a large sum this way
    (structuring) is a common way to evade high-value monitoring.
    """
    payments = _filter_near_threshold(transactions, threshold)
    peak_sort_key = struct(
        (-col("count_span")).alias("emptiness"), "timestamp", "micros_span"
    )
    return (
        compute_trailing_totals(
            payments,
            "from_address",
            "timestamp",
            "amount_usd",
            {"span": window_duration},
        )
        .groupBy("from_address")
        .agg(
            F.min(peak_sort_key).alias("peak"),
            F.sum("count_now").alias("near_threshold_count"),
        )
        .select(
            "from_address",
            (-col("peak.emptiness")).alias("peak_count"),
            col("peak.timestamp").alias("window_end"),
            micros_to_dollars("peak.micros_span").alias("window_volume_usd"),
            "near_threshold_count",
        )
        .filter(col("peak_count") >= min_payments)
    )


def find_structured_payments(
    transactions: DataFrame,
    threshold: float = HIGH_VALUE_USD,
    window_duration: timedelta = timedelta(hours=24),
    min_payments: int = 3,
) -> DataFrame:
    """Return the payments that trigger :func:`detect_structuring`: those ending a window of ``min_payments`` or more."""
    payments = _filter_near_threshold(transactions, threshold)
    join_keys = ["from_address", "timestamp"]
    totals = compute_trailing_totals(
        payments, *join_keys, "amount_usd", {"span": window_duration}
    )
    return lookup_join(
        payments,
        totals.filter(col("count_span") >= min_payments).select(join_keys),
        join_keys,
        "left_semi",
    )


def pass_through_transfers(
    transactions: DataFrame,
    threshold: float = HIGH_VALUE_USD,
    max_delay: timedelta = timedelta(hours=1),
    min_forwarded_pct: int = 90,
) -> DataFrame:
    """Return high-value transfers that forward most or all of the wallet's latest receipt within ``max_delay``.

    Incoming and outgoing transfers share one timeline per wallet, over which the latest receipt is forward-filled.
    This avoids a self-join, which would explode for high-volume wallets. Ties between simultaneous receipts are broken
    by largest amount, then lowest hash.
    """
    transfers = filter_high_value_payments(transactions, threshold).filter(
        has_timestamp() & has_distinct_addresses()
    )
    transfers = transfers.select("from_address", "to_address", *TIME_ORDER)
    leg_columns = stack(
        lit(2), "from_address", lit(False), "to_address", lit(True)
    ).alias("address", "incoming")
    legs = transfers.distinct().select(leg_columns, *TIME_ORDER)

    # Outgoing legs sort before incoming legs with the same timestamp, so they only match strictly earlier receipts.
    sample = RowSample.of(transfers.select(leg_columns, *TIME_ORDER))
    wallet_window = SlicedWindow(legs, sample, "address", ["timestamp", "incoming"])
    receipt_sort_key = struct(
        (-unix_micros("timestamp")).alias("earliness"),
        (-col("amount_usd")).alias("smallness"),
        *TIME_ORDER,
    )
    received = micros("receipt.amount_usd")
    forwarded = micros("amount_usd")
    return (
        wallet_window.running(
            receipt=running_min(when(col("incoming"), receipt_sort_key))
        )
        .filter(
            ~col("incoming")
            & (
                micros_between("receipt.timestamp", "timestamp")
                <= timedelta_to_micros(max_delay)
            )
        )
        .filter(
            (forwarded <= received) & (100 * forwarded >= min_forwarded_pct * received)
        )
        .select(
            "address",
            col("receipt.transaction_hash").alias("in_hash"),
            col("receipt.timestamp").alias("in_timestamp"),
            col("receipt.amount_usd").alias("in_amount_usd"),
            col("transaction_hash").alias("out_hash"),
            col("timestamp").alias("out_timestamp"),
            col("amount_usd").alias("out_amount_usd"),
        )
    )


def _filter_near_threshold(transactions: DataFrame, threshold: float) -> DataFrame:
    near_threshold = transactions.filter(
        is_confirmed()
        & has_sender()
        & has_timestamp()
        & is_just_below_threshold(threshold)
    )
    return stage(near_threshold.select("from_address", *TIME_ORDER).distinct()).frame
