"""Confirmed volume and fees per day and chain."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, try_divide

from ledgermill.functions.columns import nan_as_null
from ledgermill.functions.dates import utc_date
from ledgermill.functions.money import (
    micros_to_dollars,
    mean_dollars,
    sum_micros_or_null,
)
from ledgermill.functions.rules import is_confirmed

DAILY_CHAIN_KEYS = ("trade_date", "chain")
ROLLING_DAYS = 7


def aggregate_daily_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate confirmed payments into counts and micro-dollar sums, which are additive across batches."""
    return (
        transactions.filter(is_confirmed())
        .groupBy(utc_date("timestamp").alias("trade_date"), "chain")
        .agg(
            count("*").alias("txn_count"),
            count(nan_as_null("amount_usd")).alias("priced_count"),
            sum_micros_or_null("amount_usd").alias("volume_micros"),
            sum_micros_or_null("gas_fee_usd").alias("fee_micros"),
        )
    )


def convert_totals_to_dollars(totals: DataFrame) -> DataFrame:
    """Convert :func:`aggregate_daily_totals` output to a count plus volume, fees and mean payment in USD.

    A sum is null if its group has no values.
    """
    return totals.select(
        *DAILY_CHAIN_KEYS,
        "txn_count",
        micros_to_dollars("volume_micros").alias("total_volume_usd"),
        micros_to_dollars("fee_micros").alias("total_fees_usd"),
        mean_dollars("volume_micros", "priced_count").alias("avg_txn_usd"),
    )


def daily_revenue(transactions: DataFrame) -> DataFrame:
    """Return daily volume, fees, rolling totals and fee rate per chain, sorted by date and volume descending.

    The rolling window covers the chain's last seven *active* days; see ``series.compute_gap_filled_volume`` for
    calendar days. Payments with a null timestamp are grouped under a null date, which sorts first in the window.
    """
    rolling_window = (
        Window.partitionBy("chain")
        .orderBy("trade_date")
        .rowsBetween(1 - ROLLING_DAYS, 0)
    )
    fee_rate = try_divide(100 * col("fee_micros"), "volume_micros")
    return (
        aggregate_daily_totals(transactions)
        .select(
            *DAILY_CHAIN_KEYS,
            "txn_count",
            micros_to_dollars("volume_micros").alias("total_volume_usd"),
            micros_to_dollars("fee_micros").alias("total_fees_usd"),
            micros_to_dollars(F.sum("volume_micros").over(rolling_window)).alias(
                "rolling_7d_volume_usd"
            ),
            micros_to_dollars(avg("volume_micros").over(rolling_window)).alias(
                "rolling_7d_avg_daily_usd"
            ),
            F.round(fee_rate, 4).alias("fee_rate_pct"),
        )
        .orderBy(desc("trade_date"), desc("total_volume_usd"), "chain")
    )
