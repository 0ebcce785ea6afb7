"""Stateful streaming aggregations. Spark maintains the state, and each micro-batch upserts the changed rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, trunc, when, window

from ledgermill.functions.columns import is_valid_number
from ledgermill.functions.dates import month_start, utc_date
from ledgermill.functions.money import share_pct, sum_usd_or_zero
from ledgermill.functions.rules import (
    has_timestamp,
    is_confirmed,
    is_failed,
    is_high_value,
    needs_review,
)
from ledgermill.functions.statistics import sample_variance
from ledgermill.operators.experiments.arms import has_valid_arm
from ledgermill.sources.batch_table import TableSpec
from ledgermill.streaming.job import StreamJob


class DailyKpis(StreamJob):
    """Transaction, revenue and compliance metrics per day and chain."""

    inputs = {
        "chain_transactions": (
            "timestamp",
            "chain",
            "status",
            "amount_usd",
            "gas_fee_usd",
        )
    }
    state_partitions = 4

    def layout(self) -> TableSpec:
        schema = """
            trade_date date, chain string, total_transactions long, confirmed_transactions long,
            failed_transaction_count long, confirmed_volume_usd double, fee_revenue_usd double,
            high_value_transaction_count long, flagged_for_review long
        """
        return TableSpec(schema, ["trade_date", "chain"], trunc("trade_date", "month"))

    def transform(self, transactions: DataFrame) -> DataFrame:
        return (
            transactions.filter(has_timestamp())
            .groupBy(utc_date("timestamp").alias("trade_date"), "chain")
            .agg(
                count("*").alias("total_transactions"),
                count_if(is_confirmed()).alias("confirmed_transactions"),
                count_if(is_failed()).alias("failed_transaction_count"),
                sum_usd_or_zero(when(is_confirmed(), col("amount_usd"))).alias(
                    "confirmed_volume_usd"
                ),
                sum_usd_or_zero("gas_fee_usd").alias("fee_revenue_usd"),
                count_if(is_high_value()).alias("high_value_transaction_count"),
                count_if(needs_review()).alias("flagged_for_review"),
            )
        )


class FailureRate(StreamJob):
    """Transaction failure rate per chain over sliding event-time windows."""

    inputs = {"chain_transactions": ("timestamp", "chain", "status")}
    state_partitions = 4
    window_length = "6 hours"
    window_step = "1 hour"

    def layout(self) -> TableSpec:
        schema = """
            chain string, window_start timestamp, window_end timestamp, total_transactions long,
            failed_transaction_count long, failed_transaction_rate_pct double
        """
        return TableSpec(schema, ["chain", "window_start"], month_start("window_start"))

    def transform(self, transactions: DataFrame) -> DataFrame:
        return (
            transactions.filter(has_timestamp())
            .groupBy("chain", window("timestamp", self.window_length, self.window_step))
            .agg(
                count("*").alias("total_transactions"),
                count_if(is_failed()).alias("failed_transaction_count"),
                share_pct(count_if(is_failed()), count("*")).alias(
                    "failed_transaction_rate_pct"
                ),
            )
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
            .drop("window")
        )


class ArmStatistics(StreamJob):
    """Sample size, sum, mean and variance per experiment arm.

    The state holds central moments rather than sums of squares, so the variance stays numerically stable when the
    mean is large relative to the standard deviation.
    """

    inputs = {"ab_observations": ("experiment", "arm", "value")}
    state_partitions = 4

    def layout(self) -> TableSpec:
        schema = "experiment string, arm string, n long, value_sum double, value_mean double, value_variance double"
        return TableSpec(schema, ["experiment", "arm"])

    def transform(self, observations: DataFrame) -> DataFrame:
        return (
            observations.filter(has_valid_arm() & is_valid_number("value"))
            .groupBy("experiment", "arm")
            .agg(
                count("*").alias("n"),
                F.sum("value").alias("value_sum"),
                avg("value").alias("value_mean"),
                sample_variance("value").alias("value_variance"),
            )
        )
