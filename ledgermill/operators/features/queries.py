"""Per-payment feature jobs that read from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgermill.operators.features.payment_windows import (
    PaymentWindows,
    get_top_payments_per_sender,
)
from ledgermill.sources.tables import read_transactions


def window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all cumulative, rolling and ranking metrics for each payment."""
    return PaymentWindows(read_transactions(spark, data_dir)).all_metrics()


def running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sender's cumulative volume as of every payment."""
    return PaymentWindows(read_transactions(spark, data_dir)).running_total()


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sender's seven-payment moving average amount as of every payment."""
    return PaymentWindows(read_transactions(spark, data_dir)).moving_average()


def amount_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in amount between each payment and the sender's previous one."""
    return PaymentWindows(read_transactions(spark, data_dir)).amount_delta()


def rank_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each sender's payments by amount."""
    return PaymentWindows(read_transactions(spark, data_dir)).rank_by_amount()


def amount_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each payment with its amount quartile across all payments."""
    return PaymentWindows(read_transactions(spark, data_dir)).amount_quartiles()


def top_transactions_per_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's three largest payments, as a starting point for account investigations."""
    return get_top_payments_per_sender(read_transactions(spark, data_dir))
