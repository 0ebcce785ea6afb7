"""Revenue jobs that read from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgermill.operators.revenue import daily, recovery, series, sizes
from ledgermill.sources.tables import read_transactions


def daily_chain_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, volume, fees and mean amount of confirmed payments per day and chain."""
    return daily.convert_totals_to_dollars(
        daily.aggregate_daily_totals(read_transactions(spark, data_dir))
    )


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the revenue report: daily volume and fees per chain, rolling totals and the fee rate."""
    return daily.daily_revenue(read_transactions(spark, data_dir))


def daily_volume_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily volume per chain for charting, with trailing seven-day totals."""
    return series.compute_gap_filled_volume(read_transactions(spark, data_dir))


def wow_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week-over-week growth in daily volume per token."""
    return series.compute_week_over_week_growth(read_transactions(spark, data_dir))


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return z-scores of each chain's daily volume against a four-week baseline, to detect spikes and outages."""
    return series.detect_volume_anomalies(read_transactions(spark, data_dir))


def daily_fee_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median, p95 and p99 fee per day and chain."""
    return sizes.compute_daily_fee_percentiles(read_transactions(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payment amount percentiles per chain and month in a single pass."""
    return sizes.estimate_amount_quantiles(read_transactions(spark, data_dir))


def amount_quartile_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chain's volume and fees by payment amount quartile."""
    return sizes.aggregate_by_amount_quartile(read_transactions(spark, data_dir))


def failed_payment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of failures successfully retried within a day, and the lost volume, per chain and week."""
    return recovery.failed_payment_recovery(read_transactions(spark, data_dir))
