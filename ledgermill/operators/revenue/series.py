"""Gap-filled daily time series across all statuses, and metrics derived from them.

Windows in this module run on one row per key and day, so partition size is bounded by the date range.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    lag,
    lead,
    sequence,
    stddev_samp,
    try_divide,
    when,
)

from ledgermill.functions.columns import coalesce_false
from ledgermill.functions.dates import utc_date
from ledgermill.functions.money import micros_to_dollars, growth_pct, sum_micros_or_zero
from ledgermill.functions.rules import has_timestamp

DAYS_PER_WEEK = 7


def compute_gap_filled_volume(transactions: DataFrame, key: str = "chain") -> DataFrame:
    """Return each key's volume for every date from its first to its last, with a trailing seven-day total."""
    trailing_window = _date_window(key).rowsBetween(1 - DAYS_PER_WEEK, 0)
    return _build_gap_filled_series(transactions, key).select(
        key,
        "trade_date",
        "txn_count",
        micros_to_dollars("volume_micros").alias("volume_usd"),
        micros_to_dollars(F.sum("volume_micros").over(trailing_window)).alias(
            "trailing_7d_volume_usd"
        ),
    )


def compute_week_over_week_growth(
    transactions: DataFrame, key: str = "token_symbol"
) -> DataFrame:
    """Compare each day's volume with the same weekday a week earlier. Growth is null if the prior volume is zero."""
    prior_week_micros = lag("volume_micros", DAYS_PER_WEEK).over(_date_window(key))
    return (
        _build_gap_filled_series(transactions, key)
        .withColumn("prior_micros", prior_week_micros)
        .select(
            key,
            "trade_date",
            micros_to_dollars("volume_micros").alias("volume_usd"),
            micros_to_dollars("prior_micros").alias("prior_volume_usd"),
            bround(growth_pct("volume_micros", "prior_micros"), 2).alias(
                "wow_volume_growth_pct"
            ),
        )
    )


def detect_volume_anomalies(
    transactions: DataFrame,
    key: str = "chain",
    baseline_days: int = 28,
    max_z_score: float = 3.0,
) -> DataFrame:
    """Flag anomalous days by z-score against the preceding ``baseline_days``. Days without a full baseline are dropped."""
    baseline_window = _date_window(key).rowsBetween(-baseline_days, -1)
    z_score = try_divide(
        col("volume_usd") - col("baseline_mean_usd"), "baseline_stddev_usd"
    )
    return (
        _build_gap_filled_series(transactions, key)
        .select(
            key,
            "trade_date",
            micros_to_dollars("volume_micros").alias("volume_usd"),
            micros_to_dollars(avg("volume_micros").over(baseline_window)).alias(
                "baseline_mean_usd"
            ),
            micros_to_dollars(stddev_samp("volume_micros").over(baseline_window)).alias(
                "baseline_stddev_usd"
            ),
            count("*").over(baseline_window).alias("earlier_days"),
        )
        .filter(col("earlier_days") == baseline_days)
        .drop("earlier_days")
        .withColumn("z_score", z_score)
        .withColumn("is_anomaly", coalesce_false(F.abs("z_score") > max_z_score))
    )


def _date_window(key: str) -> WindowSpec:
    return Window.partitionBy(key).orderBy("trade_date")


def _build_gap_filled_series(transactions: DataFrame, key: str) -> DataFrame:
    """Aggregate volume per key and day, filling missing dates with zeros.

    Each active day is exploded over the gap that follows it, which avoids a join with a calendar table.
    """
    active_days = (
        transactions.filter(has_timestamp())
        .groupBy(key, utc_date("timestamp").alias("active_date"))
        .agg(
            count("*").alias("txn_count"),
            sum_micros_or_zero("amount_usd").alias("volume_micros"),
        )
    )
    next_active_date = lead("active_date").over(
        Window.partitionBy(key).orderBy("active_date")
    )
    is_active = col("trade_date") == col("active_date")
    return (
        active_days.withColumn(
            "idle_until", coalesce(date_sub(next_active_date, 1), "active_date")
        )
        .withColumn("trade_date", explode(sequence("active_date", "idle_until")))
        .select(
            key,
            "trade_date",
            when(is_active, col("txn_count")).otherwise(0).alias("txn_count"),
            when(is_active, col("volume_micros")).otherwise(0.0).alias("volume_micros"),
        )
    )
