"""Per-user totals and active user counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    sequence,
    when,
)

from ledgermill.functions.columns import nan_as_null, coalesce_zero
from ledgermill.functions.dates import utc_date
from ledgermill.functions.money import (
    micros_to_dollars,
    share_pct,
    sum_micros_or_null,
    sum_usd_or_zero,
)
from ledgermill.functions.rules import has_sender, has_timestamp, is_confirmed

_ACTIVITY_WINDOW_DAYS = {"dau": 1, "wau": 7, "mau": 30}


def aggregate_user_activity(transactions: DataFrame) -> DataFrame:
    """Aggregate the count and volume of priced payments per user, across all statuses."""
    return (
        transactions.filter(has_sender())
        .groupBy("from_address")
        .agg(
            count(nan_as_null("amount_usd")).alias("txn_count"),
            sum_usd_or_zero("amount_usd").alias("total_volume_usd"),
        )
    )


def build_user_lifetime_profiles(transactions: DataFrame) -> DataFrame:
    """Build one profile per user: the date range and totals of confirmed payments, plus totals across all statuses."""
    txn_date = utc_date("timestamp")
    return (
        transactions.filter(has_sender())
        .groupBy("from_address")
        .agg(
            F.min(when(is_confirmed(), txn_date)).alias("cohort_date"),
            F.max(when(is_confirmed(), txn_date)).alias("last_date"),
            count_if(is_confirmed()).alias("total_txns"),
            micros_to_dollars(
                sum_micros_or_null(when(is_confirmed(), col("amount_usd")))
            ).alias("lifetime_volume_usd"),
            count(nan_as_null("amount_usd")).alias("txn_count"),
            sum_usd_or_zero("amount_usd").alias("total_volume_usd"),
            count_distinct(txn_date).alias("active_days"),
        )
    )


def count_daily_active_users(transactions: DataFrame) -> DataFrame:
    """Count exact distinct users over trailing 1, 7 and 30-day windows, for each date that has transactions.

    Exploding every user-day into 30 windows for a distinct count would shuffle 30 times as much data. Instead,
    each user is counted on a given date through their *latest* active day only. An active day therefore counts
    until the user's next one, and only the aggregated counts per day and gap length need to be exploded.
    """
    max_window_days = max(_ACTIVITY_WINDOW_DAYS.values())
    next_active_date = lead("day").over(
        Window.partitionBy("from_address").orderBy("day")
    )
    gap_counts = (
        transactions.filter(has_timestamp())
        .select("from_address", utc_date("timestamp").alias("day"))
        .distinct()
        .withColumn(
            "counts_for_days",
            least(datediff(next_active_date, "day"), lit(max_window_days)),
        )
        .groupBy("day", "counts_for_days")
        .agg(count("from_address").alias("users"))
    )
    active_user_aggs = [
        coalesce_zero(F.sum(when(col("age") < window_days, col("users")))).alias(name)
        for name, window_days in _ACTIVITY_WINDOW_DAYS.items()
    ]
    return (
        gap_counts.withColumn(
            "age", explode(sequence(lit(0), col("counts_for_days") - 1))
        )
        .groupBy(date_add("day", col("age")).alias("activity_date"))
        .agg(*active_user_aggs, bool_or(col("age") == 0).alias("has_rows"))
        .filter("has_rows")
        .select(
            "activity_date",
            *_ACTIVITY_WINDOW_DAYS,
            share_pct("dau", "mau").alias("stickiness_pct")
        )
    )
