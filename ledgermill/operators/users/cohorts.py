"""Cohort analysis, with users grouped by the date of their first confirmed payment.

Windows in this module run on daily or weekly aggregates, so partition size is bounded by the date range
regardless of how many transactions a user has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    expr,
    first,
    isnull,
    lag,
    lead,
    sequence,
    when,
)

from ledgermill.functions.dates import utc_date, week_start
from ledgermill.functions.money import (
    micros_to_dollars,
    mean_dollars,
    share_pct,
    sum_micros_or_null,
    sum_micros_or_zero,
)
from ledgermill.functions.rules import has_sender, has_timestamp, is_confirmed


def aggregate_sender_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate the first date, count and volume of confirmed payments per sender. Null senders form one group."""
    return (
        transactions.filter(is_confirmed())
        .groupBy("from_address")
        .agg(
            utc_date(F.min("timestamp")).alias("cohort_date"),
            count("*").alias("txn_count"),
            sum_micros_or_null("amount_usd").alias("volume_micros"),
        )
    )


def aggregate_cohort_totals(sender_totals: DataFrame) -> DataFrame:
    """Roll up :func:`aggregate_sender_totals` output by cohort."""
    return sender_totals.groupBy("cohort_date").agg(
        count("*").alias("new_users"),
        count("volume_micros").alias("priced_users"),
        F.sum("txn_count").alias("total_txns"),
        F.sum("volume_micros").alias("volume_micros"),
    )


def user_cohorts(transactions: DataFrame) -> DataFrame:
    """Return size, activity, lifetime value and cumulative user count per daily cohort, oldest first."""
    cumulative_window = Window.orderBy("cohort_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        aggregate_cohort_totals(aggregate_sender_totals(transactions))
        .select(
            "cohort_date",
            "new_users",
            F.round(col("total_txns") / col("new_users"), 2).alias("avg_txns"),
            F.round(mean_dollars("volume_micros", "priced_users"), 2).alias(
                "avg_ltv_usd"
            ),
            F.round(micros_to_dollars("volume_micros"), 2).alias("cohort_volume_usd"),
            F.sum("new_users").over(cumulative_window).alias("cumulative_users"),
        )
        .orderBy("cohort_date")
    )


def compute_cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute retention and cumulative lifetime value per user for each weekly cohort, by weeks since first payment."""
    first_week = F.min("week").over(Window.partitionBy("from_address"))
    cohort_activity = (
        _aggregate_user_weeks(transactions)
        .withColumn("cohort_week", first_week)
        .groupBy("cohort_week", "week")
        .agg(count("*").alias("users"), F.sum("volume_micros").alias("volume_micros"))
    )

    # Fill gaps by exploding each active week over the inactive weeks after it, up to the latest week of any cohort.
    cohort_window = Window.partitionBy("cohort_week").orderBy("week")
    gap_end = coalesce(date_sub(lead("week").over(cohort_window), 7), "newest_week")
    is_active = col("shown_week") == col("week")
    active_users = when(is_active, col("users")).otherwise(0)
    return (
        cohort_activity.withColumn(
            "newest_week", F.max("week").over(Window.partitionBy())
        )
        .withColumns(
            {
                "idle_until": gap_end,
                "cohort_users": first("users").over(cohort_window),
                "cumulative_micros": F.sum("volume_micros").over(cohort_window),
            }
        )
        .withColumn(
            "shown_week",
            explode(sequence("week", "idle_until", expr("INTERVAL 7 DAYS"))),
        )
        .select(
            "cohort_week",
            (datediff("shown_week", "cohort_week") / 7)
            .cast("int")
            .alias("weeks_since"),
            "cohort_users",
            active_users.alias("active_users"),
            share_pct(active_users, "cohort_users").alias("retention_pct"),
            when(is_active, micros_to_dollars("volume_micros"))
            .otherwise(0.0)
            .alias("volume_usd"),
            mean_dollars("cumulative_micros", "cohort_users").alias(
                "cumulative_ltv_usd"
            ),
        )
    )


def compute_growth_accounting(transactions: DataFrame) -> DataFrame:
    """Split weekly active users into new, retained and returning, and count users lapsed since the previous week."""
    previous_active_week = lag("week").over(
        Window.partitionBy("from_address").orderBy("week")
    )
    weekly_counts = (
        _aggregate_user_weeks(transactions)
        .withColumn("days_away", datediff("week", previous_active_week))
        .groupBy("week")
        .agg(
            count("*").alias("active_users"),
            count_if(isnull("days_away")).alias("new_users"),
            count_if(col("days_away") == 7).alias("retained_users"),
            count_if(col("days_away") > 7).alias("returning_users"),
        )
    )
    gap_end = coalesce(date_sub(lead("week").over(Window.orderBy("week")), 7), "week")
    is_active = col("week_start") == col("week")
    count_cols = [
        when(is_active, col(name)).otherwise(0).alias(name)
        for name in weekly_counts.columns[1:]
    ]
    prior_week_users = lag("active_users", default=0).over(Window.orderBy("week_start"))
    return (
        weekly_counts.withColumn("idle_until", gap_end)
        .withColumn(
            "week_start",
            explode(sequence("week", "idle_until", expr("INTERVAL 7 DAYS"))),
        )
        .select("week_start", *count_cols)
        .withColumn("lapsed_users", prior_week_users - col("retained_users"))
    )


def _aggregate_user_weeks(transactions: DataFrame) -> DataFrame:
    return (
        transactions.filter(is_confirmed() & has_sender() & has_timestamp())
        .groupBy("from_address", week_start("timestamp").alias("week"))
        .agg(sum_micros_or_zero("amount_usd").alias("volume_micros"))
    )
