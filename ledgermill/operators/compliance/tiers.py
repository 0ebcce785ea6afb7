"""Risk tiers for senders of high-value payments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    lag,
    lead,
    lit,
    rank,
    rint,
    stack,
    when,
)

from ledgermill.functions.dates import month_start
from ledgermill.functions.money import micros_to_dollars, sum_micros_or_null
from ledgermill.functions.rules import (
    HIGH_VALUE_USD,
    has_sender,
    has_timestamp,
    is_confirmed,
    is_high_value,
    risk_tier,
)

NO_TIER = "NONE"


def filter_high_value_payments(
    transactions: DataFrame, threshold: float = HIGH_VALUE_USD
) -> DataFrame:
    return transactions.filter(is_confirmed() & is_high_value(threshold))


def compute_sender_risk(payments: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate high-value payments by sender and ``group_cols``, and assign each group a risk tier."""
    return (
        payments.groupBy("from_address", *group_cols)
        .agg(
            count("*").alias("high_value_count"),
            sum_micros_or_null("amount_usd").alias("volume_micros"),
            F.max("amount_usd").alias("max_single_txn_usd"),
            count_distinct("chain").alias("chains_used"),
        )
        .withColumn("risk_tier", risk_tier("high_value_count", "chains_used"))
    )


def top_risk_senders(
    transactions: DataFrame, threshold: float = HIGH_VALUE_USD, top: int = 100
) -> DataFrame:
    """Return the ``top`` senders by high-value volume, in descending order. Null senders form a single group.

    The limit is applied before ranking. This does not affect the ranks, and the unpartitioned window only has to
    process ``top`` rows in its single task.
    """
    volume_desc = rint("volume_micros").desc()
    return (
        compute_sender_risk(filter_high_value_payments(transactions, threshold))
        .orderBy(volume_desc, "from_address")
        .limit(top)
        .select(
            "from_address",
            "high_value_count",
            F.round(micros_to_dollars("volume_micros"), 2).alias(
                "high_value_volume_usd"
            ),
            F.round("max_single_txn_usd", 2).alias("max_single_txn_usd"),
            "chains_used",
            rank().over(Window.orderBy(volume_desc)).cast("long").alias("volume_rank"),
            "risk_tier",
        )
        .orderBy("volume_rank", "from_address")
    )


def compute_tier_migration(
    transactions: DataFrame, threshold: float = HIGH_VALUE_USD
) -> DataFrame:
    """Return the sender count and volume for each month-over-month tier transition.

    Each tier is computed from a single month's high-value payments; a sender with none has the tier ``NONE``.
    """
    payments = filter_high_value_payments(transactions, threshold).filter(
        has_sender() & has_timestamp()
    )
    monthly_tiers = compute_sender_risk(
        payments.withColumn("month_start", month_start("timestamp")), "month_start"
    )

    sender_window = Window.partitionBy("from_address").orderBy("month_start")
    is_active_prev_month = lag("month_start").over(sender_window) == add_months(
        "month_start", -1
    )
    is_active_next_month = (
        lead("month_start").over(sender_window).eqNullSafe(add_months("month_start", 1))
    )
    entry_cols = ("month_start", "earlier_tier", "risk_tier", "volume_micros")
    exit_cols = (add_months("month_start", 1), "risk_tier", lit(NO_TIER), lit(0.0))
    transitions = (
        monthly_tiers.withColumns(
            {
                "earlier_tier": when(
                    is_active_prev_month, lag("risk_tier").over(sender_window)
                ).otherwise(NO_TIER),
                "stays_active": is_active_next_month,
            }
        )
        .select(
            "stays_active",
            stack(lit(2), *entry_cols, *exit_cols).alias(
                "month", "from_tier", "to_tier", "micros"
            ),
        )
        .filter((col("to_tier") != NO_TIER) | ~col("stays_active"))
        .groupBy(col("month").alias("month_start"), "from_tier", "to_tier")
        .agg(
            count("*").alias("senders"),
            micros_to_dollars(F.sum("micros")).alias("high_value_volume_usd"),
        )
    )

    # Drop transitions into the first month and out of the last, since there is no data outside that range.
    # The unpartitioned window is safe because there are at most 15 rows per month.
    active_month = when(col("to_tier") != NO_TIER, col("month_start"))
    global_window = Window.partitionBy()
    is_observed = (col("month_start") > F.min(active_month).over(global_window)) & (
        col("month_start") <= F.max(active_month).over(global_window)
    )
    return (
        transitions.withColumn("is_observed", is_observed)
        .filter("is_observed")
        .drop("is_observed")
    )
