"""Payment business rules shared by all jobs."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnan, isnotnull, when

from ledgermill.functions.columns import ColumnOrName, column

# Statuses are matched exactly: "Confirmed" and "confirmed " are data errors, not payments.
CONFIRMED = "confirmed"
FAILED = "failed"
PENDING = "pending"
KNOWN_STATUSES = (CONFIRMED, FAILED, PENDING)

# Inclusive threshold for high-value payments, and the multiple of it at which a payment is flagged for review.
HIGH_VALUE_USD = 10_000.0
REVIEW_MULTIPLE = 5
# Payments within this margin below the threshold may have been structured to avoid it.
NEAR_THRESHOLD_USD = 1_000.0

# Risk tier thresholds (exclusive) on a sender's high-value payment and chain counts.
HIGH_TIER_PAYMENTS = 10
HIGH_TIER_CHAINS = 2
MEDIUM_TIER_PAYMENTS = 5


def is_confirmed(status: ColumnOrName = "status") -> Column:
    return column(status) == CONFIRMED


def is_failed(status: ColumnOrName = "status") -> Column:
    return column(status) == FAILED


def has_sender() -> Column:
    return isnotnull("from_address")


def has_timestamp() -> Column:
    return isnotnull("timestamp")


def has_distinct_addresses() -> Column:
    """Return true if the sender and receiver are both non-null and differ."""
    return col("from_address") != col("to_address")


def is_high_value(
    threshold: float = HIGH_VALUE_USD, amount: ColumnOrName = "amount_usd"
) -> Column:
    return (column(amount) >= threshold) & ~isnan(amount)


def needs_review(
    threshold: float = HIGH_VALUE_USD, amount: ColumnOrName = "amount_usd"
) -> Column:
    return is_high_value(threshold * REVIEW_MULTIPLE, amount)


def is_just_below_threshold(threshold: float = HIGH_VALUE_USD) -> Column:
    return (col("amount_usd") >= threshold - NEAR_THRESHOLD_USD) & (
        col("amount_usd") < threshold
    )


def has_positive_amount() -> Column:
    return (col("amount_usd") > 0) & ~isnan("amount_usd")


def risk_tier(payment_count: ColumnOrName, chain_count: ColumnOrName) -> Column:
    """Return a sender's risk tier from the number of high-value payments and of chains they were sent on."""
    payment_count = column(payment_count)
    return (
        when(
            (payment_count > HIGH_TIER_PAYMENTS)
            & (column(chain_count) > HIGH_TIER_CHAINS),
            "HIGH",
        )
        .when(payment_count > MEDIUM_TIER_PAYMENTS, "MEDIUM")
        .otherwise("LOW")
    )
