"""Build the compliance review queue: payment-level alerts and one case per wallet summarizing its open alerts."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from ledgermill.functions.columns import alias_columns, coalesce_false, coalesce_zero
from ledgermill.functions.rules import (
    HIGH_VALUE_USD,
    has_sender,
    is_high_value,
    is_just_below_threshold,
    needs_review,
)
from ledgermill.operators.compliance.monitoring import (
    detect_amount_spikes,
    pass_through_transfers,
    find_structured_payments,
)
from ledgermill.operators.compliance.tiers import (
    NO_TIER,
    filter_high_value_payments,
    compute_sender_risk,
)
from ledgermill.plans.joins import lookup_join, full_outer_join_all
from ledgermill.plans.staging import stage, stage_as_table
from ledgermill.sources.tables import overwrite_table

ALERT_RULES = ("large", "spike", "structuring", "pass_through")
CLEARED, ESCALATED = "cleared", "escalated"

_PAYMENT_KEYS = ("from_address", "transaction_hash", "timestamp")


def write_alerts_and_cases(
    transactions: DataFrame,
    reviews: DataFrame,
    output_dir: str,
    threshold: float = HIGH_VALUE_USD,
) -> DataFrame:
    """Overwrite the ``alerts`` and ``cases`` tables under ``output_dir`` and return the persisted cases.

    Cases are aggregated from the persisted alerts to keep the two tables consistent.
    """
    # All rules but one need only the few payments near or above the threshold, so stage those to avoid repeated scans.
    is_large = has_sender() & (
        is_high_value(threshold) | is_just_below_threshold(threshold)
    )
    columns = (*_PAYMENT_KEYS, "to_address", "chain", "amount_usd", "status")
    large_payments = stage_as_table(
        transactions.filter(is_large).select(*columns)
    ).frame

    alerts = overwrite_table(
        _build_payment_alerts(transactions, large_payments, threshold),
        f"{output_dir}/alerts",
    )
    tiers = compute_sender_risk(filter_high_value_payments(large_payments, threshold))
    return overwrite_table(
        build_wallet_cases(alerts, tiers, get_latest_verdicts(reviews)),
        f"{output_dir}/cases",
    )


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest cleared or escalated review for each wallet, breaking ties by highest ``review_id``."""
    latest = F.max(struct("reviewed_at", "review_id", "outcome")).alias("latest")
    decided_reviews = reviews.filter(col("outcome").isin(CLEARED, ESCALATED))
    latest_per_wallet = decided_reviews.groupBy(
        col("address").alias("from_address")
    ).agg(latest)
    return latest_per_wallet.select(
        "from_address", "latest.reviewed_at", "latest.outcome"
    )


def build_wallet_cases(
    alerts: DataFrame, tiers: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Build one case for each wallet that has an alert or is in the highest risk tier.

    An alert is open unless the wallet has a verdict at or after the alert's timestamp; a null in either timestamp
    leaves it open. A case is ``new`` if it has no verdict, and ``escalated`` cases keep that status. A ``cleared``
    case becomes ``reopened`` if it has an open alert.
    """
    staged_verdicts = stage(verdicts)
    rule_counts = {
        f"{rule}_alerts": count_if(col("rule") == rule) for rule in ALERT_RULES
    }
    open_count = count_if(
        ~coalesce_false(col("timestamp") <= col("reviewed_at"))
    ).alias("open_alerts")
    alert_counts = (
        lookup_join(alerts, staged_verdicts, ["from_address"], "left")
        .groupBy("from_address")
        .agg(*alias_columns(rule_counts), open_count)
    )

    wallets = full_outer_join_all(
        [
            alert_counts,
            tiers.select("from_address", "risk_tier"),
            staged_verdicts.frame,
        ],
        ["from_address"],
    )
    status = (
        when(isnull("outcome"), "new")
        .when(col("outcome") == ESCALATED, ESCALATED)
        .when(col("open_alerts") > 0, "reopened")
        .otherwise(CLEARED)
    )
    return wallets.filter(
        isnotnull("open_alerts") | (col("risk_tier") == "HIGH")
    ).select(
        "from_address",
        coalesce("risk_tier", lit(NO_TIER)).alias("risk_tier"),
        *(coalesce_zero(name).alias(name) for name in rule_counts),
        "reviewed_at",
        coalesce_zero("open_alerts").alias("open_alerts"),
        status.alias("case_status"),
    )


def _build_payment_alerts(
    transactions: DataFrame, large_payments: DataFrame, threshold: float
) -> DataFrame:
    """Return one deduplicated alert per ``rule`` and payment that violates it."""
    pass_throughs = pass_through_transfers(large_payments, threshold).select(
        "address", "out_hash", "out_timestamp"
    )
    violations = (
        large_payments.filter(needs_review(threshold)),
        detect_amount_spikes(transactions, threshold),
        find_structured_payments(large_payments, threshold),
        pass_throughs.toDF(*_PAYMENT_KEYS),
    )
    alerts = (
        df.select(lit(rule).alias("rule"), *_PAYMENT_KEYS)
        for rule, df in zip(ALERT_RULES, violations, strict=True)
    )
    return reduce(lambda acc, df: acc.union(df), alerts).distinct()
