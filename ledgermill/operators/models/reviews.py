"""Predict which wallet reviews compliance staff are likely to escalate."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, signum

from ledgermill.functions.columns import nan_as_null, coalesce_false, coalesce_zero
from ledgermill.functions.dates import utc_midnight
from ledgermill.functions.money import log_scale
from ledgermill.functions.rules import (
    has_sender,
    has_timestamp,
    is_failed,
    is_high_value,
    is_just_below_threshold,
    needs_review,
)
from ledgermill.operators.models.fitting import (
    fit_logistic_regression,
    probability,
    save_and_reload,
)
from ledgermill.plans.joins import lookup_join
from ledgermill.plans.sliced_window import (
    SlicedWindow,
    running_max,
    running_sum,
    prepare_for_slicing,
)
from ledgermill.plans.staging import stage

ESCALATED = "escalated"
CLEARED = "cleared"


def build_wallet_history_features(
    reviews: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute point-in-time features for each review from transactions its wallet sent strictly before it.

    The features are transaction counts and the maximum amount. Reviews are unioned with transactions and read from
    running aggregates, because a join would produce every (review, transaction) pair for each wallet.
    """
    payment_events = transactions.filter(has_sender() & has_timestamp()).select(
        col("from_address").alias("address"),
        col("timestamp").alias("time"),
        lit(True).alias("is_payment"),
        nan_as_null("amount_usd").alias("amount_usd"),
        is_failed().alias("failed"),
    )
    review_events = reviews.select(
        "address",
        col("reviewed_at").alias("time"),
        lit(False).alias("is_payment"),
        "review_id",
        "outcome",
    )
    reviewed_wallet_payments = lookup_join(
        payment_events, reviews.select("address").distinct(), ["address"], "left_semi"
    )
    events, sample = prepare_for_slicing(
        stage(
            reviewed_wallet_payments.unionByName(
                review_events, allowMissingColumns=True
            )
        ).frame
    )
    count_conditions = {
        "prior_txns": col("is_payment"),
        "failed_txns": col("failed"),
        "near_threshold_txns": is_just_below_threshold(),
        "high_value_txns": is_high_value(),
        "flagged_txns": needs_review(),
    }
    running_counts = {
        name: running_sum(coalesce_false(condition).cast("int"))
        for name, condition in count_conditions.items()
    }
    return (
        SlicedWindow(events, sample, "address", ["time", "is_payment"])
        .running(largest=running_max("amount_usd"), **running_counts)
        .filter(~col("is_payment"))
        .withColumns(
            {"reviewed_at": col("time"), "max_amount_usd": coalesce_zero("largest")}
        )
        .select(
            "review_id",
            "address",
            "reviewed_at",
            "outcome",
            *running_counts,
            "max_amount_usd",
        )
    )


def prioritise_reviews(
    reviews: DataFrame, transactions: DataFrame, cutoff: date, model_dir: str
) -> DataFrame:
    """Train on review outcomes before ``cutoff``, save the model, and score all reviews on or after it."""
    log_scaled_cols = (
        "prior_txns",
        "near_threshold_txns",
        "high_value_txns",
        "flagged_txns",
        "max_amount_usd",
    )
    features = {f"log_{name}": log_scale(name) for name in log_scaled_cols} | {
        "ever_near_threshold": signum("near_threshold_txns"),
        "failure_share": col("failed_txns") / (col("prior_txns") + 1),
    }
    features_df = stage(
        build_wallet_history_features(reviews, transactions)
    ).frame.withColumns(features)

    is_before_cutoff = col("reviewed_at") < utc_midnight(cutoff)
    training_df = features_df.filter(
        is_before_cutoff & col("outcome").isin(ESCALATED, CLEARED)
    )
    model = fit_logistic_regression(
        training_df.withColumn("label", (col("outcome") == ESCALATED).cast("double")),
        [*features],
    )
    scored = save_and_reload(model, model_dir).transform(
        features_df.filter(~is_before_cutoff)
    )
    return scored.select(
        "review_id",
        "address",
        "prior_txns",
        "max_amount_usd",
        probability().alias("escalation_probability"),
    )
