"""Model jobs that read their input tables from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgermill.operators.models import (
    failures,
    forecast,
    reviews,
    segments,
    senders,
    uplift,
)
from ledgermill.plans.staging import new_staging_path
from ledgermill.sources.tables import read_table, read_transactions

DEFAULT_CUTOFF = date(2024, 3, 1)
DEFAULT_FORECAST_START = date(2024, 3, 15)


def failure_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train and save a transaction failure model, then score settled transactions on or after the cutoff."""
    model_dir = output_dir or new_staging_path(spark, "failure-model")
    return failures.backtest_failures(
        read_transactions(spark, data_dir), cutoff, model_dir
    )


def churn_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each recently active sender's probability of churn, defined as four weeks of inactivity."""
    return senders.predict_churn(read_transactions(spark, data_dir), cutoff)


def ltv_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each existing sender's payment volume for the four weeks starting at the cutoff."""
    return senders.predict_volume(read_transactions(spark, data_dir), cutoff)


def review_priority_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train and save an escalation model, then score compliance reviews on or after the cutoff to prioritise them."""
    model_dir = output_dir or new_staging_path(spark, "review-model")
    address_reviews = read_table(spark, data_dir, "address_reviews")
    return reviews.prioritise_reviews(
        address_reviews, read_transactions(spark, data_dir), cutoff, model_dir
    )


def sender_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster senders into five behavioural segments, ordered by ascending volume."""
    return segments.cluster_senders(read_transactions(spark, data_dir))


def fee_revenue_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_FORECAST_START
) -> DataFrame:
    """Return forecast and actual daily fee revenue per chain for the two weeks starting at the cutoff."""
    return forecast.forecast_fee_revenue(read_transactions(spark, data_dir), cutoff)


def ab_uplift_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_share: float = 0.2,
    as_of: date | None = None,
    experiments: str | None = None,
) -> DataFrame:
    """Train and save an uplift model, then flag the wallets to target with each treatment.

    ``experiments`` is a comma-separated list of experiments to score. All are scored by default.
    """
    model_dir = output_dir or new_staging_path(spark, "uplift-model")
    assignments = read_table(spark, data_dir, "ab_assignments")
    transactions = read_transactions(spark, data_dir)
    selected_experiments = experiments.split(",") if experiments else None
    return uplift.estimate_wallet_uplift(
        assignments,
        transactions,
        model_dir,
        holdout_share=holdout_share,
        as_of=as_of,
        experiments=selected_experiments,
    )
