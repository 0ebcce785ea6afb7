"""Entry points for compliance jobs that read from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgermill.functions.rules import HIGH_VALUE_USD
from ledgermill.operators.compliance import audit, cases, monitoring, tiers
from ledgermill.plans.staging import new_staging_path
from ledgermill.sources.tables import read_table, read_transactions


def compliance_risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 high-value senders with their rank and risk tier."""
    return tiers.top_risk_senders(read_transactions(spark, data_dir))


def risk_tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sender transitions into, between and out of risk tiers."""
    return tiers.compute_tier_migration(read_transactions(spark, data_dir))


def sender_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's trailing 24-hour and 7-day totals at every payment, for velocity limit checks."""
    return monitoring.sender_velocity(read_transactions(spark, data_dir))


def amount_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-value payments that far exceed the sender's recent average."""
    return monitoring.detect_amount_spikes(read_transactions(spark, data_dir))


def structuring_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return senders who appear to split payments to stay below the high-value threshold."""
    return monitoring.detect_structuring(read_transactions(spark, data_dir))


def pass_through_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return large incoming transfers that were forwarded within an hour, an indicator of layering."""
    return monitoring.pass_through_transfers(read_transactions(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible, weighted sample of up to 50 payments per chain and size band."""
    return audit.audit_sample(read_transactions(spark, data_dir))


def compliance_case_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = HIGH_VALUE_USD,
) -> DataFrame:
    """Write all payment alerts, and one case per wallet with its risk tier, verdict and open alert count."""
    transactions = read_transactions(spark, data_dir)
    reviews = read_table(spark, data_dir, "address_reviews")
    return cases.write_alerts_and_cases(
        transactions,
        reviews,
        output_dir or new_staging_path(spark, "compliance-cases"),
        threshold,
    )
