"""KPI jobs that read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgermill.functions.rules import HIGH_VALUE_USD
from ledgermill.operators.kpis import comparison, cube, families
from ledgermill.operators.kpis.source import SourceColumns
from ledgermill.plans.staging import new_staging_path
from ledgermill.sources.tables import overwrite_table, read_table, read_transactions

PAYOUT_COLUMNS = SourceColumns(amount="gross_usd", user="payer", timestamp="paid_at")


def transaction_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transaction counts, the success rate and confirmed amount statistics."""
    return families.transaction_kpis(read_transactions(spark, data_dir))


def revenue_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fee revenue, its share of volume, and the mean, peak and week-over-week growth of daily volume."""
    return families.revenue_kpis(read_transactions(spark, data_dir))


def compliance_kpis(
    spark: SparkSession, data_dir: str, threshold: float = HIGH_VALUE_USD
) -> DataFrame:
    """Compute compliance workload metrics for high-value, flagged and failed transactions."""
    return families.compliance_kpis(
        read_transactions(spark, data_dir), threshold=threshold
    )


def user_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user counts, engagement and volume concentration among the top users."""
    return families.user_kpis(read_transactions(spark, data_dir))


def all_kpis(
    spark: SparkSession, data_dir: str, threshold: float = HIGH_VALUE_USD
) -> DataFrame:
    """Compute all KPIs, both overall and per chain."""
    return families.kpis_overall_and_per_chain(
        read_transactions(spark, data_dir), threshold
    )


def mapped_column_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute key KPIs per provider for bank payouts, which use different column names and have no status or fee."""
    payouts = read_table(spark, data_dir, "offchain_payouts")
    kpis = families.all_kpis(payouts, ["provider"], PAYOUT_COLUMNS, six_decimals=True)
    return kpis.select(
        "provider",
        "transaction.total_transactions",
        "transaction.confirmed_transactions",
        "compliance.failed_transaction_count",
        "revenue.total_fee_revenue_usd",
        "revenue.total_volume_usd",
        "transaction.median_transaction_usd",
        "compliance.high_value_transaction_count",
        "users.total_unique_users",
        "revenue.days_analyzed",
        "revenue.peak_daily_volume_usd",
    )


def period_over_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare headline metrics between the current and prior periods of each report request that has both."""
    requests = read_table(spark, data_dir, "report_requests")
    return comparison.compare_requested_periods(
        read_transactions(spark, data_dir), requests
    )


def weekly_chain_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each chain week over week, to attribute changes in the overall totals to individual chains."""
    return comparison.compare_weeks(read_transactions(spark, data_dir))


def kpi_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dashboard table of KPIs by month, chain, token and transaction type, including all subtotals."""
    return overwrite_table(
        cube.kpi_cube(read_transactions(spark, data_dir)),
        output_dir or new_staging_path(spark, "kpi-cube"),
    )
