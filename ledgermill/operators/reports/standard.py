"""Load the transaction table and publish the standard reports from it in one run."""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from ledgermill.functions.money import sum_usd_or_zero
from ledgermill.functions.rules import HIGH_VALUE_USD
from ledgermill.operators.compliance.tiers import top_risk_senders
from ledgermill.operators.features.payment_windows import window_metrics
from ledgermill.operators.revenue.daily import daily_revenue
from ledgermill.operators.users.cohorts import user_cohorts
from ledgermill.sources.store import TransactionStore
from ledgermill.sources.tables import overwrite_table


class StandardReport(NamedTuple):
    build: Callable[..., DataFrame]
    volume_column: str
    takes_threshold: bool = False

    def of(self, transactions: DataFrame, threshold: float) -> DataFrame:
        return (
            self.build(transactions, threshold)
            if self.takes_threshold
            else self.build(transactions)
        )


STANDARD_REPORTS = {
    "daily_revenue": StandardReport(daily_revenue, "total_volume_usd"),
    "user_cohorts": StandardReport(user_cohorts, "cohort_volume_usd"),
    "compliance_risk_tiers": StandardReport(
        top_risk_senders, "high_value_volume_usd", takes_threshold=True
    ),
    "window_metrics": StandardReport(window_metrics, "amount_usd"),
}


def publish_standard_reports(transactions: DataFrame, output_dir: str) -> DataFrame:
    """Load transactions into ``<output_dir>/transactions`` and write each report to ``<output_dir>/reports/<name>``.

    Returns control totals: the row count and volume of each report as written. Every step overwrites its
    directory, so the job is safe to rerun after a failure at any point.
    """
    store = TransactionStore(transactions.sparkSession, f"{output_dir}/transactions")
    store.load(transactions)
    return write_standard_reports(store.read(), f"{output_dir}/reports")


def write_standard_reports(
    transactions: DataFrame, output_dir: str, threshold: float = HIGH_VALUE_USD
) -> DataFrame:
    """Write each report to ``<output_dir>/<name>`` from an already stored table, and return the control totals."""
    control_totals = [
        overwrite_table(report.of(transactions, threshold), f"{output_dir}/{name}").agg(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            sum_usd_or_zero(report.volume_column).alias("volume_usd"),
        )
        for name, report in STANDARD_REPORTS.items()
    ]
    return reduce(DataFrame.unionByName, control_totals)
