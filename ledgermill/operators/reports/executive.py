"""Build executive reports for a single period, for every week, or for a table of requests.

A report is a row of ``title``, ``author``, ``generated_at``, ``period``, ``kpis`` (one struct per KPI family),
``period_over_period`` (null if there is no comparison period) and ``narrative``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, size, struct, when

from ledgermill.functions.dates import as_timestamp, week_start
from ledgermill.functions.rules import HIGH_VALUE_USD
from ledgermill.operators.kpis.comparison import (
    comparison_struct,
    fill_empty_period_kpis,
    compute_transaction_kpi_struct,
    previous_week_value,
)
from ledgermill.operators.kpis.families import KPI_FAMILIES, Rollup, all_kpis
from ledgermill.operators.kpis.periods import (
    CURRENT,
    PRIOR,
    Periods,
    metrics_for_role,
    has_prior_period,
)
from ledgermill.operators.kpis.source import STANDARD_COLUMNS, SourceColumns
from ledgermill.operators.reports.narrative import narrative
from ledgermill.plans.joins import full_outer_join_all


@dataclass(frozen=True)
class ReportOptions:
    """Settings shared by all reports in a run. ``as_of`` overrides the generation timestamp."""

    title: str = "Weekly KPI Summary"
    author: str = "Analytics Team"
    threshold: float = HIGH_VALUE_USD
    columns: SourceColumns = STANDARD_COLUMNS
    as_of: datetime | None = None


DEFAULT_OPTIONS = ReportOptions()


def build_period_report(
    current: DataFrame,
    prior: DataFrame | None = None,
    by: Sequence[str] = (),
    options: ReportOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Build one report, or one per group, from rows that the caller has filtered to a period of any length."""
    kpis = _compute_kpis(current, by, options)
    if prior is None:
        return _assemble_reports(
            kpis, by, lit(None).cast(kpis.schema["transaction"].dataType), options
        )
    joined = full_outer_join_all(
        [kpis, compute_transaction_kpi_struct(prior, "_prior", by, options.columns)], by
    )
    return _assemble_reports(
        joined.filter(isnotnull("transaction")),
        by,
        fill_empty_period_kpis(col("_prior")),
        options,
    )


def weekly_reports(
    table: DataFrame,
    by: Sequence[str] = (),
    options: ReportOptions = DEFAULT_OPTIONS,
    **parts: bool
) -> DataFrame:
    """Build a report for each non-empty Monday-to-Sunday week, compared with the previous week if that has rows.

    ``parts`` are flags passed to :func:`all_kpis`, so callers can skip expensive metrics they do not need.
    """
    keys = [*by, "week_start"]
    timestamp = as_timestamp(table, options.columns.timestamp)
    with_week = table.filter(timestamp.isNotNull()).withColumn(
        "week_start", week_start(timestamp)
    )
    return _assemble_reports(
        _compute_kpis(with_week, keys, options, **parts),
        keys,
        previous_week_value(col("transaction"), by),
        options,
    )


def build_requested_reports(
    transactions: DataFrame,
    requests: DataFrame,
    options: ReportOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Build a report for each request whose period contains transactions, using the request's title and author."""
    keys, periods = ["request_id"], Periods(requests)
    candidate_txns = transactions.filter(
        periods.may_hold(as_timestamp(transactions, options.columns.timestamp))
    )
    rollup = Rollup(
        ["chain"],
        periods.spreader,
        has_all_cells="_wanted_chain IS NULL",
        needs_users="_is_current",
    )
    kpis = (
        periods.per_request(
            _compute_kpis(candidate_txns, ["_period"], options, rollup=rollup)
        )
        .groupBy(*keys)
        .agg(
            metrics_for_role(
                CURRENT, struct("period", *KPI_FAMILIES, "generated_at")
            ).alias("_current"),
            metrics_for_role(PRIOR, col("transaction")).alias("_prior"),
        )
        .filter(isnotnull("_current.period"))
        .select(*keys, "_current.*", "_prior")
        .join(requests, keys)
    )
    return _assemble_reports(
        kpis,
        keys,
        when(has_prior_period(), fill_empty_period_kpis(col("_prior"))),
        options,
    )


def select_headline_metrics(reports: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flatten each report's headline metrics into one summary row."""
    return reports.select(
        *keys,
        col("period.start").alias("period_start"),
        col("period.end").alias("period_end"),
        "kpis.transaction.total_transactions",
        "kpis.revenue.total_volume_usd",
        "kpis.revenue.total_fee_revenue_usd",
        "kpis.compliance.high_value_transaction_count",
        "kpis.compliance.flagged_for_review",
        "kpis.users.total_unique_users",
        "kpis.transaction.success_rate_pct",
        col("kpis.transaction.total_volume_usd").alias("confirmed_volume_usd"),
        "kpis.transaction.p99_transaction_usd",
        "period_over_period.volume_growth_pct",
        size("narrative").alias("narrative_sentences"),
    )


def _compute_kpis(
    table: DataFrame, by: Sequence[str], options: ReportOptions, **parts: bool | Rollup
) -> DataFrame:
    return all_kpis(
        table, by, options.columns, options.threshold, options.as_of, **parts
    )


def _assemble_reports(
    kpis: DataFrame, keys: Sequence[str], prior_kpis: Column, options: ReportOptions
) -> DataFrame:
    """Convert KPI rows into reports. ``prior_kpis`` holds the comparison period's transaction KPIs."""

    def column_or_default(name: str, default: str) -> Column:
        return (
            coalesce(name, lit(default)) if name in kpis.columns else lit(default)
        ).alias(name)

    return (
        kpis.withColumn("_prior", prior_kpis)
        .select(
            *keys,
            column_or_default("title", options.title),
            column_or_default("author", options.author),
            "generated_at",
            "period",
            struct(*(name for name in KPI_FAMILIES if name in kpis.columns)).alias(
                "kpis"
            ),
            comparison_struct(col("transaction"), col("_prior")).alias(
                "period_over_period"
            ),
        )
        .withColumn("narrative", narrative(options.threshold))
    )
