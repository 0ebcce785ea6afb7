"""Reporting jobs that read from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from ledgermill.functions.rules import HIGH_VALUE_USD
from ledgermill.operators.reports.closing import run_ledger_close
from ledgermill.operators.reports.executive import (
    ReportOptions,
    select_headline_metrics,
    build_requested_reports,
    weekly_reports,
)
from ledgermill.operators.reports.markdown import write_markdown
from ledgermill.operators.reports.narrative import explode_summary_sentences
from ledgermill.operators.reports.standard import publish_standard_reports
from ledgermill.plans.staging import new_staging_path
from ledgermill.sources.schemas import conform_to_schema
from ledgermill.sources.store import query_transactions
from ledgermill.sources.tables import (
    overwrite_json,
    overwrite_partitions,
    read_table,
    read_transactions,
)

TOKEN_USAGE_SQL = """
    SELECT token_symbol,
           tx_type,
           count(*) AS txn_count,
           count(DISTINCT from_address) AS senders,
           sum(amount_usd) FILTER (WHERE status = 'confirmed') AS confirmed_volume_usd,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY token_symbol) AS token_share_pct
    FROM transactions
    GROUP BY token_symbol, tx_type
"""


def sql_report_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the transaction table, publish the four standard reports and return their control totals."""
    output_dir = output_dir or new_staging_path(spark, "standard-reports")
    return publish_standard_reports(read_transactions(spark, data_dir), output_dir)


def ledger_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    title: str = ReportOptions.title,
    author: str = ReportOptions.author,
    threshold: float = HIGH_VALUE_USD,
) -> DataFrame:
    """Merge corrections, indexer rows and the gateway feed into one ledger, and publish all reports from it."""
    sources = (
        read_table(spark, data_dir, name)
        for name in ("txn_updates", "chain_transactions", "txn_feed")
    )
    output_dir = output_dir or new_staging_path(spark, "closed-books")
    weekly_summary = run_ledger_close(
        *sources, output_dir, ReportOptions(title, author, threshold)
    )
    return weekly_summary.drop(
        "period_start", "period_end", "p99_transaction_usd", "narrative_sentences"
    )


def adhoc_sql(
    spark: SparkSession, data_dir: str, sql: str = TOKEN_USAGE_SQL
) -> DataFrame:
    """Run an ad hoc SQL query on ``transactions``. The default query breaks down token usage by transaction type."""
    return query_transactions(
        conform_to_schema(read_transactions(spark, data_dir)), sql
    )


def weekly_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    title: str = ReportOptions.title,
    author: str = ReportOptions.author,
    threshold: float = HIGH_VALUE_USD,
) -> DataFrame:
    """Write an executive report for each week in the data, overwriting its partition, and return the headline metrics."""
    reports = weekly_reports(
        read_transactions(spark, data_dir),
        options=ReportOptions(title, author, threshold),
    )
    stored = overwrite_partitions(
        reports, output_dir or new_staging_path(spark, "weekly-reports"), ["week_start"]
    )
    return select_headline_metrics(stored, ["week_start"])


def report_narrative(
    spark: SparkSession, data_dir: str, threshold: float = HIGH_VALUE_USD
) -> DataFrame:
    """Return each week's executive summary, one sentence per row."""
    options = ReportOptions(threshold=threshold)
    reports = weekly_reports(
        read_transactions(spark, data_dir),
        options=options,
        amount_statistics=False,
        users=False,
    )
    return explode_summary_sentences(reports, ["week_start"], threshold)


def report_markdown(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    title: str = ReportOptions.title,
    author: str = ReportOptions.author,
    threshold: float = HIGH_VALUE_USD,
) -> DataFrame:
    """Write each week's executive report as a Markdown file, and return the documents."""
    options = ReportOptions(title, author, threshold)
    reports = weekly_reports(
        read_transactions(spark, data_dir), options=options, users=False
    )
    return write_markdown(
        reports,
        ["week_start"],
        output_dir or new_staging_path(spark, "markdown-reports"),
        threshold,
    )


def report_json_sink(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    title: str = ReportOptions.title,
    author: str = ReportOptions.author,
    threshold: float = HIGH_VALUE_USD,
) -> DataFrame:
    """Write a nested JSON report for each report request, and return a summary of the saved reports."""
    requests = read_table(spark, data_dir, "report_requests")
    reports = build_requested_reports(
        read_transactions(spark, data_dir),
        requests,
        ReportOptions(title, author, threshold),
    )
    return overwrite_json(
        reports, output_dir or new_staging_path(spark, "json-reports")
    ).select(
        "request_id",
        "title",
        "author",
        col("period.start").alias("period_start"),
        col("period.end").alias("period_end"),
        "kpis.transaction.total_transactions",
        "kpis.revenue.total_volume_usd",
        "kpis.users.total_unique_users",
        "kpis.revenue.wow_volume_growth_pct",
        isnotnull("period_over_period").alias("has_comparison"),
    )
