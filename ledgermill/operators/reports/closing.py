"""Ledger close pipeline: merge the raw sources into one stored ledger and publish all reports derived from it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from ledgermill.functions.dates import run_timestamp, week_start
from ledgermill.functions.rules import has_timestamp
from ledgermill.operators.ingest.ledger import SOURCE_PRECEDENCE, merge_ledger
from ledgermill.operators.ingest.validation import split_accepted_and_rejected
from ledgermill.operators.reports.executive import (
    DEFAULT_OPTIONS,
    ReportOptions,
    select_headline_metrics,
    weekly_reports,
)
from ledgermill.operators.reports.markdown import write_markdown
from ledgermill.operators.reports.standard import write_standard_reports
from ledgermill.plans.staging import stage
from ledgermill.sources.tables import overwrite_table, overwrite_json


def run_ledger_close(
    updates: DataFrame,
    deliveries: DataFrame,
    feed_lines: DataFrame,
    output_dir: str,
    options: ReportOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Publish the ledger and its reports, and return each week's row counts by source and headline metrics.

    Outputs under ``output_dir``:

    - ``quarantine``: the rejected feed lines, each with its rejection reason
    - ``ledger``: one row per hash with its ``source``, including rows with no timestamp, which belong to no week
    - ``reports/<name>``: the four standard reports
    - ``weekly/json`` and ``weekly/markdown``: each week's executive report

    Every report is computed from the stored ledger, and every step overwrites its directory. The job is therefore
    safe to rerun after a failure at any point, or when new corrections arrive.
    """
    accepted, rejected = split_accepted_and_rejected(feed_lines)
    overwrite_table(rejected, f"{output_dir}/quarantine")
    ledger = overwrite_table(
        merge_ledger(updates, deliveries, accepted), f"{output_dir}/ledger"
    )
    write_standard_reports(ledger, f"{output_dir}/reports", options.threshold)
    weekly = _publish_weekly_reports(ledger, f"{output_dir}/weekly", options)
    return _count_weekly_rows_by_source(ledger).join(
        select_headline_metrics(weekly, ["week_start"]), "week_start"
    )


def _publish_weekly_reports(
    ledger: DataFrame, output_dir: str, options: ReportOptions
) -> DataFrame:
    """Write the weekly reports as JSON and Markdown, and return the saved reports.

    ``computed_at`` is when the metrics were computed, and ``generated_at`` is when the documents were written.
    The Markdown is rendered from the saved JSON to keep the two formats consistent.
    """
    computed = stage(
        weekly_reports(ledger, options=options).withColumnRenamed(
            "generated_at", "computed_at"
        )
    ).frame
    saved = overwrite_json(
        computed.withColumn("generated_at", run_timestamp(options.as_of)),
        f"{output_dir}/json",
    )
    write_markdown(saved, ["week_start"], f"{output_dir}/markdown", options.threshold)
    return saved


def _count_weekly_rows_by_source(ledger: DataFrame) -> DataFrame:
    counts = (
        count_if(col("source") == source).alias(f"{source}_rows")
        for source in SOURCE_PRECEDENCE
    )
    return (
        ledger.filter(has_timestamp())
        .groupBy(week_start("timestamp").alias("week_start"))
        .agg(*counts)
    )
