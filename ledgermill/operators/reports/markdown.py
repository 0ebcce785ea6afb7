"""Render reports as Markdown documents. Rendering is a column expression, so reports render in parallel."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    convert_timezone,
    current_timezone,
    date_format,
    format_string,
    lit,
    when,
)

from ledgermill.functions.formatting import number, percent, format_short_usd, usd
from ledgermill.functions.rules import HIGH_VALUE_USD
from ledgermill.plans.staging import stage
from ledgermill.sources.folders import Folder

# Templates for the document header and the header of each two-column table.
DOCUMENT_HEADER_TEMPLATE = "# %s\n**Generated:** %s  |  **Author:** %s\n**Period:** %s → %s\n\n## Executive Summary\n- %s"
TABLE_HEADER_TEMPLATE = "## {heading}\n| Metric | {value_heading} |\n|--------|-------|"


def markdown(threshold: float = HIGH_VALUE_USD) -> Column:
    """Render a report row as Markdown. The comparison table is included only if the report has a comparison."""
    utc_time = convert_timezone(
        current_timezone(), lit("UTC"), col("generated_at").cast("timestamp_ntz")
    )
    header = format_string(
        DOCUMENT_HEADER_TEMPLATE,
        "title",
        date_format(utc_time, "yyyy-MM-dd'T'HH:mm:ss"),
        "author",
        col("period.start").cast("string"),
        col("period.end").cast("string"),
        array_join("narrative", "\n- "),
    )
    tables = (
        _render_transaction_table(),
        _render_revenue_table(),
        _render_compliance_table(threshold),
        _render_comparison_table(),
    )
    return concat_ws("\n\n", header, *tables)


def write_markdown(
    reports: DataFrame,
    keys: Sequence[str],
    path: str,
    threshold: float = HIGH_VALUE_USD,
) -> DataFrame:
    """Write one file per report, partitioned by ``keys``, and return the documents read back from ``path``."""
    spark = reports.sparkSession
    Folder(spark, path).check_replaceable()
    staged = stage(reports.select(markdown(threshold).alias("value"), *keys))
    documents = staged.frame
    documents.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy(*keys).text(path)
    if staged.row_count:
        documents = spark.read.schema(documents.schema).text(path, wholetext=True)
    return documents.select(*keys, col("value").alias("markdown"))


def _render_table(
    heading: str, rows: Mapping[str, Column], value_heading: str = "Value"
) -> Column:
    lines = (
        format_string("| %s | %s |", lit(label), value) for label, value in rows.items()
    )
    return concat_ws(
        "\n",
        lit(TABLE_HEADER_TEMPLATE.format(heading=heading, value_heading=value_heading)),
        *lines,
    )


def _render_transaction_table() -> Column:
    kpis = col("kpis.transaction")
    rows = {
        "Total Transactions": number(kpis["total_transactions"]),
        "Success Rate": percent(kpis["success_rate_pct"], 1),
        "Total Volume (USD)": usd(kpis["total_volume_usd"], 2),
        "Avg Transaction (USD)": usd(kpis["avg_transaction_usd"], 2),
        "P99 Transaction (USD)": usd(kpis["p99_transaction_usd"], 2),
    }
    return _render_table("Transaction KPIs", rows)


def _render_revenue_table() -> Column:
    kpis = col("kpis.revenue")
    # WoW growth within a period needs at least eight days of data, so shorter periods use period-over-period growth.
    fallback_growth = when(
        kpis["days_analyzed"] <= 7, col("period_over_period.volume_growth_pct")
    )
    rows = {
        "Fee Revenue (USD)": usd(kpis["total_fee_revenue_usd"], 2),
        "Fee Rate": percent(kpis["fee_revenue_pct"], 4),
        "Avg Daily Volume (USD)": usd(kpis["avg_daily_volume_usd"], 2),
        "WoW Volume Growth": percent(
            coalesce(kpis["wow_volume_growth_pct"], fallback_growth), 2
        ),
    }
    return _render_table("Revenue KPIs", rows)


def _render_compliance_table(threshold: float) -> Column:
    kpis = col("kpis.compliance")
    rows = {
        f"High-Value Txns (≥{format_short_usd(threshold)})": number(
            kpis["high_value_transaction_count"]
        ),
        "High-Value Volume (USD)": usd(kpis["high_value_volume_usd"], 2),
        "Flagged for Review": number(kpis["flagged_for_review"]),
        "Failed Tx Rate": percent(kpis["failed_transaction_rate_pct"], 3),
    }
    return _render_table("Compliance KPIs", rows)


def _render_comparison_table() -> Column:
    comparison = col("period_over_period")

    def format_with_growth(delta: Column, growth_field: str) -> Column:
        return format_string(
            "%s (%s)", delta, percent(comparison[growth_field], 1, signed=True)
        )

    volume_delta = usd(comparison["volume_delta_usd"], 2, signed=True)
    count_delta = number(comparison["transaction_count_delta"], signed=True)
    rows = {
        "Volume": format_with_growth(volume_delta, "volume_growth_pct"),
        "Transaction Count": format_with_growth(
            count_delta, "transaction_count_growth_pct"
        ),
        "Success Rate": format_string(
            "%s pp", number(comparison["success_rate_delta_pp"], 2, signed=True)
        ),
    }
    return when(
        comparison.isNotNull(),
        _render_table("Period-over-Period", rows, value_heading="Delta"),
    )
