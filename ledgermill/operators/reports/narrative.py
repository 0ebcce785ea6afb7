"""Generate the sentences of a report's executive summary."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    format_string,
    isnotnull,
    lit,
    posexplode,
    when,
)

from ledgermill.functions.formatting import number, percent, format_short_usd, usd

# Summary sentence templates. Each %s takes a preformatted value.
VOLUME_TEMPLATE = (
    "Total transaction volume reached %s with %s transactions (%s success rate)."
)
FEE_TEMPLATE = "Fee revenue totaled %s (%s of volume)."
HIGH_VALUE_TEMPLATE = (
    "%s high-value transactions (≥%s) totaling %s — %s flagged for compliance review."
)
GROWTH_TEMPLATE = "WoW volume %s %s (%s)."


def narrative(threshold: float) -> Column:
    """Build an array of two to four sentences from a report's ``kpis`` and ``period_over_period`` columns."""
    return array_compact(_render_sentences(threshold))


def explode_summary_sentences(
    reports: DataFrame, keys: Sequence[str], threshold: float
) -> DataFrame:
    """Return one row per sentence. ``sentence_no`` is fixed per topic, even when an earlier sentence is omitted."""
    return (
        reports.select(
            *keys, posexplode(_render_sentences(threshold)).alias("index", "sentence")
        )
        .filter(isnotnull("sentence"))
        .select(*keys, (col("index") + 1).alias("sentence_no"), "sentence")
    )


def _render_sentences(threshold: float) -> Column:
    volume = format_string(
        VOLUME_TEMPLATE,
        usd("kpis.revenue.total_volume_usd"),
        number("kpis.transaction.total_transactions"),
        percent("kpis.transaction.success_rate_pct", 1),
    )
    fees = format_string(
        FEE_TEMPLATE,
        usd("kpis.revenue.total_fee_revenue_usd"),
        percent("kpis.revenue.fee_revenue_pct", 3),
    )
    high_value_count = col("kpis.compliance.high_value_transaction_count")
    high_value = format_string(
        HIGH_VALUE_TEMPLATE,
        number(high_value_count),
        lit(format_short_usd(threshold)),
        usd("kpis.compliance.high_value_volume_usd"),
        number("kpis.compliance.flagged_for_review", grouped=False),
    )
    growth_pct = col("period_over_period.volume_growth_pct")
    growth = format_string(
        GROWTH_TEMPLATE,
        when(growth_pct < 0, "down").otherwise("up"),
        percent(F.abs(growth_pct), 1),
        usd("period_over_period.volume_delta_usd", signed=True),
    )
    return array(
        volume,
        fees,
        when(high_value_count > 0, high_value),
        when(growth_pct.isNotNull(), growth),
    )
