"""Period-over-period changes in confirmed volume, transaction count and success rate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    datediff,
    lag,
    lit,
    struct,
    when,
)

from ledgermill.functions.columns import alias_columns
from ledgermill.functions.dates import week_start
from ledgermill.functions.money import share_pct
from ledgermill.functions.rules import has_timestamp
from ledgermill.operators.kpis.families import (
    headline_metrics,
    transaction_aggregates,
    transaction_kpis,
)
from ledgermill.operators.kpis.periods import (
    CURRENT,
    PRIOR,
    Periods,
    metrics_for_role,
    has_prior_period,
)
from ledgermill.operators.kpis.source import STANDARD_COLUMNS, SourceColumns
from ledgermill.plans.joins import full_outer_join_all
from ledgermill.plans.staging import stage


def kpi_deltas(current: Column, prior: Column) -> dict[str, Column]:
    """Return delta and growth expressions for two structs of transaction KPIs; all are null if ``prior`` is null.

    KPIs are compared as published, that is, after rounding. The growth denominator is at least 1, so an increase
    from 0 to 5 is reported as 500%.
    """

    def delta(metric: str) -> Column:
        return bround(current[metric] - prior[metric], 2)

    def growth_pct(metric: str) -> Column:
        return bround(share_pct(delta(metric), F.abs(prior[metric])), 2)

    return {
        "volume_delta_usd": delta("total_volume_usd"),
        "volume_growth_pct": growth_pct("total_volume_usd"),
        "transaction_count_delta": delta("total_transactions"),
        "transaction_count_growth_pct": growth_pct("total_transactions"),
        "success_rate_delta_pp": delta("success_rate_pct"),
    }


def comparison_struct(current: Column, prior: Column) -> Column:
    """Return a struct of :func:`kpi_deltas` and both periods' transaction KPIs, or null if ``prior`` is null."""
    periods = {"current_period": current, "prior_period": prior}
    return when(
        prior.isNotNull(), struct(*alias_columns(kpi_deltas(current, prior) | periods))
    )


def fill_empty_period_kpis(kpis: Column) -> Column:
    """Fill in default transaction KPIs for a period with no rows, which a grouped aggregation omits."""
    zero = lit(0).cast("long")
    null_double = lit(None).cast("double")
    defaults = {
        "total_transactions": zero,
        "confirmed_transactions": zero,
        "success_rate_pct": lit(0.0),
        "total_volume_usd": lit(0.0),
        **{
            f"{statistic}_transaction_usd": null_double
            for statistic in ("avg", "median", "p95", "p99")
        },
    }
    return coalesce(kpis, struct(*alias_columns(defaults)))


def compute_transaction_kpi_struct(
    table: DataFrame,
    name: str,
    by: Sequence[str] = (),
    columns: SourceColumns = STANDARD_COLUMNS,
) -> DataFrame:
    """Compute each group's transaction KPIs as a single struct column."""
    kpis = transaction_kpis(table, by, columns)
    return kpis.select(*by, struct(*kpis.columns[len(by) :]).alias(name))


def previous_week_value(value: Column, by: Sequence[str]) -> Column:
    """Return ``value`` from the row whose ``week_start`` is exactly seven days earlier, or null if there is none."""
    week_window = Window.partitionBy(*by).orderBy("week_start")
    is_consecutive_week = (
        datediff("week_start", lag("week_start").over(week_window)) == 7
    )
    return when(is_consecutive_week, lag(value).over(week_window))


def period_over_period(
    current: DataFrame,
    prior: DataFrame,
    by: Sequence[str] = (),
    columns: SourceColumns = STANDARD_COLUMNS,
) -> DataFrame:
    """Compare the KPIs of two tables already filtered to their periods. A group may be missing from either."""
    periods = {"_current": current, "_prior": prior}
    joined = full_outer_join_all(
        [
            compute_transaction_kpi_struct(table, name, by, columns)
            for name, table in periods.items()
        ],
        by,
    )
    comparison = comparison_struct(
        *(fill_empty_period_kpis(col(name)) for name in periods)
    )
    return joined.select(*by, comparison.alias("_compared")).select(*by, "_compared.*")


def compare_requested_periods(
    transactions: DataFrame, requests: DataFrame
) -> DataFrame:
    """Compare the current and prior periods of every request that specifies both.

    Transactions are pre-aggregated to daily totals per chain, so overlapping periods add very little cost.
    """
    aggregates = transaction_aggregates()
    periods = Periods(requests.filter(has_prior_period()))
    facts = STANDARD_COLUMNS.facts(
        transactions.filter(periods.may_hold(col("timestamp"))), ["chain"]
    )
    daily_totals = stage(
        facts.groupBy("chain", "_day").agg(*alias_columns(aggregates)),
        first_day=F.min("_day"),
        last_day=F.max("_day"),
    )
    period_totals = (
        periods.spreader(daily_totals)(daily_totals.frame)
        .groupBy("_period")
        .agg(*(F.sum(name).alias(name) for name in aggregates))
    )
    request_metrics = (
        periods.per_request(period_totals)
        .groupBy("request_id")
        .agg(
            *(
                metrics_for_role(
                    role, struct(*alias_columns(headline_metrics()))
                ).alias(role)
                for role in (CURRENT, PRIOR)
            )
        )
    )
    output_metrics = {
        "transactions": "total_transactions",
        "volume_usd": "total_volume_usd",
        "success_rate_pct": "success_rate_pct",
    }
    return request_metrics.select(
        "request_id",
        *(
            col(role)[metric].alias(f"{role}_{label}")
            for label, metric in output_metrics.items()
            for role in (CURRENT, PRIOR)
        ),
        *alias_columns(kpi_deltas(col(CURRENT), col(PRIOR))),
    )


def compare_weeks(transactions: DataFrame, by: Sequence[str] = ("chain",)) -> DataFrame:
    """Compute each group's weekly headline metrics, with week-over-week changes where the previous week has rows."""
    group_keys = [*by, "week_start"]
    dated_transactions = transactions.filter(has_timestamp()).withColumn(
        "week_start", week_start("timestamp")
    )
    return (
        STANDARD_COLUMNS.facts(dated_transactions, group_keys)
        .groupBy(*group_keys)
        .agg(*alias_columns(transaction_aggregates()))
        .withColumn(CURRENT, struct(*alias_columns(headline_metrics())))
        .withColumn(PRIOR, previous_week_value(col(CURRENT), by))
        .select(
            *group_keys,
            *(
                f"{CURRENT}.{metric}"
                for metric in (
                    "total_transactions",
                    "total_volume_usd",
                    "success_rate_pct",
                )
            ),
            *alias_columns(kpi_deltas(col(CURRENT), col(PRIOR))),
        )
    )
