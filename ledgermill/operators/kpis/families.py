"""The four KPI families: transactions, revenue, compliance and users.

Each KPI function returns one row per ``by`` group, or a single row if ``by`` is empty. A family is computed in two
steps: aggregations produce intermediate *measures* (columns prefixed with an underscore), and a projection derives
the rounded output *metrics* from them. ``all_kpis`` shares aggregations across families.

The families use different status filters. Transaction amounts include only confirmed rows; revenue, compliance and
user metrics include all statuses.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    count_distinct,
    count_if,
    datediff,
    expr,
    greatest,
    isnotnull,
    lit,
    median,
    rint,
    row_number,
    stack,
    struct,
    try_divide,
    when,
)

from ledgermill.functions.columns import alias_columns, coalesce_zero
from ledgermill.functions.dates import run_timestamp
from ledgermill.functions.money import (
    micros_to_dollars,
    growth_pct,
    mean_dollars,
    micros,
    money_share_pct,
    share_pct,
    sum_micros_or_zero,
)
from ledgermill.functions.rules import HIGH_VALUE_USD, is_high_value, needs_review
from ledgermill.operators.kpis.source import STANDARD_COLUMNS, SourceColumns
from ledgermill.operators.users.concentration import top_count
from ledgermill.plans.joins import full_outer_join_all
from ledgermill.plans.selection import (
    OverlappingGroups,
    money_band,
    compute_money_quantiles,
    sum_top_n,
)
from ledgermill.plans.staging import StagedFrame, stage

KPI_FAMILIES = ("transaction", "revenue", "compliance", "users")

_AMOUNT_QUANTILE_LEVELS = {"_median": 0.5, "_p95": 0.95, "_p99": 0.99}


@dataclass(frozen=True)
class Rollup:
    """Configuration for aggregating over overlapping groups.

    Rows are pre-aggregated by the ``cells`` columns and day, so only the partial aggregates are replicated per group.

    ``spreader`` receives the first pre-aggregated table, staged with the metrics ``first_day`` and ``last_day``, and
    returns a function that replicates each aggregate row for every group it belongs to. On any given day, a group
    covers one cell (one combination of ``cells`` values), or all cells if the SQL predicate ``has_all_cells`` is true.
    User metrics are computed only for groups matching the SQL predicate ``needs_users``.
    """

    cells: Sequence[str]
    spreader: Callable[[StagedFrame], Callable[[DataFrame], DataFrame]]
    has_all_cells: str
    needs_users: str = "true"


def transaction_kpis(
    table: DataFrame, by: Sequence[str] = (), columns: SourceColumns = STANDARD_COLUMNS
) -> DataFrame:
    """Compute transaction counts, the success rate, and the sum, mean and exact quantiles of confirmed amounts."""
    facts = columns.facts(table, by)
    aggregates = transaction_aggregates()
    bucket_totals = stage(_aggregate_by_amount_bucket(facts, by, aggregates)).frame
    totals = bucket_totals.groupBy(*by).agg(
        *(F.sum(name).alias(name) for name in aggregates)
    )
    return full_outer_join_all(
        [totals, _compute_amount_quantiles(facts, by, bucket_totals)], by
    ).select(*by, *alias_columns(_transaction_metrics()))


def revenue_kpis(
    table: DataFrame, by: Sequence[str] = (), columns: SourceColumns = STANDARD_COLUMNS
) -> DataFrame:
    """Compute fee revenue and the mean, peak and growth of daily volume, treating inactive days as 0.

    Week-over-week growth compares the last day with the day one week earlier, so it requires eight days of data.
    """
    aggregates = _revenue_aggregates()
    daily_totals = (
        columns.facts(table, by).groupBy(*by, "_day").agg(*alias_columns(aggregates))
    )
    return _aggregate_daily_totals(daily_totals, by, aggregates).select(
        *by, *alias_columns(_revenue_metrics())
    )


def compliance_kpis(
    table: DataFrame,
    by: Sequence[str] = (),
    columns: SourceColumns = STANDARD_COLUMNS,
    threshold: float = HIGH_VALUE_USD,
) -> DataFrame:
    """Compute metrics for high-value transactions, the subset flagged for review, and failed transactions."""
    totals = (
        columns.facts(table, by)
        .groupBy(*by)
        .agg(*alias_columns(_compliance_aggregates(threshold)))
    )
    return totals.select(*by, *alias_columns(_compliance_metrics()))


def user_kpis(
    table: DataFrame, by: Sequence[str] = (), columns: SourceColumns = STANDARD_COLUMNS
) -> DataFrame:
    """Compute per-user activity and volume, DAU over dates with data, and the top decile's volume share."""
    row_measures = {
        "_txns": isnotnull("_amount").cast("long"),
        "_user_micros": coalesce_zero(micros("_amount")),
    }
    activity = columns.facts(table, by).withColumns(row_measures)
    measure_dfs = _compute_user_measures(
        activity, _count_daily_active_users(activity, by, count_distinct), by
    )
    return full_outer_join_all(measure_dfs, by).select(
        *by, *alias_columns(_user_metrics())
    )


def all_kpis(
    table: DataFrame,
    by: Sequence[str] = (),
    columns: SourceColumns = STANDARD_COLUMNS,
    threshold: float = HIGH_VALUE_USD,
    as_of: datetime | None = None,
    *,
    amount_statistics: bool = True,
    users: bool = True,
    six_decimals: bool = False,
    rollup: Rollup | None = None,
) -> DataFrame:
    """Return one struct per KPI family, the ``period`` from the first to the last date with data, and the run time.

    All totals are computed in one table scan. The amount mean and quantiles require a second scan, and user metrics a
    third. With ``six_decimals``, sums and quantiles are rounded to micro-dollars before being rounded to cents.
    """
    daily_keys = [*(rollup.cells if rollup else by), "_day"]
    facts = columns.facts(table, daily_keys[:-1])
    aggregates = (
        transaction_aggregates()
        | _compliance_aggregates(threshold)
        | _revenue_aggregates()
    )
    metrics_by_family = {
        "transaction": headline_metrics(),
        "revenue": _revenue_metrics(),
        "compliance": _compliance_metrics(),
    }
    measure_dfs, overlap = [], None
    if amount_statistics or rollup:
        staged = stage(
            _aggregate_by_amount_bucket(facts, daily_keys, aggregates),
            first_day=F.min("_day"),
            last_day=F.max("_day"),
        )
        overlap = rollup and OverlappingGroups(daily_keys, rollup.spreader(staged))
        expand_to_groups = overlap.spread if overlap else lambda totals: totals
        sum_exprs = [F.sum(name).alias(name) for name in aggregates]
        daily_totals = (
            expand_to_groups(staged.frame.groupBy(*daily_keys).agg(*sum_exprs))
            .groupBy(*by, "_day")
            .agg(*sum_exprs)
        )
        if amount_statistics:
            # Repartition by bucket so each (group, bucket) count is shuffled from one task instead of every task.
            bucket_totals = (
                expand_to_groups(staged.frame.repartition("_band"))
                if overlap
                else staged.frame
            )
            measure_dfs.append(
                _compute_amount_quantiles(facts, by, bucket_totals, overlap)
            )
            metrics_by_family["transaction"] = _transaction_metrics()
    else:
        daily_totals = facts.groupBy(*daily_keys).agg(*alias_columns(aggregates))
    if users:
        activity = _aggregate_user_activity(facts, daily_keys)
        if overlap:
            measure_dfs += _compute_rollup_user_measures(activity, by, rollup, overlap)
        else:
            # There is one row per user and day here, so a plain count avoids the extra shuffle of a distinct count.
            measure_dfs += _compute_user_measures(
                activity, _count_daily_active_users(activity, by, F.count), by
            )
        metrics_by_family["users"] = _user_metrics()

    measures = full_outer_join_all(
        [_aggregate_daily_totals(daily_totals, by, aggregates), *measure_dfs], by
    )
    if six_decimals:
        rounded_micros = {
            name: rint(name)
            for name in measures.columns
            if name.endswith("_micros") and name not in by
        }
        rounded_quantiles = {
            name: bround(name, 6)
            for name in measures.columns
            if name in _AMOUNT_QUANTILE_LEVELS
        }
        measures = measures.withColumns(rounded_micros | rounded_quantiles)
    return measures.select(
        *by,
        struct(col("_first_day").alias("start"), col("_last_day").alias("end")).alias(
            "period"
        ),
        *(
            struct(*alias_columns(metrics)).alias(name)
            for name, metrics in metrics_by_family.items()
        ),
        run_timestamp(as_of).alias("generated_at"),
    )


def flatten_kpis(kpis: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Flatten the metric structs from :func:`all_kpis`, renaming confirmed volume to avoid a name collision."""
    flattened = kpis.select(*by, "transaction.*", *KPI_FAMILIES[1:])
    flattened = flattened.withColumnRenamed("total_volume_usd", "confirmed_volume_usd")
    return flattened.select("*", *(f"{name}.*" for name in KPI_FAMILIES[1:])).drop(
        *KPI_FAMILIES
    )


def kpis_overall_and_per_chain(
    transactions: DataFrame, threshold: float = HIGH_VALUE_USD
) -> DataFrame:
    """Compute all KPIs in one job, for the whole table (scope ``all``) and per chain (scope ``chain``)."""
    keys = ["scope", "chain"]

    def expand_to_scopes(totals: DataFrame) -> DataFrame:
        scopes = stack(lit(2), lit("all"), lit(None), lit("chain"), col("chain")).alias(
            *keys
        )
        return totals.select(scopes, *totals.drop("chain").columns)

    rollup = Rollup(
        ["chain"], lambda _: expand_to_scopes, has_all_cells="scope = 'all'"
    )
    return flatten_kpis(
        all_kpis(transactions, keys, threshold=threshold, rollup=rollup), keys
    )


def transaction_aggregates() -> dict[str, Column]:
    """Return the additive aggregate expressions required by :func:`headline_metrics`."""
    return {
        "_rows": F.count("*"),
        "_confirmed_rows": count_if("_confirmed"),
        "_confirmed_micros": sum_micros_or_zero(
            when(col("_confirmed"), col("_amount"))
        ),
    }


def headline_metrics() -> dict[str, Column]:
    """Return the transaction metrics used in period-over-period comparisons."""
    return {
        "total_transactions": coalesce_zero("_rows"),
        "confirmed_transactions": coalesce_zero("_confirmed_rows"),
        "success_rate_pct": bround(
            share_pct(coalesce_zero("_confirmed_rows"), "_rows"), 2
        ),
        "total_volume_usd": _to_rounded_dollars(coalesce_zero("_confirmed_micros")),
    }


def _compliance_aggregates(threshold: float) -> dict[str, Column]:
    high_value = is_high_value(threshold, "_amount")
    return {
        "_rows": F.count("*"),
        "_failed_rows": count_if("_failed"),
        "_high_value_rows": count_if(high_value),
        "_high_value_micros": sum_micros_or_zero(when(high_value, col("_amount"))),
        "_flagged_rows": count_if(needs_review(threshold, "_amount")),
    }


def _revenue_aggregates() -> dict[str, Column]:
    return {
        "_volume_micros": sum_micros_or_zero("_amount"),
        "_fee_micros": sum_micros_or_zero("_fee"),
    }


def _aggregate_daily_totals(
    days: DataFrame, by: Sequence[str], aggregates: dict[str, Column]
) -> DataFrame:
    """Sum the daily totals of ``aggregates`` per group and derive the revenue measures in the same aggregation."""
    days_before_last = datediff(F.max("_day").over(Window.partitionBy(*by)), "_day")

    def max_volume_where(condition: Column) -> Column:
        return F.max(when(condition, col("_volume_micros")))

    return (
        days.withColumn("_age", days_before_last)
        .groupBy(*by)
        .agg(
            *(coalesce_zero(F.sum(name)).alias(name) for name in aggregates),
            F.min("_day").alias("_first_day"),
            F.max("_day").alias("_last_day"),
            F.count("_day").alias("_active_days"),
            coalesce_zero(F.max("_age") + 1).cast("long").alias("_days"),
            F.sum(when(isnotnull("_day"), col("_volume_micros"))).alias(
                "_dated_micros"
            ),
            max_volume_where(isnotnull("_day")).alias("_peak_micros"),
            max_volume_where(col("_age") == 0).alias("_last_day_micros"),
            max_volume_where(col("_age") == 7).alias("_week_earlier_micros"),
        )
    )


def _aggregate_by_amount_bucket(
    facts: DataFrame, keys: Sequence[str], aggregates: dict[str, Column]
) -> DataFrame:
    """Aggregate by ``keys`` and amount bucket, so the result also serves as a histogram of confirmed amounts.

    Rows without a confirmed amount have a null ``_band``.
    """
    bucket = when(col("_confirmed"), money_band(micros("_amount")))
    return facts.groupBy(*keys, bucket.alias("_band")).agg(*alias_columns(aggregates))


def _compute_amount_quantiles(
    facts: DataFrame,
    by: Sequence[str],
    bucket_totals: DataFrame,
    overlap: OverlappingGroups | None = None,
) -> DataFrame:
    histogram = bucket_totals.filter(isnotnull("_band")).withColumnRenamed(
        "_rows", "_copies"
    )
    return compute_money_quantiles(
        facts.filter("_confirmed"),
        by,
        "_amount",
        _AMOUNT_QUANTILE_LEVELS,
        histogram,
        overlap,
    )


def _aggregate_user_activity(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    aggregates = {
        "_txns": F.count("_amount"),
        "_user_micros": sum_micros_or_zero("_amount"),
    }
    return stage(facts.groupBy(*keys, "_user").agg(*alias_columns(aggregates))).frame


def _count_daily_active_users(
    activity: DataFrame, by: Sequence[str], count: Callable[[str], Column]
) -> DataFrame:
    return (
        activity.filter(isnotnull("_day"))
        .groupBy(*by, "_day")
        .agg(count("_user").alias("_dau"))
    )


def _compute_rollup_user_measures(
    activity: DataFrame, by: Sequence[str], rollup: Rollup, overlap: OverlappingGroups
) -> list[DataFrame]:
    """Compute user measures for overlapping groups, shuffling activity rows only before they are replicated.

    Each user has at most one row per cell and day. These rows are repartitioned by user, then replicated per group and
    aggregated within each partition. DAU is first counted per cell, along with a deduplicated count that assigns each
    user to a single cell per day, for groups that cover all cells.
    """

    def expand_to_groups(totals: DataFrame) -> DataFrame:
        return overlap.spread(totals).filter(rollup.needs_users)

    row_num = row_number().over(
        Window.partitionBy("_user", "_day").orderBy(*rollup.cells)
    )
    dau_per_cell = (
        activity.filter(isnotnull("_day"))
        .withColumn("_user_once", when(row_num == 1, col("_user")))
        .groupBy(*overlap.cells)
        .agg(
            F.count("_user").alias("_in_cell"),
            F.count("_user_once").alias("_first_in_cell"),
        )
    )
    active_user_count = when(
        expr(rollup.has_all_cells), col("_first_in_cell")
    ).otherwise(col("_in_cell"))
    daily_active_users = (
        expand_to_groups(dau_per_cell)
        .groupBy(*by, "_day")
        .agg(F.sum(active_user_count).alias("_dau"))
    )
    return _compute_user_measures(
        expand_to_groups(activity.repartition("_user")), daily_active_users, by
    )


def _compute_user_measures(
    activity: DataFrame, daily_active_users: DataFrame, by: Sequence[str]
) -> list[DataFrame]:
    user_totals = stage(
        activity.filter(isnotnull("_user"))
        .groupBy(*by, "_user")
        .agg(F.sum("_txns").alias("_txns"), F.sum("_user_micros").alias("_user_micros"))
        .drop("_user")
    ).frame
    user_stats = user_totals.groupBy(*by).agg(
        F.count("*").alias("_users"),
        F.sum("_txns").alias("_user_txns"),
        # The exact median buffers one entry per distinct count, and n transactions yield at most sqrt(2n) of those.
        median("_txns").alias("_median_txns"),
        F.sum("_user_micros").alias("_user_micros"),
    )
    dau_stats = daily_active_users.groupBy(*by).agg(
        avg("_dau").alias("_avg_dau"), F.max("_dau").alias("_peak_dau")
    )
    return [
        user_stats,
        dau_stats,
        sum_top_n(user_totals, by, "_user_micros", top_count, "_top_micros"),
    ]


def _to_rounded_dollars(micro_dollars: Column | str) -> Column:
    return bround(micros_to_dollars(micro_dollars), 2)


def _transaction_metrics() -> dict[str, Column]:
    return headline_metrics() | {
        "avg_transaction_usd": bround(
            mean_dollars("_confirmed_micros", "value_count"), 2
        ),
        "median_transaction_usd": bround("_median", 2),
        "p95_transaction_usd": bround("_p95", 2),
        "p99_transaction_usd": bround("_p99", 2),
    }


def _revenue_metrics() -> dict[str, Column]:
    inactive_day_volume = when(col("_active_days") < col("_days"), 0.0)
    return {
        "total_fee_revenue_usd": _to_rounded_dollars("_fee_micros"),
        "total_volume_usd": _to_rounded_dollars("_volume_micros"),
        "fee_revenue_pct": bround(money_share_pct("_fee_micros", "_volume_micros"), 4),
        "avg_daily_volume_usd": bround(mean_dollars("_dated_micros", "_days"), 2),
        "peak_daily_volume_usd": _to_rounded_dollars(
            greatest("_peak_micros", inactive_day_volume)
        ),
        "wow_volume_growth_pct": bround(
            growth_pct("_last_day_micros", "_week_earlier_micros"), 2
        ),
        "days_analyzed": col("_days"),
    }


def _compliance_metrics() -> dict[str, Column]:
    return {
        "high_value_transaction_count": col("_high_value_rows"),
        "high_value_volume_usd": _to_rounded_dollars("_high_value_micros"),
        "high_value_pct_of_total": bround(share_pct("_high_value_rows", "_rows"), 3),
        "failed_transaction_count": col("_failed_rows"),
        "failed_transaction_rate_pct": bround(share_pct("_failed_rows", "_rows"), 3),
        "flagged_for_review": col("_flagged_rows"),
    }


def _user_metrics() -> dict[str, Column]:
    return {
        "total_unique_users": coalesce_zero("_users"),
        "avg_txn_per_user": bround(try_divide("_user_txns", "_users"), 2),
        "median_txn_per_user": bround("_median_txns", 2),
        "avg_volume_per_user_usd": bround(mean_dollars("_user_micros", "_users"), 2),
        "avg_dau": bround("_avg_dau", 0),
        "peak_dau": col("_peak_dau"),
        "power_users_top_10pct_volume_pct": bround(
            money_share_pct(coalesce_zero("_top_micros"), "_user_micros"), 2
        ),
    }
