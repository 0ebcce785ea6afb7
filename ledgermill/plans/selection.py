"""Exact quantiles and other order statistics for groups of any size, without a full sort.

Spark's ``percentile`` keeps every distinct value of a group in one task's memory. Instead, a first pass builds
a histogram with narrow buckets to locate the bucket containing each target rank. A second pass ranks only the
distinct values in those few buckets. Both passes aggregate before the shuffle, so very little data is shuffled.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    call_function,
    col,
    floor,
    isnotnull,
    lit,
    log1p,
    rint,
    signum,
    timestamp_micros,
    unix_micros,
    when,
)

from ledgermill.functions.columns import ColumnOrName, alias_columns, coalesce_zero
from ledgermill.functions.dates import timedelta_to_micros
from ledgermill.functions.money import mean_dollars, micros
from ledgermill.plans.joins import join_null_safe, lookup_join
from ledgermill.plans.staging import stage

# Each amount bucket is 0.2% wide: a group ranging from cents to billions has about 13,000 buckets.
_BUCKETS_PER_LOG_UNIT = 512
_TIME_BUCKET_WIDTH = timedelta(minutes=10)

RankFunction = Callable[[Column], Column]
"""Maps a group's value count to a 1-based target rank."""


@dataclass(frozen=True)
class OverlappingGroups:
    """Groups that share rows. Rows are pre-aggregated by ``cells``; ``spread`` replicates each total to its groups."""

    cells: Sequence[str]
    spread: Callable[[DataFrame], DataFrame]


def compute_money_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    amount: ColumnOrName,
    levels: Mapping[str, float],
    histogram: DataFrame | None = None,
    overlap: OverlappingGroups | None = None,
) -> DataFrame:
    """Return ``value_count`` and a linearly interpolated quantile per named level, for each group with amounts.

    Pass a ``histogram`` to skip the first pass: it holds the count of amounts per group and ``_band`` in the
    ``_copies`` column. It is required when ``overlap`` is set.
    """
    ranks: dict[str, RankFunction] = {}
    quantiles: dict[str, Column] = {}
    for name, level in levels.items():
        if not 0 <= level <= 1:
            raise ValueError(f"A quantile level must lie between 0 and 1, not {level}")
        # Integer weights avoid floating-point error when a quantile falls exactly on half a cent.
        numerator, denominator = (
            Fraction(level).limit_denominator(100_000).as_integer_ratio()
        )
        ranks[f"_below_{name}"] = _quantile_rank(numerator, denominator, round_up=False)
        ranks[f"_above_{name}"] = _quantile_rank(numerator, denominator, round_up=True)
        weight = (col("value_count") - 1) * numerator % denominator
        weighted_sum = (
            col(f"_below_{name}") * (denominator - weight)
            + col(f"_above_{name}") * weight
        )
        quantiles[name] = mean_dollars(weighted_sum, lit(denominator))

    candidates = _find_rank_candidates(
        df,
        group_cols,
        micros(amount),
        money_band,
        list(ranks.values()),
        histogram,
        overlap,
    )
    aggs = {
        name: _value_at_rank(rank_fn, col("_value")) for name, rank_fn in ranks.items()
    }
    bounds = candidates.groupBy(*group_cols).agg(
        coalesce_zero(F.max("_count")).alias("value_count"), *alias_columns(aggs)
    )
    return bounds.select(*group_cols, "value_count", *alias_columns(quantiles))


def sum_top_n(
    df: DataFrame,
    group_cols: Sequence[str],
    micro_dollars: str,
    n_fn: RankFunction,
    name: str,
) -> DataFrame:
    """Sum the ``n_fn(count)`` largest values of each group, where ``count`` is its non-zero number of values."""
    candidates = _find_rank_candidates(
        df, group_cols, -col(micro_dollars), money_band, [n_fn]
    )
    included_count = n_fn(col("_count")) - col("_count_before")
    total = -(col("_sum_before") + included_count * col("_value"))
    return candidates.groupBy(*group_cols).agg(_value_at_rank(n_fn, total).alias(name))


def find_nth_earliest(
    df: DataFrame, group_cols: Sequence[str], timestamp: str, n_col: str, name: str
) -> DataFrame:
    """Return the n-th earliest timestamp of each group that has at least n. ``n_col`` must be in ``group_cols``."""

    def target_rank(_: Column) -> Column:
        return col(n_col)

    def time_bucket(epoch_micros: Column) -> Column:
        return floor(epoch_micros / timedelta_to_micros(_TIME_BUCKET_WIDTH))

    candidates = _find_rank_candidates(
        df, group_cols, unix_micros(timestamp), time_bucket, [target_rank]
    )
    return candidates.groupBy(*group_cols).agg(
        timestamp_micros(_value_at_rank(target_rank, col("_value"))).alias(name)
    )


def _find_rank_candidates(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    bucket_fn: Callable[[Column], Column],
    ranks: Sequence[RankFunction],
    histogram: DataFrame | None = None,
    overlap: OverlappingGroups | None = None,
) -> DataFrame:
    """Return the distinct ``_value``s in buckets that contain a target rank. ``bucket_fn`` must be non-decreasing.

    Each row has the value's frequency (``_copies``), the group's ``_count``, and the ``_count_before`` and
    ``_sum_before`` of the group's smaller values. A ``histogram`` has no sums, so when one is passed, ``_sum_before``
    covers only the value's own bucket.
    """
    values = df.select(
        *(overlap.cells if overlap else keys), value.alias("_value")
    ).filter(isnotnull("_value"))
    values = values.withColumn("_band", bucket_fn(col("_value")))
    value_aggs = [
        F.count("*").alias("_copies"),
        F.sum(col("_value").cast("double")).alias("_sum"),
    ]

    group_window = Window.partitionBy(*keys)
    preceding_buckets = group_window.orderBy("_band").rowsBetween(
        Window.unboundedPreceding, -1
    )
    stats = {
        "_count": F.sum("_copies").over(group_window),
        "_count_before": coalesce_zero(F.sum("_copies").over(preceding_buckets)),
        "_sum_before": coalesce_zero(F.sum("_sum").over(preceding_buckets)),
    }
    merge_aggs = [F.sum(name).alias(name) for name in ("_copies", "_sum")]
    if histogram is None:
        buckets = values.groupBy(*keys, "_band").agg(*value_aggs).withColumns(stats)
    else:
        buckets = (
            histogram.withColumn("_sum", lit(0.0))
            .groupBy(*keys, "_band")
            .agg(*merge_aggs)
            .withColumns(stats)
        )
    targets = buckets.filter(
        array_contains(array(*map(_contains_rank, ranks)), True)
    ).select(*keys, "_band", *stats)

    preceding_values = (
        Window.partitionBy(*keys, "_band")
        .orderBy("_value")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    if overlap:
        targets = stage(targets).frame
        # Safe to broadcast: the number of distinct buckets is bounded regardless of the number of groups.
        filtered = values.join(
            broadcast(targets.select("_band").distinct()), "_band", "left_semi"
        )
        filtered = overlap.spread(
            filtered.groupBy(*overlap.cells, "_band", "_value").agg(*value_aggs)
        )
        distinct = (
            join_null_safe(filtered, targets, [*keys, "_band"])
            .groupBy(*keys, "_band", *stats, "_value")
            .agg(*merge_aggs)
        )
    else:
        # A single group has at most one target bucket per rank; with more groups, measure the size before broadcasting.
        matched = (
            lookup_join(values, targets, [*keys, "_band"])
            if keys
            else values.join(broadcast(targets), "_band")
        )
        distinct = matched.groupBy(*keys, "_band", *stats, "_value").agg(*value_aggs)
    return distinct.withColumns(
        {
            "_count_before": col("_count_before")
            + coalesce_zero(F.sum("_copies").over(preceding_values)),
            "_sum_before": col("_sum_before")
            + coalesce_zero(F.sum("_sum").over(preceding_values)),
        }
    )


def money_band(micro_dollars: Column) -> Column:
    return rint(
        signum(micro_dollars) * log1p(F.abs(micro_dollars)) * _BUCKETS_PER_LOG_UNIT
    )


def _quantile_rank(numerator: int, denominator: int, *, round_up: bool) -> RankFunction:
    """Return a rank function for the floor or ceiling of the zero-based index ``(n - 1) * numerator / denominator``."""
    ceil_offset = denominator - 1 if round_up else 0
    return (
        lambda count: call_function(
            "div", (count - 1) * numerator + ceil_offset, lit(denominator)
        )
        + 1
    )


def _contains_rank(rank: RankFunction) -> Column:
    return (rank(col("_count")) - col("_count_before")).between(1, col("_copies"))


def _value_at_rank(rank: RankFunction, value: Column) -> Column:
    """Return an aggregate expression that selects ``value`` from the candidate row containing the rank."""
    return F.max(when(_contains_rank(rank), value))
