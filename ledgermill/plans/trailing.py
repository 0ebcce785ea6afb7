"""Trailing time-window totals per key, as of each event.

Spark recomputes a sliding range frame for every row, which is quadratic in the number of rows per key. Subtracting
two running sums is cheap, but one huge amount would degrade the precision of every later total. Instead, time is split
into blocks of one window length: each window is a prefix of its own block plus a suffix of the previous block, so
only rows inside the window are summed.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    first,
    last,
    lead,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from ledgermill.functions.columns import coalesce_zero
from ledgermill.functions.dates import timedelta_to_micros
from ledgermill.functions.money import sum_micros_or_zero
from ledgermill.plans.joins import join_null_safe
from ledgermill.plans.sliced_window import RowSample

_NUM_SALT_BUCKETS = 3600
_MEASURES = ("count", "micros")


def compute_trailing_totals(
    events: DataFrame,
    key: str,
    timestamp_col: str,
    amount_col: str,
    windows: Mapping[str, timedelta],
) -> DataFrame:
    """Return one row per key and timestamp, with ``count_<label>`` and ``micros_<label>`` for ``now`` and each window.

    A window includes its end and excludes its start.
    """

    def sum_by_timestamp(df: DataFrame) -> DataFrame:
        return df.groupBy(key, "_at").agg(
            count("*").alias("count_now"),
            sum_micros_or_zero(amount_col).alias("micros_now"),
        )

    events = events.select(key, unix_micros(timestamp_col).alias("_at"), amount_col)
    durations = {
        label: timedelta_to_micros(duration) for label, duration in windows.items()
    }
    is_hot = RowSample.of(events.select(key)).is_hot(key)

    # A non-hot key fits in one task, so its aggregation and its windows can share a shuffle.
    non_hot_df = _with_boundary_block_totals(
        sum_by_timestamp(events.filter(~is_hot).repartition(key)), [key], durations
    )
    hot_df = _compute_salted_totals(
        sum_by_timestamp(events.filter(is_hot)), key, durations
    )
    return (
        non_hot_df.unionByName(hot_df)
        .withColumn(timestamp_col, timestamp_micros("_at"))
        .drop("_at")
    )


def _with_boundary_block_totals(
    df: DataFrame,
    keys: Sequence[str],
    durations: Mapping[str, int],
    width: int | None = None,
    *,
    with_own: bool = True,
) -> DataFrame:
    """Sum the parts of each row's windows that fall in the window's first and last block.

    Blocks are ``width`` long. The default is the window duration, in which case those two parts cover the whole window.
    """
    key_window = Window.partitionBy(*keys).orderBy("_at")
    totals = df
    block_window = Window.partitionBy(*keys, "_block")
    prefix_window = block_window.orderBy("_at").rowsBetween(
        Window.unboundedPreceding, 0 if with_own else -1
    )
    suffix_window = block_window.orderBy(desc("_at")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    suffix_sums = struct(
        "_block",
        *(
            F.sum(f"{measure}_now").over(suffix_window).alias(measure)
            for measure in _MEASURES
        ),
    )
    for label, duration in durations.items():
        # The oldest row in a window is the one after the last expired row.
        oldest_suffix = last("_next_rest").over(
            key_window.rangeBetween(Window.unboundedPreceding, -duration)
        )
        suffix = when(
            col("_oldest._block")
            == _bucket_start(col("_at") - duration, width or duration),
            col("_oldest"),
        )
        sums = {
            f"{measure}_{label}": coalesce_zero(suffix[measure])
            + coalesce_zero(F.sum(f"{measure}_now").over(prefix_window))
            for measure in _MEASURES
        }
        totals = (
            totals.withColumn("_block", _bucket_start(col("_at"), width or duration))
            .withColumn("_rest", suffix_sums)
            .withColumn("_next_rest", lead("_rest").over(key_window))
            .withColumn(
                "_oldest", coalesce(oldest_suffix, first("_rest").over(key_window))
            )
            .withColumns(sums)
        )
    return totals.drop("_block", "_rest", "_next_rest", "_oldest")


def _compute_salted_totals(
    df: DataFrame, key: str, durations: Mapping[str, int]
) -> DataFrame:
    """Compute trailing totals for hot keys by salting short time buckets round-robin.

    Both ends of a window get the same salt. The full buckets between them come from a table of per-bucket totals,
    whose size per key is bounded by the time range.
    """
    salt_period = gcd(*durations.values())
    width = salt_period // gcd(salt_period, _NUM_SALT_BUCKETS)
    bucketed_df = df.withColumn("_cell", _bucket_start(col("_at"), width))
    salted_df = bucketed_df.withColumn("_lane", pmod("_cell", salt_period)).repartition(
        key, "_lane"
    )
    boundary_df = _with_boundary_block_totals(
        salted_df, [key, "_lane"], durations, width
    )

    buckets = bucketed_df.groupBy(key, col("_cell").alias("_at"))
    buckets = buckets.agg(
        *(F.sum(f"{measure}_now").alias(f"{measure}_now") for measure in _MEASURES)
    ).repartition(key)
    total_cols = [f"{measure}_{label}" for label in durations for measure in _MEASURES]
    interior_df = _with_boundary_block_totals(buckets, [key], durations, with_own=False)
    interior_df = interior_df.select(
        key, col("_at").alias("_cell"), struct(*total_cols).alias("_middle")
    )
    totals = {name: col(name) + col("_middle")[name] for name in total_cols}
    return (
        join_null_safe(boundary_df, interior_df, [key, "_cell"])
        .withColumns(totals)
        .drop("_cell", "_lane", "_middle")
    )


def _bucket_start(epoch_micros: Column, width: int) -> Column:
    return epoch_micros - pmod(epoch_micros, width)
