"""Skew-tolerant window functions for partitions that are too large for one task.

A plain window sends all rows of a key to one task, and an unpartitioned window sends the whole table there.
This module splits a hot key's rows into contiguous slices in the window's sort order. Each slice is windowed
independently, and a small table of per-slice aggregates carries over the state of the preceding slices. The results
are exact: sampling only determines the slice boundaries, and therefore how evenly the work is balanced.

The input is read more than once, so it must come from a deterministic plan.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    flatten,
    get,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    reverse,
    sort_array,
    struct,
    when,
)

from ledgermill.functions.columns import ColumnOrName, column, alias_columns
from ledgermill.plans.joins import join_null_safe
from ledgermill.plans.range_buckets import RangeBuckets
from ledgermill.plans.staging import get_shuffle_partitions, stage

SLICES_PER_TASK = 8
SAMPLE_ROWS_PER_SLICE = 8
MIN_ROWS_PER_SLICE = 500
# Bounds the sample, the boundary list and every broadcast table of slice aggregates, regardless of input size.
MAX_SLICES = 32_768


@dataclass(frozen=True)
class RowSample:
    """A sample of a few rows per slice, used to choose slice boundaries."""

    table: pa.Table
    row_count: int
    slices: int

    @classmethod
    def of(
        cls, df: DataFrame, row_count: int | None = None, min_tasks: int = 1
    ) -> "RowSample":
        """Sample all columns of ``df``. Pass ``row_count``, if it is known, to save a scan.

        Set ``min_tasks`` to get finer slices when the data will use more tasks than the session's shuffle partitions.
        """
        row_count = df.count() if row_count is None else row_count
        num_tasks = max(get_shuffle_partitions(df.sparkSession), min_tasks)
        num_slices = min(
            SLICES_PER_TASK * num_tasks, MAX_SLICES, row_count // MIN_ROWS_PER_SLICE + 1
        )
        fraction = min(1.0, num_slices * SAMPLE_ROWS_PER_SLICE / max(row_count, 1))
        # Repartition first, or each of a large table's many input splits would send its own result to the driver.
        table = df.sample(fraction=fraction, seed=0).repartition(1).toArrow()
        return cls(table, row_count, max(1, min(num_slices, table.num_rows)))

    def cuts(self, order: Sequence[str]) -> list[dict]:
        """Return slice boundaries: evenly spaced rows of the sample in ascending order, nulls first."""
        sorted_table = self.table.sort_by(
            [(name, "ascending") for name in order], null_placement="at_start"
        )
        indices = [
            i * sorted_table.num_rows // self.slices for i in range(1, self.slices)
        ]
        return sorted_table.take(pa.array(indices, pa.int64())).to_pylist()

    def hot_values(self, key: str) -> set:
        """Return the values of ``key`` that span at least one full slice."""
        return {
            value
            for value, count in Counter(
                boundary[key] for boundary in self.cuts([key])
            ).items()
            if count > 1
        }

    def is_hot(self, key: str) -> Column:
        """Return a non-null predicate for whether a row's key is one of the :meth:`hot_values`."""
        hot_keys = self.hot_values(key)
        in_hot_keys = col(key).isin(sorted(hot_keys - {None}))
        return (
            isnull(key) | in_hot_keys
            if None in hot_keys
            else isnotnull(key) & in_hot_keys
        )

    def has_crowded_copies(self) -> bool:
        """Return True if duplicates of a single row would fill more than two slices."""
        duplicate_counts = self.table.group_by(self.table.column_names).aggregate(
            [([], "count_all")]
        )["count_all"]
        return (
            max(duplicate_counts.to_pylist(), default=0)
            > 2 * self.table.num_rows / self.slices
        )


def prepare_for_slicing(
    df: DataFrame, row_count: int | None = None
) -> tuple[DataFrame, RowSample]:
    """Sample a DataFrame that may contain duplicates, and return the DataFrame to slice along with its sample.

    A boundary cannot separate identical rows. If one row is heavily duplicated, every row gets a unique ID as a
    tiebreaker, and the result is checkpointed to keep the IDs stable.
    """
    sample = RowSample.of(df, row_count)
    if not sample.has_crowded_copies():
        return df, sample
    staged = stage(df.withColumn("_copy", monotonically_increasing_id()))
    return staged.frame, RowSample.of(staged.frame, staged.row_count)


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over a key's rows, up to and including the current row. Nulls are ignored."""

    value: Column
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(
        column(value), F.sum, lambda acc, x: coalesce(acc + x, acc, x)
    )


def running_min(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(column(value), F.min, least)


def running_max(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(column(value), F.max, greatest)


def row_number() -> RunningAggregate:
    return running_sum(lit(1))


class SlicedWindow:
    """``Window.partitionBy(key).orderBy(*order)`` over ``df``, with hot keys distributed across many tasks.

    The order is ascending with nulls first. Ties are broken by the sample's other columns and then by
    ``then_by``, which may name columns that are added later. Without a key, all rows form one partition.
    The sample may come from a cheaper DataFrame with a similar distribution, such as the input of an
    aggregation. ``hot_rows`` is a cheaper DataFrame containing all rows of the hot keys, used for slice aggregates.

    Methods that take a ``target_df`` add their columns to it. It must have the same rows as ``df``, but may have
    extra columns.
    """

    def __init__(
        self,
        df: DataFrame,
        sample: RowSample,
        key: str | None,
        order: Sequence[str],
        then_by: Sequence[str] = (),
        hot_rows: DataFrame | None = None,
    ):
        self._rows = df
        self._with_hot_keys = df if hot_rows is None else hot_rows
        self._keys = [key] if key else []
        sort_cols = list(
            dict.fromkeys([*self._keys, *order, *sample.table.column_names])
        )
        self._order = sort_cols[len(self._keys) :]
        self._then_by = list(then_by)
        self._slice = "_".join(["_slice", *self._keys, order[0]])
        self._slice_keys = [*self._keys, self._slice]

        self._is_hot = sample.is_hot(key) if key else lit(True)
        boundaries = sample.cuts(sort_cols)
        if key:
            hot_keys = sample.hot_values(key)
            boundaries = [
                boundary for boundary in boundaries if boundary[key] in hot_keys
            ]
        self._position = when(self._is_hot, struct(*sort_cols))
        self._buckets = RangeBuckets(
            df.sparkSession, boundaries, df.select(sort_cols).schema
        )

        self._within_slice = Window.partitionBy(*self._slice_keys).orderBy(
            *self._order, *then_by
        )
        self._across_slices = Window.partitionBy(*self._keys).orderBy(self._slice)

    @property
    def sort_columns(self) -> list[str]:
        """Columns that sort a result by key and then in the window's order."""
        return [*self._slice_keys, *self._order, *self._then_by]

    def in_sorted_layout(self, target_df: DataFrame) -> DataFrame:
        """Repartition by range, so that this window and a sort by ``sort_columns`` share one shuffle."""
        return self._sliced(target_df).repartitionByRange(*self._slice_keys)

    def running(
        self, target_df: DataFrame | None = None, /, **aggs: RunningAggregate
    ) -> DataFrame:
        """Add one column for each running aggregate."""
        running_window = self._within_slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        preceding_slices = self._across_slices.rowsBetween(
            Window.unboundedPreceding, -1
        )
        slice_aggs = {name: agg.aggregate(agg.value) for name, agg in aggs.items()}
        carry_cols = {
            f"_carried_{name}": agg.aggregate(name).over(preceding_slices)
            for name, agg in aggs.items()
        }

        slice_totals = self._hot_rows.groupBy(*self._slice_keys).agg(
            *alias_columns(slice_aggs)
        )
        partial_df = self._sliced(target_df).withColumns(
            {name: expr.over(running_window) for name, expr in slice_aggs.items()}
        )
        combined_cols = {
            name: agg.combine(col(f"_carried_{name}"), col(name))
            for name, agg in aggs.items()
        }
        return (
            self._with_slice_figures(partial_df, slice_totals, carry_cols)
            .withColumns(combined_cols)
            .drop(*carry_cols)
        )

    def previous(
        self,
        target_df: DataFrame | None = None,
        /,
        *,
        value: str,
        depth: int,
        name: str,
    ) -> DataFrame:
        """Add an array of ``value`` from the ``depth`` preceding rows, nearest first, padded with nulls."""
        descending_window = Window.partitionBy(*self._slice_keys).orderBy(
            *map(desc, self._order)
        )
        slice_tails = (
            self._hot_rows.withColumn("_place", F.row_number().over(descending_window))
            .filter(col("_place") <= depth)
            .groupBy(*self._slice_keys)
            .agg(
                sort_array(collect_list(struct("_place", value)))[value].alias("_tail")
            )
        )
        preceding_tails = collect_list("_tail").over(
            self._across_slices.rowsBetween(-depth, -1)
        )
        carry_cols = {"_carried": F.slice(flatten(reverse(preceding_tails)), 1, depth)}

        lags = {
            f"_lag_{offset}": lag(value, offset).over(self._within_slice)
            for offset in range(1, depth + 1)
        }
        partial_df = self._sliced(target_df).withColumns(
            {"_row": F.row_number().over(self._within_slice), **lags}
        )
        lagged_values = [
            when(col("_row") > offset, col(lag_col)).otherwise(
                get("_carried", offset - col("_row"))
            )
            for offset, lag_col in enumerate(lags, start=1)
        ]
        joined_df = self._with_slice_figures(partial_df, slice_tails, carry_cols)
        return joined_df.withColumn(name, array(*lagged_values)).drop(
            "_row", *carry_cols, *lags
        )

    def _sliced(self, df: DataFrame | None = None) -> DataFrame:
        """Add the slice index: the number of boundaries at or before the row, or 0 if its key is not hot.

        An existing slice column is reused, which lets chained methods share one shuffle and one sort.
        """
        df = self._rows if df is None else df
        return (
            df
            if self._slice in df.columns
            else self._buckets.assign(df, self._position, self._slice)
        )

    @cached_property
    def _hot_rows(self) -> DataFrame:
        return self._sliced(self._with_hot_keys.filter(self._is_hot))

    def _with_slice_figures(
        self, df: DataFrame, slices_df: DataFrame, slice_cols: dict[str, Column]
    ) -> DataFrame:
        """Broadcast-join per-slice values: under ``2 * MAX_SLICES`` rows, as each hot key has at least two boundaries."""
        per_slice_df = slices_df.select(*self._slice_keys, *alias_columns(slice_cols))
        return join_null_safe(df, broadcast(per_slice_df), self._slice_keys, "left")
