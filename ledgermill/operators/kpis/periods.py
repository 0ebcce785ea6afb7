"""Join dated rows to the possibly overlapping periods of report requests."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    stack,
    timestamp_seconds,
    unix_date,
    when,
)

from ledgermill.plans.joins import join_null_safe, lookup_join
from ledgermill.plans.staging import StagedFrame, stage

CURRENT = "current"
PRIOR = "prior"

_PERIOD_KEYS = ("chain", "start", "end")
_SECONDS_PER_DAY = 86_400


def has_prior_period() -> Column:
    """Return true for requests with both ``prior_start`` and ``prior_end`` set."""
    return isnotnull("prior_start") & isnotnull("prior_end")


def explode_request_periods(requests: DataFrame) -> DataFrame:
    """Unpivot each request into two rows, one per ``role``, with the period's ``start`` and ``end``."""
    stacked = stack(
        lit(2),
        lit(CURRENT),
        "current_start",
        "current_end",
        lit(PRIOR),
        "prior_start",
        "prior_end",
    )
    return requests.select("request_id", "chain", stacked.alias("role", "start", "end"))


def metrics_for_role(role: str, metrics: Column) -> Column:
    """Return an aggregate that selects ``metrics`` from a request's ``role`` period, or null if it has no row."""
    return first(when(col("role") == role, metrics), ignorenulls=True)


class Periods:
    """Deduplicated request periods, keyed by ``_period`` so that each is computed only once.

    Start and end dates are inclusive. A period with a null chain covers all chains.
    """

    def __init__(self, requests: DataFrame):
        self._requested = explode_request_periods(requests)
        distinct_periods = self._requested.filter(col("start") <= col("end")).groupBy(
            *_PERIOD_KEYS
        )
        distinct_periods = distinct_periods.agg(
            bool_or(col("role") == CURRENT).alias("_is_current")
        )
        self._periods = stage(
            distinct_periods.withColumn("_period", monotonically_increasing_id()),
            first_day=unix_date(F.min("start")),
            day_after=unix_date(F.max("end")) + 1,
        )

    def may_hold(self, timestamp: Column) -> Column:
        """Return a pushdown predicate that lets a scan skip rows before or after all periods."""
        start, end = (
            timestamp_seconds(lit((day or 0) * _SECONDS_PER_DAY))
            for day in self._periods.metrics.values()
        )
        return (timestamp >= start) & (timestamp < end)

    def spreader(self, daily_totals: StagedFrame) -> Callable[[DataFrame], DataFrame]:
        """Return a function that replicates totals keyed by ``chain`` and ``_day`` for every matching period.

        Periods are exploded to one row per day, which turns the range join into an equi-join. They are first clipped
        to the data's date range, given by the ``first_day`` and ``last_day`` metrics.
        """
        first_day, last_day = (
            lit(daily_totals.metrics[name]).cast("date")
            for name in ("first_day", "last_day")
        )
        period_days = stage(
            self._periods.frame.filter(
                (col("start") <= last_day) & (col("end") >= first_day)
            )
            .withColumn(
                "_day",
                explode(sequence(greatest("start", first_day), least("end", last_day))),
            )
            .select(
                "_period", "_is_current", col("chain").alias("_wanted_chain"), "_day"
            )
        )
        matches_chain = isnull("_wanted_chain") | (col("_wanted_chain") == col("chain"))
        return lambda totals: lookup_join(totals, period_days, ["_day"]).filter(
            matches_chain
        )

    def per_request(self, results: DataFrame) -> DataFrame:
        """Return one row per ``request_id`` and ``role`` with its period's result, or nulls if there is none."""
        with_period_id = join_null_safe(
            self._requested, self._periods.frame, _PERIOD_KEYS, "left"
        )
        return with_period_id.select("request_id", "role", "_period").join(
            results, "_period", "left"
        )
