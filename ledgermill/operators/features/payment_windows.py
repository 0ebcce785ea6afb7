"""Cumulative, rolling and ranking window metrics for confirmed payments.

Senders are heavily skewed (one exchange wallet can send a third of all payments), so every window is a
``SlicedWindow``. Time order is timestamp, then hash, then amount. Payments without a sender form a single group.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, get, lit

from ledgermill.functions.columns import (
    is_valid_number,
    alias_columns,
    nan_as_null,
    coalesce_zero,
)
from ledgermill.functions.dates import utc_date
from ledgermill.functions.money import micros_to_dollars, mean_dollars, micros
from ledgermill.functions.rules import has_sender, is_confirmed
from ledgermill.plans.sliced_window import (
    SlicedWindow,
    row_number,
    running_sum,
    prepare_for_slicing,
)
from ledgermill.plans.staging import stage_as_table
from ledgermill.plans.tiles import AmountTiles
from ledgermill.plans.top_rows import top_n_per_key

MOVING_AVERAGE_PAYMENTS = 7
TIME_ORDER = ("timestamp", "transaction_hash", "amount_usd")

_AMOUNT_DESC_ORDER = ("smallness", *TIME_ORDER)
_PAYMENT_COLUMNS = ("from_address", "transaction_hash", "timestamp", "amount_usd")


class PaymentWindows:
    """Window metrics over a table's confirmed payments, with one sample shared by all window orderings."""

    def __init__(self, transactions: DataFrame):
        amount = nan_as_null("amount_usd")
        amount_desc_nulls_last = coalesce(0.0 - amount, lit(float("inf")))
        payments = transactions.filter(is_confirmed()).withColumns(
            {"amount_usd": amount, "smallness": amount_desc_nulls_last}
        )
        self._quartiles = AmountTiles(payments, "amount_usd", 4)
        self._payments, self._sample = prepare_for_slicing(
            payments.select(*_PAYMENT_COLUMNS, "smallness"), self._quartiles.row_count
        )

    def all_metrics(self) -> DataFrame:
        """Compute all window metrics for every payment, sorted by sender and time, in two full shuffles.

        Each window uses the previous window's result as a tiebreaker, so duplicate payments are ordered
        consistently across all columns. The few rows that are read repeatedly are staged in a single pass.
        """
        is_reused = self._sample.is_hot("from_address") | self._quartiles.is_undecided
        staged_rows = stage_as_table(self._payments.filter(is_reused)).frame
        by_time = self._per_sender(
            TIME_ORDER, then_by=["txn_rank_by_amount"], hot_rows=staged_rows
        )
        by_amount = self._per_sender(
            _AMOUNT_DESC_ORDER, then_by=["amount_quartile"], hot_rows=staged_rows
        )
        ranked = by_amount.running(
            self._with_quartile(staged_rows), txn_rank_by_amount=row_number()
        )
        rows = self._with_running_total(by_time, by_time.in_sorted_layout(ranked))
        return (
            self._with_recent_figures(by_time, rows)
            .orderBy(*by_time.sort_columns)
            .select(
                "from_address",
                utc_date("timestamp").alias("trade_date"),
                "amount_usd",
                "running_total_usd",
                "rolling_7d_avg_usd",
                "txn_rank_by_amount",
                "prev_txn_usd",
                "amount_delta_usd",
                "amount_quartile",
            )
        )

    def running_total(self) -> DataFrame:
        """Return the sender's cumulative volume at each payment; null until the first non-null amount."""
        return self._with_running_total(self._by_time).select(
            *_PAYMENT_COLUMNS, "running_total_usd"
        )

    def moving_average(self) -> DataFrame:
        """Return the mean of each payment and the sender's previous six. The window spans seven rows, not days."""
        return self._with_recent_figures(self._by_time).select(
            *_PAYMENT_COLUMNS, "rolling_7d_avg_usd"
        )

    def amount_delta(self) -> DataFrame:
        """Return the sender's previous amount and the difference from it for each payment."""
        return self._with_recent_figures(self._by_time).select(
            *_PAYMENT_COLUMNS, "prev_txn_usd", "amount_delta_usd"
        )

    def rank_by_amount(self) -> DataFrame:
        """Rank each sender's payments by descending amount, breaking ties by time order."""
        ranked = self._per_sender(_AMOUNT_DESC_ORDER).running(
            txn_rank_by_amount=row_number()
        )
        return ranked.select(*_PAYMENT_COLUMNS, "txn_rank_by_amount")

    def amount_quartiles(self) -> DataFrame:
        """Return each payment's amount quartile across all senders."""
        return self._with_quartile(self._payments).select(
            *_PAYMENT_COLUMNS, "amount_quartile"
        )

    def _per_sender(
        self,
        order_by: Sequence[str],
        then_by: Sequence[str] = (),
        hot_rows: DataFrame | None = None,
    ) -> SlicedWindow:
        return SlicedWindow(
            self._payments, self._sample, "from_address", order_by, then_by, hot_rows
        )

    @cached_property
    def _by_time(self) -> SlicedWindow:
        return self._per_sender(TIME_ORDER)

    def _with_quartile(self, candidate_rows: DataFrame) -> DataFrame:
        order_by = ("amount_usd", "timestamp", "transaction_hash", "from_address")
        boundary_window = SlicedWindow(
            candidate_rows.filter(self._quartiles.is_undecided),
            self._sample,
            None,
            order_by,
        )
        return self._quartiles.assign(
            self._payments, boundary_window, "amount_quartile"
        )

    @staticmethod
    def _with_running_total(
        by_time: SlicedWindow, rows: DataFrame | None = None
    ) -> DataFrame:
        running_totals = by_time.running(
            rows, running_micros=running_sum(micros("amount_usd"))
        )
        return running_totals.withColumn(
            "running_total_usd", micros_to_dollars("running_micros")
        )

    @staticmethod
    def _with_recent_figures(
        by_time: SlicedWindow, rows: DataFrame | None = None
    ) -> DataFrame:
        lag_count = MOVING_AVERAGE_PAYMENTS - 1
        lagged_amounts = [get("earlier", index) for index in range(lag_count)]
        window_amounts = [col("amount_usd"), *lagged_amounts]
        non_null_count = sum(
            amount.isNotNull().cast("int") for amount in window_amounts
        )
        metrics = {
            "rolling_7d_avg_usd": mean_dollars(
                sum(coalesce_zero(micros(amount)) for amount in window_amounts),
                non_null_count,
            ),
            "prev_txn_usd": lagged_amounts[0],
            "amount_delta_usd": col("amount_usd") - lagged_amounts[0],
        }
        return by_time.previous(
            rows, value="amount_usd", depth=lag_count, name="earlier"
        ).select("*", *alias_columns(metrics))


def window_metrics(transactions: DataFrame) -> DataFrame:
    """See :meth:`PaymentWindows.all_metrics`."""
    return PaymentWindows(transactions).all_metrics()


def get_top_payments_per_sender(transactions: DataFrame, count: int = 3) -> DataFrame:
    """Return each sender's ``count`` largest confirmed payments, breaking ties by earliest time, then lowest hash."""
    payments = transactions.filter(
        is_confirmed() & has_sender() & is_valid_number("amount_usd")
    )
    order_by = [desc("amount_usd"), "timestamp", "transaction_hash"]
    top_payments = top_n_per_key(
        payments, ["from_address"], order_by, count, "txn_rank_by_amount"
    )
    return top_payments.select(
        "from_address",
        "txn_rank_by_amount",
        "transaction_hash",
        "timestamp",
        "amount_usd",
    )
