"""Sums, shares and growth rates of dollar amounts.

Amounts arrive as doubles, and the last digits of a floating-point sum depend on row order.
That would make ranks, ties and rounded cents depend on how the data is partitioned. The jobs therefore sum
whole micro-dollars, stored as doubles. These sums are exact up to nine billion dollars, the limit at which a
double can still represent six decimals. Beyond that they lose precision gradually instead of overflowing.
Unlike decimal sums, they also use Spark's fast path for primitive types.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit, log1p, rint, try_divide, when

from ledgermill.functions.columns import (
    ColumnOrName,
    column,
    nan_as_null,
    coalesce_zero,
)

MICROS_PER_DOLLAR = 1_000_000.0
HALF_CENT_MICROS = 5_000.0


def micros(amount: ColumnOrName) -> Column:
    """Convert dollars to micro-dollars, with NaN as null. Amounts with more than six decimals are not rounded."""
    scaled = nan_as_null(amount) * MICROS_PER_DOLLAR
    rounded = rint(scaled)
    return when(rounded / MICROS_PER_DOLLAR == column(amount), rounded).otherwise(
        scaled
    )


def micros_to_dollars(micro_dollars: ColumnOrName) -> Column:
    return column(micro_dollars) / MICROS_PER_DOLLAR


def mean_dollars(micro_dollars: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the mean in dollars, or null if ``count`` is 0. Dividing only once keeps half cents exact."""
    return try_divide(micro_dollars, column(count) * MICROS_PER_DOLLAR)


def sum_micros_or_null(amount: ColumnOrName) -> Column:
    """Sum the amounts in micro-dollars, returning null if there are no values."""
    return F.sum(micros(amount))


def sum_micros_or_zero(amount: ColumnOrName) -> Column:
    """Sum the amounts in micro-dollars, returning 0 if there are no values."""
    return coalesce_zero(sum_micros_or_null(amount))


def sum_usd_or_zero(amount: ColumnOrName) -> Column:
    """Sum the amounts in dollars, returning 0 if there are no values."""
    return micros_to_dollars(sum_micros_or_zero(amount))


def share_pct(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, which is floored at 1 so that an empty total gives 0."""
    return 100.0 * column(part) / greatest(total, lit(1))


def money_share_pct(part_micros: ColumnOrName, total_micros: ColumnOrName) -> Column:
    """Like :func:`share_pct` for micro-dollar amounts, with the total floored at one dollar."""
    return 100.0 * column(part_micros) / greatest(total_micros, lit(MICROS_PER_DOLLAR))


def growth_pct(current: ColumnOrName, prior: ColumnOrName) -> Column:
    """Return the percentage change from ``prior``, or null if ``prior`` is null or 0."""
    return try_divide(100.0 * (column(current) - column(prior)), prior)


def log_scale(value: ColumnOrName) -> Column:
    """Return ``ln(1 + value)`` to compress heavy-tailed features. Always finite; missing and negative values give 0."""
    return log1p(least(greatest(nan_as_null(value), lit(0.0)), lit(sys.float_info.max)))
