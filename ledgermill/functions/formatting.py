"""Number formatting for reports. Rounding is half-even, and missing values are shown as ``N/A``."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, format_number, lit, replace, when

from ledgermill.functions.columns import ColumnOrName, column

MISSING = "N/A"


def number(
    value: ColumnOrName,
    decimals: int = 0,
    *,
    signed: bool = False,
    grouped: bool = True,
) -> Column:
    """Format as ``1,234.50``, or ``+1,234.50`` if ``signed``. Null values stay null."""
    text = format_number(value, decimals)
    if not grouped:
        text = replace(text, lit(","))
    return concat(when(column(value) >= 0, "+").otherwise(""), text) if signed else text


def usd(value: ColumnOrName, decimals: int = 0, *, signed: bool = False) -> Column:
    """Format as ``$1,234.50``. Any sign follows the dollar symbol: ``$-20``."""
    return coalesce(
        concat(lit("$"), number(value, decimals, signed=signed)), lit(MISSING)
    )


def percent(value: ColumnOrName, decimals: int, *, signed: bool = False) -> Column:
    """Format as ``1234.5%``, without thousands separators."""
    return coalesce(
        concat(number(value, decimals, signed=signed, grouped=False), lit("%")),
        lit(MISSING),
    )


def format_short_usd(amount: float) -> str:
    """Format a threshold for use in a label: ``$10K``, ``$2.5K`` or ``$500``."""
    return f"${amount / 1000:g}K" if amount >= 1000 else f"${amount:g}"
