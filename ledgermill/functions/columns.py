"""Helpers for building column lists and handling null and NaN values."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnan, isnotnull, lit, nanvl

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> Column:
    """Reference a column by its literal name, backtick-quoted so that dots are not parsed as field access."""
    return col("`" + name.replace("`", "``") + "`")


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Convert ``{name: expression}`` to aliased columns for ``select`` or ``agg``."""
    return [expression.alias(name) for name, expression in columns.items()]


def nan_as_null(value: ColumnOrName) -> Column:
    """Replace NaN with null. Spark would otherwise sort NaN above every number and propagate it through sums."""
    return nanvl(value, lit(None))


def is_valid_number(value: ColumnOrName) -> Column:
    """Return true if the value is neither null nor NaN, in a form that supports Parquet predicate pushdown."""
    return isnotnull(value) & ~isnan(value)


def coalesce_zero(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def coalesce_false(condition: ColumnOrName) -> Column:
    return coalesce(condition, lit(False))
