"""Map source table columns to the schema used by the KPI calculations."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ledgermill.functions.columns import alias_columns, nan_as_null
from ledgermill.functions.dates import as_timestamp, utc_date
from ledgermill.functions.rules import is_confirmed, is_failed


@dataclass(frozen=True)
class SourceColumns:
    """Column name mapping for a payment table.

    If the status column is missing, all rows are treated as confirmed. If the fee column is missing, fees are null.
    The timestamp column may be a string. The user and timestamp columns are required only by KPIs that use them.
    """

    amount: str = "amount_usd"
    fee: str = "gas_fee_usd"
    status: str = "status"
    user: str = "from_address"
    timestamp: str = "timestamp"

    def facts(self, table: DataFrame, by: Sequence[str]) -> DataFrame:
        """Select ``by`` plus ``_amount``, ``_fee``, ``_confirmed``, ``_failed``, ``_user`` and ``_day``."""
        available_cols = set(table.columns)
        fee = col(self.fee) if self.fee in available_cols else lit(None)
        columns = {
            "_amount": nan_as_null(col(self.amount).try_cast("double")),
            "_fee": nan_as_null(fee.try_cast("double")),
            "_confirmed": (
                is_confirmed(self.status)
                if self.status in available_cols
                else lit(True)
            ),
            "_failed": (
                is_failed(self.status) if self.status in available_cols else lit(False)
            ),
        }
        if self.user in available_cols:
            columns["_user"] = col(self.user)
        if self.timestamp in available_cols:
            columns["_day"] = utc_date(as_timestamp(table, self.timestamp))
        return table.select(*by, *alias_columns(columns))


STANDARD_COLUMNS = SourceColumns()
