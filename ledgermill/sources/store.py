"""The persisted transaction table used by reports and ad hoc queries."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ledgermill.functions.dates import calendar_parts
from ledgermill.sources.schemas import TRANSACTION_SCHEMA, conform_to_schema
from ledgermill.sources.tables import overwrite_table

VIEW_NAME = "transactions"
DATE_COLUMNS = ("year", "month", "day")


class TransactionStore:
    """A Parquet table of canonical transactions that any later session can open by path.

    Loading does not deduplicate by hash; use ``operators.ingest.quality.get_latest_deliveries`` for that.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def load(self, batch_df: DataFrame) -> None:
        """Overwrite the table with ``batch_df``, conformed to the schema. The input must not be read from this table."""
        overwrite_table(conform_to_schema(batch_df), self._path)

    def load_by_date(self, batch_df: DataFrame) -> None:
        """Like :meth:`load`, but partition by UTC date to enable partition pruning.

        Year, month and day are recomputed from the timestamp because sources populate them in local time.
        """
        overwrite_table(
            conform_to_schema(batch_df).withColumns(calendar_parts("timestamp")),
            self._path,
            DATE_COLUMNS,
        )

    def read(self) -> DataFrame:
        return self._spark.read.schema(TRANSACTION_SCHEMA).parquet(self._path)

    def query(self, sql: str, parameters: Mapping[str, Any] | None = None) -> DataFrame:
        """Run Spark SQL against the stored table; see :func:`query_transactions`."""
        return query_transactions(self.read(), sql, parameters)


def query_transactions(
    df: DataFrame, sql: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Register ``df`` as the ``transactions`` temp view and run ``sql``, binding ``parameters`` to ``:name`` markers."""
    df.createOrReplaceTempView(VIEW_NAME)
    return df.sparkSession.sql(sql, args=dict(parameters or {}))
