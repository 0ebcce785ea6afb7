"""Aggregate tables updated incrementally from transaction batches, so reports never rescan the full history.

``apply`` matches the ``foreachBatch`` signature, so either a scheduler or a streaming query can call it. The
batch ID makes it idempotent, so a batch can safely be replayed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgermill.functions.money import micros_to_dollars
from ledgermill.operators.revenue.daily import (
    DAILY_CHAIN_KEYS,
    aggregate_daily_totals,
    convert_totals_to_dollars,
)
from ledgermill.operators.users.cohorts import (
    aggregate_cohort_totals,
    aggregate_sender_totals,
)
from ledgermill.sources.batch_table import BatchTable, TableSpec


class DailyVolumeTable:
    """Confirmed volume and fees per day and chain. Each batch rewrites only the affected date partitions."""

    def __init__(self, spark: SparkSession, path: str):
        schema = """
            trade_date date, chain string, txn_count long, priced_count long, volume_micros double, fee_micros double
        """
        self.table = BatchTable(
            spark, path, TableSpec(schema, DAILY_CHAIN_KEYS, col("trade_date"))
        )

    def apply(self, transactions: DataFrame, batch_id: int | str) -> None:
        self.table.merge(
            batch_id, aggregate_daily_totals(transactions), combine=self._add_up
        )

    def read(self) -> DataFrame:
        return convert_totals_to_dollars(self.table.read())

    @staticmethod
    def _add_up(totals: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name) for name in totals.drop(*DAILY_CHAIN_KEYS).columns
        )
        return totals.groupBy(*DAILY_CHAIN_KEYS).agg(*sum_exprs)


class SenderLifetimeTable:
    """Cohort date, count and volume of confirmed payments per sender. Late data can move the cohort date earlier."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "from_address string, cohort_date date, txn_count long, volume_micros double"
        self.table = BatchTable(
            spark, path, TableSpec(schema, ["from_address"], resolve=self._add_up)
        )

    def apply(self, transactions: DataFrame, batch_id: int | str) -> None:
        self.table.append(batch_id, aggregate_sender_totals(transactions))

    def cohorts(self) -> DataFrame:
        """Return the user count, payment count and volume per cohort date."""
        return aggregate_cohort_totals(self.table.read()).select(
            "cohort_date",
            "new_users",
            "total_txns",
            micros_to_dollars("volume_micros").alias("cohort_volume_usd"),
        )

    @staticmethod
    def _add_up(totals: DataFrame) -> DataFrame:
        return totals.groupBy("from_address").agg(
            F.min("cohort_date").alias("cohort_date"),
            F.sum("txn_count").alias("txn_count"),
            F.sum("volume_micros").alias("volume_micros"),
        )
