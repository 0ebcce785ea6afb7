"""Gap-based sessionization of transactions per sender."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from ledgermill.functions.columns import coalesce_false, coalesce_zero
from ledgermill.functions.dates import (
    micros_between,
    timedelta_to_micros,
    time_bucket,
    week_start,
)
from ledgermill.functions.money import micros_to_dollars, micros
from ledgermill.functions.rules import has_sender, has_timestamp, is_failed
from ledgermill.sources.batch_table import TableSpec
from ledgermill.streaming.job import StreamJob


class SenderSessions(StreamJob):
    """Sessionize each sender's transactions with gaps of at most ``max_gap``. Late data can extend or merge sessions.

    Spark's ``session_window`` would require a watermark and sort all of a sender's rows in one task. Instead, rows
    are pre-aggregated into time buckets of width ``max_gap``, which cannot contain a session boundary. The number of
    partial sessions to merge is then bounded by the time range, even for skewed senders. Each batch appends the
    sessions for its own rows, and sessions that overlap or are within ``max_gap`` are merged on read.
    """

    inputs = {
        "chain_transactions": ("from_address", "timestamp", "status", "amount_usd")
    }
    output_mode = "append"
    max_gap = timedelta(minutes=30)

    def layout(self) -> TableSpec:
        schema = """
            from_address string, session_start timestamp, session_end timestamp, txn_count long, failed_count long,
            volume_micros double
        """
        return TableSpec(
            schema,
            ["from_address", "session_start"],
            week_start("session_end"),
            resolve=self._join_up,
        )

    def transform(self, transactions: DataFrame) -> DataFrame:
        """Map each transaction to a single-transaction session."""
        return transactions.filter(has_sender() & has_timestamp()).select(
            "from_address",
            col("timestamp").alias("session_start"),
            col("timestamp").alias("session_end"),
            lit(1).alias("txn_count"),
            coalesce_false(is_failed()).cast("int").alias("failed_count"),
            coalesce_zero(micros("amount_usd")).alias("volume_micros"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(
            batch_id,
            self._join_up(
                _merge_sessions(batch_df, time_bucket("session_start", self.max_gap))
            ),
        )

    def read(self) -> DataFrame:
        return (
            self.table.read()
            .withColumn("volume_usd", micros_to_dollars("volume_micros"))
            .drop("volume_micros")
        )

    def _join_up(self, sessions: DataFrame) -> DataFrame:
        sender_window = Window.partitionBy("from_address").orderBy("session_start")
        prev_max_end = F.max("session_end").over(
            sender_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = micros_between(
            prev_max_end, "session_start"
        ) > timedelta_to_micros(self.max_gap)
        return _merge_sessions(
            sessions.withColumn("follows_break", is_new_session),
            count_if("follows_break").over(sender_window),
        )


def _merge_sessions(sessions: DataFrame, group_key: Column) -> DataFrame:
    """Merge sessions that have the same sender and ``group_key``."""
    return (
        sessions.withColumn("group", group_key)
        .groupBy("from_address", "group")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *(
                F.sum(name).alias(name)
                for name in ("txn_count", "failed_count", "volume_micros")
            ),
        )
        .drop("group")
    )
