"""Live compliance tables: the review queue and the senders' risk tiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, desc, size

from ledgermill.functions.dates import month_start
from ledgermill.functions.money import sum_usd_or_zero
from ledgermill.functions.rules import needs_review, risk_tier
from ledgermill.operators.compliance.tiers import filter_high_value_payments
from ledgermill.plans.joins import lookup_join
from ledgermill.plans.staging import stage
from ledgermill.plans.top_rows import first_per_key
from ledgermill.sources.batch_table import TableSpec
from ledgermill.streaming.job import StreamJob

_HASH_KEY = ["transaction_hash"]


class ReviewAlerts(StreamJob):
    """An append-only queue with one alert per hash that is large enough to need a review, whatever its status."""

    inputs = {
        "chain_transactions": (
            "transaction_hash",
            "ingested_at",
            "from_address",
            "chain",
            "amount_usd",
        )
    }
    output_mode = "append"

    def layout(self) -> TableSpec:
        schema = "transaction_hash string, flagged_at timestamp, from_address string, chain string, amount_usd double"
        return TableSpec(schema, _HASH_KEY, month_start("flagged_at"))

    def transform(self, transactions: DataFrame) -> DataFrame:
        flagged = transactions.filter(needs_review()).withColumnRenamed(
            "ingested_at", "flagged_at"
        )
        return flagged.select(
            *_HASH_KEY, "flagged_at", "from_address", "chain", "amount_usd"
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        alerts = stage(
            first_per_key(
                batch,
                _HASH_KEY,
                ["flagged_at", desc("amount_usd"), "from_address", "chain"],
            )
        )
        # Searching the long queue for the few new hashes, rather than the reverse, leaves the queue in place.
        already_queued = lookup_join(
            self.table.read().select(_HASH_KEY), alerts, _HASH_KEY, "left_semi"
        )
        self.table.append(
            batch_id, lookup_join(alerts.frame, already_queued, _HASH_KEY, "left_anti")
        )


class SenderRisk(StreamJob):
    """The totals and risk tier of every sender of a high-value payment.

    The senders of a batch are scattered over the whole table, so rewriting their partitions would rewrite it all.
    Changed senders are appended instead, reading picks each one's latest row, and the table is compacted now and then.
    """

    inputs = {"chain_transactions": ("from_address", "chain", "status", "amount_usd")}

    def layout(self) -> TableSpec:
        schema = """
            from_address string, high_value_count long, high_value_volume_usd double, max_single_txn_usd double,
            chains_used long, risk_tier string
        """
        return TableSpec(schema, ["from_address"], resolve=self._latest)

    def transform(self, transactions: DataFrame) -> DataFrame:
        return (
            filter_high_value_payments(transactions)
            .groupBy("from_address")
            .agg(
                count("*").alias("high_value_count"),
                sum_usd_or_zero("amount_usd").alias("high_value_volume_usd"),
                F.max("amount_usd").alias("max_single_txn_usd"),
                # Streams have no distinct count. The set stays small because there are few chains.
                size(collect_set("chain")).alias("chains_used"),
            )
            .withColumn("risk_tier", risk_tier("high_value_count", "chains_used"))
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Staging reads even a repeated batch to its end, which the stream needs in order to save its state.
        self.table.append(batch_id, stage(batch).frame)

    @staticmethod
    def _latest(versions: DataFrame) -> DataFrame:
        return first_per_key(versions, ["from_address"], [desc("high_value_count")])
