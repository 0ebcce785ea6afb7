"""Apply the change log to transactions and report the resulting restatements of published metrics."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, isnotnull, isnull, lit, when

from ledgermill.functions.columns import coalesce_false
from ledgermill.functions.dates import utc_date
from ledgermill.functions.money import (
    HALF_CENT_MICROS,
    micros_to_dollars,
    sum_micros_or_zero,
)
from ledgermill.functions.rules import is_confirmed
from ledgermill.plans.joins import lookup_join
from ledgermill.plans.staging import stage
from ledgermill.plans.top_rows import first_per_key
from ledgermill.sources.batch_table import BatchTable, TableSpec
from ledgermill.sources.schemas import PAYMENT_SCHEMA, TABLE_SCHEMAS, conform_to_schema

_UPDATE_SCHEMA = TABLE_SCHEMAS["txn_updates"]


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per hash, by ``updated_at`` and then ``update_id``. Nulls rank last."""
    return first_per_key(
        updates, ["transaction_hash"], [desc("updated_at"), desc("update_id")]
    )


class CorrectedTransactions:
    """A merge-on-read transaction table with idempotent, order-independent upserts keyed by hash.

    Each row records its source update and deletes are kept as tombstones, so a late-arriving older update cannot
    overwrite a newer one. Each batch appends only its own rows; superseded rows are filtered out on read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(
            spark,
            path,
            TableSpec(
                _UPDATE_SCHEMA, ["transaction_hash"], resolve=_drop_superseded_versions
            ),
        )

    def initialise(self, transactions: DataFrame) -> None:
        """Write the uncorrected transactions as the base batch. Subsequent calls are no-ops."""
        self.table.append("base", conform_to_schema(transactions, _UPDATE_SCHEMA))

    def apply(self, updates: DataFrame) -> None:
        """Upsert a batch of updates. No batch ID is required because updates are idempotent."""
        if not self.table.has_batch("base"):
            raise RuntimeError("Initialise the table before applying updates.")
        self.table.append(
            uuid.uuid4().hex,
            get_latest_updates(conform_to_schema(updates, _UPDATE_SCHEMA)),
        )

    def read(self) -> DataFrame:
        """Return the current transactions; ``update_id`` is null for rows that were never corrected."""
        return (
            self.table.read()
            .filter(~coalesce_false("removed"))
            .select(*PAYMENT_SCHEMA.names, "update_id")
        )


def _drop_superseded_versions(versions: DataFrame) -> DataFrame:
    """Keep the latest update per hash, plus the base rows that have no update.

    Base rows make up most of the data and may contain duplicate hashes, so they are anti-joined rather than ranked.
    """
    latest_updates = stage(get_latest_updates(versions.filter(isnotnull("update_id"))))
    uncorrected = lookup_join(
        versions.filter(isnull("update_id")),
        latest_updates,
        ["transaction_hash"],
        "left_anti",
    )
    return uncorrected.unionByName(latest_updates.frame)


def compute_daily_restatement(transactions: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the confirmed count and volume before and after the updates, for each day and chain that changed."""
    corrected_hashes = (
        updates.select("transaction_hash")
        .distinct()
        .withColumn("is_corrected", lit(True))
    )
    columns = ["transaction_hash", "timestamp", "chain", "amount_usd"]
    originals = lookup_join(
        transactions.filter(is_confirmed()).select(columns),
        corrected_hashes,
        columns[:1],
        "left",
    )
    replacements = get_latest_updates(updates).filter(~col("removed") & is_confirmed())
    versions = originals.select(
        *columns, lit(True).alias("before"), isnull("is_corrected").alias("after")
    ).union(replacements.select(*columns, lit(False), lit(True)))

    snapshots = ("before", "after")
    volume_changed = (
        F.abs(col("micros_after") - col("micros_before")) > HALF_CENT_MICROS
    )
    return (
        versions.groupBy(utc_date("timestamp").alias("trade_date"), "chain")
        .agg(
            *(
                count_if(snapshot).alias(f"txn_count_{snapshot}")
                for snapshot in snapshots
            ),
            *(
                sum_micros_or_zero(when(col(snapshot), col("amount_usd"))).alias(
                    f"micros_{snapshot}"
                )
                for snapshot in snapshots
            ),
        )
        .filter((col("txn_count_before") != col("txn_count_after")) | volume_changed)
        .withColumns(
            {
                f"volume_{snapshot}_usd": micros_to_dollars(f"micros_{snapshot}")
                for snapshot in snapshots
            }
        )
        .drop("micros_before", "micros_after")
    )
