"""Match pending transactions to their settlement events in the change log."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from ledgermill.functions.dates import micros_between, timedelta_to_micros, week_start
from ledgermill.functions.rules import PENDING, is_confirmed, is_failed
from ledgermill.plans.joins import lookup_join
from ledgermill.plans.staging import stage
from ledgermill.plans.top_rows import first_per_key
from ledgermill.sources.batch_table import BatchTable, TableSpec
from ledgermill.streaming.job import StreamJob

REMOVED = "removed"
UNSETTLED = "unsettled"

_HASH_KEY = ["transaction_hash"]


class PendingSettlement(StreamJob):
    """Match each pending hash to the first settlement within ``deadline`` of its pending event, or mark it ``unsettled``.

    A stream-stream outer join would require watermarks and delay the newest rows. Instead, all settlements are
    persisted to a table and the outcome is recomputed for every hash in a batch, so either event can arrive first.
    Each batch reads only stored rows within ``deadline`` of its own time range, and appends its outcomes.
    """

    inputs = {
        "chain_transactions": ("transaction_hash", "status", "ingested_at"),
        "txn_updates": (
            "transaction_hash",
            "status",
            "removed",
            "updated_at",
            "update_id",
        ),
    }
    output_mode = "append"
    deadline = timedelta(hours=24)

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        schema = "transaction_hash string, settled_at timestamp, update_id long, outcome string"
        self.settlements = BatchTable(
            spark,
            f"{output_dir}/settlements",
            TableSpec(schema, ["update_id"], week_start("settled_at")),
        )

    def layout(self) -> TableSpec:
        schema = """
            transaction_hash string, pending_since timestamp, outcome string, settled_at timestamp, update_id long
        """
        return TableSpec(
            schema,
            _HASH_KEY,
            week_start("pending_since"),
            resolve=_get_earliest_outcomes,
        )

    def transform(self, transactions: DataFrame, updates: DataFrame) -> DataFrame:
        pending_events = transactions.filter(col("status") == PENDING).select(
            *_HASH_KEY, col("ingested_at").alias("pending_since")
        )
        settlements = updates.filter(
            col("removed") | is_confirmed() | is_failed()
        ).select(
            *_HASH_KEY,
            col("updated_at").alias("settled_at"),
            "update_id",
            when(col("removed"), REMOVED).otherwise(col("status")).alias("outcome"),
        )
        return pending_events.unionByName(settlements, allowMissingColumns=True)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Extend the time range by the deadline: forward from pending events and backward from settlements.
        deadline_micros = timedelta_to_micros(self.deadline)
        pending_micros = unix_micros("pending_since")
        settled_micros = unix_micros("settled_at")
        time_bounds = {
            "first": F.min(coalesce(pending_micros, settled_micros - deadline_micros)),
            "last": F.max(coalesce(settled_micros, pending_micros + deadline_micros)),
        }
        week_bounds = {
            f"{name}_week": week_start(timestamp_micros(bound)).cast("string")
            for name, bound in time_bounds.items()
        }
        staged = stage(batch_df, **time_bounds, **week_bounds)
        if not staged.row_count:
            return
        events, time_range = staged.frame, staged.metrics

        def read_time_range(table: BatchTable, time_col: str) -> DataFrame:
            df = table.stored(
                lambda week: time_range["first_week"] <= week <= time_range["last_week"]
            )
            return df.filter(
                col(time_col).between(
                    *(timestamp_micros(lit(time_range[name])) for name in time_bounds)
                )
            )

        self.settlements.append(batch_id, events.filter(isnotnull("outcome")))
        existing_outcomes = lookup_join(
            read_time_range(self.table, "pending_since"),
            events.select(_HASH_KEY).distinct(),
            _HASH_KEY,
            "left_semi",
        )
        pending = stage(
            existing_outcomes.unionByName(events.filter(isnull("outcome")))
            .groupBy(*_HASH_KEY)
            .agg(F.min("pending_since").alias("pending_since"))
        )
        is_within_deadline = micros_between("pending_since", "settled_at").between(
            0, deadline_micros
        )
        candidates = lookup_join(
            read_time_range(self.settlements, "settled_at"), pending, _HASH_KEY
        ).filter(is_within_deadline)
        fallbacks = pending.frame.withColumn("outcome", lit(UNSETTLED))
        self.table.append(
            batch_id,
            _get_earliest_outcomes(
                candidates.unionByName(fallbacks, allowMissingColumns=True)
            ),
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("update_id")


def _get_earliest_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return one outcome per hash, choosing the earliest pending event and then the earliest settlement."""
    return first_per_key(
        outcomes,
        _HASH_KEY,
        ["pending_since", asc_nulls_last("settled_at"), "update_id"],
    )
