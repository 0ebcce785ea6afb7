"""Streaming ingestion of the gateway feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when
from pyspark.sql.types import StructType

from ledgermill.functions.dates import month_start
from ledgermill.plans.staging import stage
from ledgermill.sources.batch_table import BatchTable, TableSpec
from ledgermill.sources.feed import has_hash, parse_feed
from ledgermill.sources.schemas import PAYMENT_SCHEMA, TABLE_SCHEMAS
from ledgermill.streaming.job import StreamJob

_FEED_SCHEMA = TABLE_SCHEMAS["txn_feed"]


class FeedIngest(StreamJob):
    """Deduplicate the feed by hash, keeping the highest ``line_id``. Lines without a hash go to ``quarantine``."""

    inputs = {"txn_feed": tuple(_FEED_SCHEMA.names)}
    output_mode = "append"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        quarantine_spec = TableSpec(
            StructType([*_FEED_SCHEMA]).add("reason", "string"),
            ["line_id"],
            month_start("received_at"),
        )
        self.quarantine = BatchTable(spark, f"{output_dir}/quarantine", quarantine_spec)

    def layout(self) -> TableSpec:
        metadata_fields = (
            _FEED_SCHEMA[name] for name in ("line_id", "gateway", "received_at")
        )
        schema = StructType([*PAYMENT_SCHEMA, *metadata_fields]).add(
            "deliveries", "long"
        )
        return TableSpec(schema, ["transaction_hash"], resolve=_get_latest_lines)

    def transform(self, lines: DataFrame) -> DataFrame:
        return parse_feed(lines)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        lines = stage(batch_df).frame
        reason = when(col("is_object"), "no_hash").otherwise("malformed")
        self.quarantine.append(
            batch_id, lines.filter(~has_hash()).withColumn("reason", reason)
        )
        valid_lines = (
            lines.filter(has_hash())
            .drop("payload", "is_object")
            .withColumn("deliveries", lit(1))
        )
        self.table.append(batch_id, _get_latest_lines(valid_lines))


def _get_latest_lines(lines: DataFrame) -> DataFrame:
    record_struct = struct(*lines.drop("transaction_hash", "deliveries").columns)
    return (
        lines.groupBy("transaction_hash")
        .agg(
            max_by(record_struct, "line_id").alias("latest"),
            F.sum("deliveries").alias("deliveries"),
        )
        .select("transaction_hash", "latest.*", "deliveries")
    )
