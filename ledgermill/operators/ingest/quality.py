"""Data quality checks for indexer deliveries: duplicates, missing values and late arrivals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
)

from ledgermill.functions.columns import is_valid_number, coalesce_false, coalesce_zero
from ledgermill.functions.dates import utc_date
from ledgermill.functions.money import share_pct, sum_usd_or_zero
from ledgermill.functions.rules import KNOWN_STATUSES, has_sender, has_timestamp
from ledgermill.plans.joins import (
    FINGERPRINT_COLUMN,
    fingerprint,
    full_outer_join_all,
    sparse_lookup_join,
)
from ledgermill.sources.schemas import PAYMENT_SCHEMA, TABLE_SCHEMAS, conform_to_schema


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate by hash, returning the latest delivery with its counts of deliveries and distinct versions.

    Ties on ``ingested_at`` are broken by the greatest column values, so the result is deterministic. Nearly all
    hashes are unique, so a first pass over the key alone finds the duplicates and only those are aggregated.
    """
    value_columns = [
        name for name in PAYMENT_SCHEMA.names if name != "transaction_hash"
    ]
    columns = ["transaction_hash", "ingested_at", *value_columns]
    rows = conform_to_schema(deliveries, TABLE_SCHEMAS["chain_transactions"]).select(
        *columns, fingerprint("transaction_hash")
    )
    # Both union branches use all columns of this join, so they reuse the same exchange if it requires a shuffle.
    flagged = sparse_lookup_join(
        rows,
        rows.groupBy(FINGERPRINT_COLUMN).count().filter(col("count") > 1),
        [FINGERPRINT_COLUMN],
        "left",
    )
    return (
        flagged.filter(isnotnull("count"))
        .groupBy(*PAYMENT_SCHEMA.names)
        .agg(count("*").alias("copies"), F.max("ingested_at").alias("ingested_at"))
        .groupBy("transaction_hash")
        .agg(
            F.max(struct(columns)).alias("kept"),
            F.sum("copies").alias("deliveries"),
            count("*").alias("versions"),
        )
        .select("kept.*", "deliveries", "versions")
        .union(flagged.filter(isnull("count")).select(*columns, lit(1), lit(1)))
    )


def run_daily_quality_checks(deliveries: DataFrame) -> DataFrame:
    """Count the rows that fail each check per ingest date. A row can fail multiple checks."""
    checks = {
        "missing_sender": ~has_sender(),
        "missing_chain": isnull("chain"),
        "missing_timestamp": ~has_timestamp(),
        "missing_amount": ~is_valid_number("amount_usd"),
        "non_positive_amount": col("amount_usd") <= 0,
        "missing_fee": ~is_valid_number("gas_fee_usd"),
        "unknown_status": ~coalesce_false(col("status").isin(*KNOWN_STATUSES)),
    }
    dated_deliveries = deliveries.withColumn("ingest_date", utc_date("ingested_at"))
    failure_counts = dated_deliveries.groupBy("ingest_date").agg(
        count("*").alias("total_rows"),
        *(count_if(condition).alias(name) for name, condition in checks.items())
    )
    # Duplicates are total rows minus first-seen hashes, which avoids a join back to the individual rows.
    new_hash_counts = (
        dated_deliveries.groupBy("transaction_hash")
        .agg(F.min("ingest_date").alias("ingest_date"))
        .groupBy("ingest_date")
        .agg(count("*").alias("new_hashes"))
    )
    return (
        full_outer_join_all([failure_counts, new_hash_counts], ["ingest_date"])
        .withColumn("repeated_hash", col("total_rows") - coalesce_zero("new_hashes"))
        .drop("new_hashes")
    )


def profile_late_arrivals(deliveries: DataFrame) -> DataFrame:
    """Aggregate deliveries by chain and days late, with the cumulative percentage of the chain's rows received."""
    trade_date = utc_date("timestamp")
    days_late = greatest(datediff(utc_date("ingested_at"), trade_date), lit(0))
    chain_window = Window.partitionBy("chain")
    cumulative_count = F.sum("txn_count").over(chain_window.orderBy("days_late"))
    return (
        deliveries.filter(has_timestamp())
        .groupBy("chain", days_late.alias("days_late"))
        .agg(
            count("*").alias("txn_count"),
            sum_usd_or_zero("amount_usd").alias("volume_usd"),
            count_distinct(trade_date).alias("trade_dates"),
        )
        .withColumn(
            "complete_pct",
            share_pct(cumulative_count, F.sum("txn_count").over(chain_window)),
        )
    )
