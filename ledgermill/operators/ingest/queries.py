"""Ingestion and data quality jobs that read from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, struct

from ledgermill.functions.columns import alias_columns
from ledgermill.functions.dates import calendar_parts
from ledgermill.operators.ingest import corrections, quality, reconciliation, validation
from ledgermill.plans.joins import full_outer_join_all
from ledgermill.plans.staging import new_staging_path
from ledgermill.sources.arrivals import ARRIVAL_COLUMNS, split_into_arrival_batches
from ledgermill.sources.feed import parse_feed_transactions
from ledgermill.sources.store import DATE_COLUMNS, TransactionStore
from ledgermill.sources.tables import (
    overwrite_table,
    overwrite_json,
    read_table,
    read_transactions,
)


def load_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the store with the transactions in ``data_dir`` and return the stored rows."""
    store = TransactionStore(
        spark, output_dir or new_staging_path(spark, "transactions")
    )
    store.load(read_transactions(spark, data_dir))
    return store.read()


def calendar_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the transactions partitioned by UTC date; count each date's total rows and rows with corrected dates."""
    transactions = read_transactions(spark, data_dir)
    store = TransactionStore(
        spark, output_dir or new_staging_path(spark, "transactions-by-date")
    )
    store.load_by_date(transactions)

    derived_date_columns = alias_columns(calendar_parts("timestamp"))
    has_date_mismatch = struct(*DATE_COLUMNS) != struct(*derived_date_columns)
    stored_counts = (
        store.read().groupBy(*DATE_COLUMNS).agg(count("*").alias("txn_count"))
    )
    corrected_counts = transactions.groupBy(*derived_date_columns).agg(
        count_if(has_date_mismatch).alias("corrected_rows")
    )
    return full_outer_join_all([stored_counts, corrected_counts], DATE_COLUMNS)


def conform_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the gateway feed into typed transactions."""
    return parse_feed_transactions(read_table(spark, data_dir, "txn_feed"))


def feed_validate_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the feed as JSON, ingest it into accepted and quarantine tables, and return each line's outcome."""
    output_dir = output_dir or new_staging_path(spark, "feed")
    overwrite_json(read_table(spark, data_dir, "txn_feed"), f"{output_dir}/files")
    return validation.ingest_feed_files(spark, f"{output_dir}/files", output_dir)


def dedupe_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the transactions deduplicated by hash, with version counts that identify conflicting deliveries."""
    latest = quality.get_latest_deliveries(read_transactions(spark, data_dir))
    return overwrite_table(
        latest, output_dir or new_staging_path(spark, "unique-transactions")
    ).drop("ingested_at")


def transaction_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, invalid and duplicate values per ingest date."""
    return quality.run_daily_quality_checks(read_transactions(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of ingestion delay, in days, for each chain."""
    return quality.profile_late_arrivals(read_transactions(spark, data_dir))


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each hash is present in both the gateway feed and the indexer, and whether the records match."""
    return reconciliation.reconcile(
        read_transactions(spark, data_dir), read_table(spark, data_dir, "txn_feed")
    )


def upsert_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Write the transactions, upsert the change log in batches, and return the corrected table."""
    table = corrections.CorrectedTransactions(
        spark, output_dir or new_staging_path(spark, "corrected-transactions")
    )
    table.initialise(read_transactions(spark, data_dir))
    updates = read_table(spark, data_dir, "txn_updates")
    for batch in split_into_arrival_batches(
        updates, ARRIVAL_COLUMNS["txn_updates"], batches
    ):
        table.apply(batch)
    return table.read()


def daily_volume_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new values of the daily metrics that must be restated because of the change log."""
    return corrections.compute_daily_restatement(
        read_transactions(spark, data_dir), read_table(spark, data_dir, "txn_updates")
    )
