"""Validate gateway feed lines and split them into accepted transactions and quarantined records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    nullif,
    when,
)

from ledgermill.functions.columns import coalesce_false
from ledgermill.functions.dates import calendar_parts
from ledgermill.functions.rules import has_positive_amount, has_timestamp
from ledgermill.plans.joins import sparse_lookup_join
from ledgermill.plans.staging import stage_as_table
from ledgermill.sources.feed import has_hash, parse_feed
from ledgermill.sources.schemas import TABLE_SCHEMAS, TRANSACTION_SCHEMA
from ledgermill.sources.tables import overwrite_table, read_json

ACCEPTED = "accepted"


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each line and add its ``outcome``: ``accepted``, or the first check that it fails.

    When valid lines share a hash, only the one with the lowest ``line_id`` is accepted.
    """
    validation_error = (
        when(~col("is_object"), "malformed")
        .when(~has_hash(), "no_hash")
        .when(~has_timestamp(), "bad_timestamp")
        .when(~coalesce_false(has_positive_amount()), "bad_amount")
    )
    checked_lines = stage_as_table(
        parse_feed(lines).withColumns(
            {
                "defect": validation_error,
                "transaction_hash": nullif("transaction_hash", lit("")),
            }
        )
    ).frame
    # Join back only the few duplicate hashes to avoid shuffling most payloads.
    duplicate_hashes = (
        checked_lines.filter(isnull("defect"))
        .groupBy("transaction_hash")
        .agg(when(count("*") > 1, F.min("line_id")).alias("first_line"))
        .filter(isnotnull("first_line"))
    )
    duplicate_error = when(col("line_id") > col("first_line"), "duplicate_hash")
    return (
        sparse_lookup_join(
            checked_lines, duplicate_hashes, ["transaction_hash"], "left"
        )
        .withColumn("outcome", coalesce("defect", duplicate_error, lit(ACCEPTED)))
        .drop("defect", "first_line", "is_object")
    )


def split_accepted_and_rejected(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return accepted lines as transactions with their ``line_id``, and rejected lines in raw form with a ``reason``."""
    validated = validate_lines(lines).withColumns(calendar_parts("timestamp"))
    is_accepted = col("outcome") == ACCEPTED
    quarantine_columns = (
        *TABLE_SCHEMAS["txn_feed"].names,
        "transaction_hash",
        col("outcome").alias("reason"),
    )
    accepted = validated.filter(is_accepted).select(
        "line_id", *TRANSACTION_SCHEMA.names
    )
    return accepted, validated.filter(~is_accepted).select(*quarantine_columns)


def ingest_feed_files(spark: SparkSession, feed_dir: str, output_dir: str) -> DataFrame:
    """Validate a directory of JSON feed files and write ``accepted`` and ``quarantine`` tables under ``output_dir``.

    Both tables are rebuilt from the whole directory, so reruns are idempotent. Returns every line's stored outcome.
    """
    accepted, rejected = split_accepted_and_rejected(
        read_json(spark, feed_dir, TABLE_SCHEMAS["txn_feed"])
    )
    return (
        overwrite_table(accepted, f"{output_dir}/accepted")
        .select("line_id", "transaction_hash", lit(ACCEPTED).alias("outcome"))
        .union(
            overwrite_table(rejected, f"{output_dir}/quarantine").select(
                "line_id", "transaction_hash", "reason"
            )
        )
    )
