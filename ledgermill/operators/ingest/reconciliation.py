"""Reconcile the gateway feed with the indexer's table."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    when,
)

from ledgermill.functions.money import HALF_CENT_MICROS, micros
from ledgermill.plans.sliced_window import RowSample
from ledgermill.plans.staging import stage, estimate_task_count
from ledgermill.sources.feed import has_hash, parse_feed

# Each task holds all steps of the comparison in memory at once, at about 2 KB per record.
RECORDS_PER_TASK = 100_000

_SIDES = ("feed", "stored")


def reconcile(transactions: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the record count per side and the outcome of the best-matching pair for every hash on either side.

    Amounts match if they differ by less than half a cent or are both null; statuses if they are equal or both null.
    """
    records = stage(
        _normalize_records(parse_feed(lines).filter(has_hash()), "feed")
    ).frame.union(_normalize_records(transactions, "stored"))
    record_count = records.count()
    num_partitions = estimate_task_count(
        records.sparkSession, record_count, RECORDS_PER_TASK
    )
    is_hot = RowSample.of(
        records.select("transaction_hash"), record_count, num_partitions
    ).is_hot("transaction_hash")
    # Non-skewed keys need one shuffle for all steps. Hot keys are instead partially aggregated before each shuffle.
    non_skewed_records = records.filter(~is_hot).repartition(
        num_partitions, "transaction_hash"
    )
    return _compare_records(non_skewed_records).union(
        _compare_records(records.filter(is_hot))
    )


def _normalize_records(payments: DataFrame, side: str) -> DataFrame:
    records = payments.withColumns({"side": lit(side), "amount": micros("amount_usd")})
    return records.select("side", "transaction_hash", "status", "amount")


def _compare_records(records: DataFrame) -> DataFrame:
    """Count and compare the records of each hash.

    Pairwise comparison would be quadratic for hot keys. Instead, amounts are binned into half-cent buckets and assigned
    to both boundaries (``mark``) of their bucket. Matching amounts always share a boundary, so it is enough to compare
    each side's nearest amounts to the left and right of every boundary.
    """
    nearest_agg = {"left": F.max, "right": F.min}
    pivot_columns = {
        f"{side}_{position}": (side, position)
        for side, position in product(_SIDES, nearest_agg)
    }
    min_difference = least(
        *(
            F.abs(col(f"feed_{a}") - col(f"stored_{b}"))
            for a, b in product(nearest_agg, nearest_agg)
        )
    )
    amounts_match = min_difference < HALF_CENT_MICROS
    is_left = col("position") == "left"

    # Null amounts are grouped under a null boundary and treated as 0, so they match only each other.
    boundary = floor(col("amount") / HALF_CENT_MICROS).cast("double") + is_left.cast(
        "int"
    )
    amount = coalesce("amount", lit(0.0))
    per_status_aggs = (
        nearest_agg[position](
            when((col("side") == side) & (col("position") == position), amount)
        ).alias(name)
        for name, (side, position) in pivot_columns.items()
    )
    cross_status_aggs = (
        nearest_agg[position](name).alias(name)
        for name, (_, position) in pivot_columns.items()
    )
    row_counts = (
        count_if((col("side") == side) & is_left).alias(f"{side}_rows")
        for side in _SIDES
    )
    row_totals = [F.sum(f"{side}_rows").alias(f"{side}_rows") for side in _SIDES]
    outcome = (
        when(F.sum("stored_rows") == 0, "feed_only")
        .when(F.sum("feed_rows") == 0, "stored_only")
        .when(bool_or("status_agrees"), "matched")
        .when(bool_or(amounts_match), "status_differs")
        .otherwise("amount_differs")
    )
    return (
        records.withColumn("position", explode(lit(list(nearest_agg))))
        .groupBy("transaction_hash", boundary.alias("mark"), "status")
        .agg(*row_counts, *per_status_aggs)
        .groupBy("transaction_hash", "mark")
        .agg(
            *row_totals,
            bool_or(amounts_match).alias("status_agrees"),
            *cross_status_aggs,
        )
        .groupBy("transaction_hash")
        .agg(*row_totals, outcome.alias("outcome"))
    )
