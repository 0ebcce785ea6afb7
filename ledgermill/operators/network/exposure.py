"""Shortest-path distance, in hops, from high-risk senders to other addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgermill.functions.rules import (
    HIGH_VALUE_USD,
    has_sender,
    has_distinct_addresses,
)
from ledgermill.operators.compliance.tiers import (
    filter_high_value_payments,
    compute_sender_risk,
)
from ledgermill.plans.joins import LookupJoiner
from ledgermill.plans.staging import stage

# The visited set is a union that grows with each hop; checkpoint it at this interval to keep its query plan small.
_HOPS_PER_COMPACTION = 8


def compute_exposure_hops(
    transactions: DataFrame, threshold: float = HIGH_VALUE_USD
) -> DataFrame:
    """Return every address reachable from a HIGH-tier sender through any number of high-value payments."""
    payments = filter_high_value_payments(transactions, threshold).filter(has_sender())
    sources = (
        compute_sender_risk(payments)
        .filter(col("risk_tier") == "HIGH")
        .select("from_address")
    )
    return run_multi_source_bfs(sources, payments)


def run_multi_source_bfs(sources: DataFrame, payments: DataFrame) -> DataFrame:
    """Run a breadth-first search from all ``sources`` at once. ``sources`` must have one row per ``from_address``.

    Returns ``address``, the minimum number of ``hops`` and the ``nearest_source``. Ties go to the lowest source address.
    """
    edges = stage(
        payments.filter(has_distinct_addresses())
        .select("from_address", "to_address")
        .distinct()
    )
    edge_joiner = LookupJoiner(edges.frame, ["from_address"])
    frontier = stage(
        sources.select(
            "from_address", lit(0).alias("hops"), col("from_address").alias("source")
        )
    )
    visited, hops = frontier.frame, 0
    while frontier.row_count:
        hops += 1
        frontier = stage(
            edge_joiner.join(frontier)
            .groupBy(col("to_address").alias("from_address"))
            .agg(lit(hops).alias("hops"), F.min("source").alias("source"))
            .join(visited, "from_address", "left_anti")
        )
        visited = visited.unionByName(frontier.frame)
        if hops % _HOPS_PER_COMPACTION == 0:
            visited = stage(visited.hint("rebalance")).frame
    return visited.toDF("address", "hops", "nearest_source")
