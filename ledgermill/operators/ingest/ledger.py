"""Merge three potentially conflicting sources into a ledger with one row per transaction."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ledgermill.functions.columns import coalesce_false
from ledgermill.functions.dates import calendar_parts
from ledgermill.operators.ingest.corrections import get_latest_updates
from ledgermill.operators.ingest.quality import get_latest_deliveries
from ledgermill.plans.joins import split_by_bloom_filter, sparse_lookup_join
from ledgermill.plans.staging import stage
from ledgermill.plans.top_rows import first_per_key
from ledgermill.sources.schemas import PAYMENT_SCHEMA, conform_to_schema

SOURCE_PRECEDENCE = ("update", "indexer", "feed")
"""Ledger row sources, highest precedence first."""


def merge_ledger(
    updates: DataFrame, deliveries: DataFrame, accepted_lines: DataFrame
) -> DataFrame:
    """Return the full row for each hash from the highest-precedence source that has it, labelled with ``source``.

    Precedence is the latest correction, then the latest indexer delivery, then the first accepted gateway line. Hashes
    whose latest correction is a delete are dropped. Year, month and day are recomputed from the timestamp.

    Indexer rows make up most of the data, so they are anti-joined rather than ranked against the other sources, and
    their hashes are pruned with a Bloom filter before the join with the feed.
    """
    join_keys = ["transaction_hash"]
    latest_updates = stage(get_latest_updates(updates))
    update_rows = latest_updates.frame.filter(~coalesce_false("removed"))
    indexer_rows = sparse_lookup_join(
        get_latest_deliveries(deliveries), latest_updates, join_keys, "left_anti"
    )
    hashes = deliveries.select(join_keys).union(latest_updates.frame.select(join_keys))
    candidate_hashes, _ = split_by_bloom_filter(
        hashes, accepted_lines, join_keys, accepted_lines.count()
    )
    # Both sides are already deduplicated and partitioned by the join key, so this join has no skew and adds no shuffle.
    feed_rows = first_per_key(accepted_lines, join_keys, ["line_id"]).join(
        candidate_hashes.distinct().hint("merge"), join_keys, "left_anti"
    )

    rows_by_source = zip(SOURCE_PRECEDENCE, (update_rows, indexer_rows, feed_rows))
    labelled = (
        conform_to_schema(rows, PAYMENT_SCHEMA).withColumn("source", lit(source))
        for source, rows in rows_by_source
    )
    return reduce(DataFrame.unionByName, labelled).withColumns(
        calendar_parts("timestamp")
    )
