"""Split a table's history into batches by arrival order, for backfills."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, timestamp_micros, unix_micros
from pyspark.sql.types import TimestampType

# For each incrementally loaded table, a non-null column that increases with arrival order.
ARRIVAL_COLUMNS = {
    "chain_transactions": "ingested_at",
    "txn_updates": "update_id",
    "txn_feed": "line_id",
    "ab_observations": "observation_id",
}


def split_into_arrival_batches(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Split all rows into ``num_batches`` equal-width ranges of ``arrival_col``, a timestamp or an ID.

    The boundaries are deterministic for the same input, so an interrupted backfill can be rerun.
    """
    if num_batches < 1:
        raise ValueError(f"count must be at least 1, not {num_batches}")
    is_timestamp = isinstance(df.schema[arrival_col].dataType, TimestampType)
    offset = unix_micros(arrival_col) if is_timestamp else col(arrival_col)
    min_offset, max_offset = (
        bound or 0 for bound in df.agg(F.min(offset), F.max(offset)).first()
    )
    bounds = (
        lit(min_offset + (max_offset - min_offset) * i // num_batches)
        for i in range(1, num_batches)
    )
    is_after = [
        isnotnull(arrival_col)
        & (col(arrival_col) > (timestamp_micros(b) if is_timestamp else b))
        for b in bounds
    ]
    return [
        df.filter(after_start & ~after_end)
        for after_start, after_end in pairwise([lit(True), *is_after, lit(False)])
    ]
