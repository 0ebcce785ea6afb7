"""Hamming-distance self-join of 64-bit codes using multi-index hashing (Norouzi et al., CVPR 2012).

Each code is indexed in two hash tables, one keyed by each half. If two codes differ in at most r bits, their low halves
differ in at most ``r // 2`` or their high halves in at most ``(r - 1) // 2``. Each code therefore probes the small
Hamming balls around its halves, and the candidates are verified against the full distance.

With 32-bit keys, a bucket holds only a few unrelated codes even among ten billion, but similar codes can cause skew.
An oversized bucket is not joined with its probes. It is split again on the two halves of its free bits, and the probes
continue with their remaining radius. This bounds the number of candidates per lookup without losing any pairs.
"""

import json
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    col,
    from_json,
    greatest,
    inline,
    least,
    lit,
    shiftrightunsigned,
)

from ledgermill.functions.columns import alias_columns
from ledgermill.plans.joins import LookupJoiner
from ledgermill.plans.staging import stage_as_table

BUCKET_LIMIT = 64
# Above this radius, the Hamming ball around a 32-bit half has over 40,000 members.
MAX_RADIUS = 7

# A bucket holds the codes that match ``key`` outside a contiguous range of free bits starting at bit ``open_from``.
_BUCKET_KEY_COLUMNS = ["open_from", "key"]
_ENTRY_BYTES = 32


def find_pairs_within_radius(
    codes: DataFrame, radius: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return one row of ``a``, ``b`` and ``distance`` for each pair of ``code`` values at most ``radius`` apart.

    The codes must be distinct, non-null and cheap to scan repeatedly. ``bucket_limit`` affects performance only.
    """
    distance = bit_count(col("code").bitwiseXOR(col("match")))
    pair_columns = {
        "a": least("code", "match"),
        "b": greatest("code", "match"),
        "distance": distance,
    }
    return (
        find_candidate_matches(codes, radius, bucket_limit)
        .filter(distance.between(1, radius))
        .select(alias_columns(pair_columns))
        .distinct()
    )


def find_candidate_matches(
    codes: DataFrame, radius: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return candidate ``code`` and ``match`` pairs. Every pair within ``radius`` appears in at least one order."""
    if not 0 <= radius <= MAX_RADIUS or bucket_limit < 2:
        raise ValueError(
            f"The radius must be from 0 to {MAX_RADIUS}, and a bucket must hold two codes at least"
        )
    entries_df = probes_df = codes.select(
        "code", lit(0).alias("open_from"), lit(0).cast("long").alias("key")
    )
    num_entries = codes.count()
    free_bits = 64
    candidate_dfs = []
    while num_entries or not candidate_dfs:
        entries_df = _split_buckets(entries_df, free_bits, radius, most_flips=0)
        entry_joiner, probe_joiner = LookupJoiner(
            entries_df, _BUCKET_KEY_COLUMNS
        ), LookupJoiner(
            _split_buckets(probes_df, free_bits, radius, radius // 2),
            _BUCKET_KEY_COLUMNS,
        )
        bucket_sizes_df = entries_df.groupBy(_BUCKET_KEY_COLUMNS).count()
        oversized_buckets = stage_as_table(
            bucket_sizes_df.filter(col("count") > bucket_limit), entries=F.sum("count")
        )
        num_overflow_entries = oversized_buckets.metrics["entries"] or 0

        index_df = (
            entry_joiner.join(oversized_buckets, "left_anti")
            if num_overflow_entries
            else entries_df
        ).withColumnRenamed("code", "match")
        candidate_dfs.append(
            probe_joiner.join_sized(
                index_df, (2 * num_entries - num_overflow_entries) * _ENTRY_BYTES
            ).select("code", "match")
        )
        if num_overflow_entries:
            entries_df, probes_df = (
                stage_as_table(joiner.join(oversized_buckets, "left_semi")).frame
                for joiner in (entry_joiner, probe_joiner)
            )
        num_entries = num_overflow_entries
        free_bits = free_bits // 2
    return reduce(lambda acc, df: acc.union(df), candidate_dfs)


def hamming_ball(num_bits: int, radius: int) -> list[int]:
    """Return all ``num_bits``-bit integers with at most ``radius`` bits set."""
    return [
        sum(1 << bit for bit in positions)
        for weight in range(radius + 1)
        for positions in combinations(range(num_bits), weight)
    ]


def _split_buckets(
    df: DataFrame, free_bits: int, radius: int, most_flips: int
) -> DataFrame:
    """Explode each row into sub-buckets, extending its key by either half of its free bits.

    Up to ``most_flips`` bits of that half are flipped. When two codes' keys first differ at this level, only the code
    with the greater key probes for the other.
    """
    half_bits = free_bits // 2
    probe_masks = [
        {"high": high, "flips": flips}
        for high in (0, 1)
        for flips in hamming_ball(half_bits, most_flips)
    ]
    probe_masks = [
        mask
        for mask in probe_masks
        if 2 * mask["flips"].bit_count() + mask["high"] <= radius
    ]
    code, key, start, high, flips = map(
        col, ("code", "key", "open_from", "high", "flips")
    )

    def mask_code(num_bits: int, offset: Column) -> Column:
        return code.bitwiseAND(
            _shift_left(shiftrightunsigned(lit(-1).cast("long"), 64 - num_bits), offset)
        )

    prior_flips = bit_count(code.bitwiseXOR(key.bitwiseOR(mask_code(free_bits, start))))
    base_key = key.bitwiseOR(mask_code(half_bits, start + high * half_bits))
    probe_key = base_key.bitwiseXOR(_shift_left(flips, start + high * half_bits))
    return (
        df.select(
            "*",
            inline(
                from_json(
                    lit(json.dumps(probe_masks)),
                    "array<struct<high: int, flips: long>>",
                )
            ),
        )
        .filter(prior_flips + 2 * bit_count(flips) + high <= radius)
        .filter((prior_flips > 0) | (probe_key <= base_key))
        .select(
            "code",
            (start + (1 - high) * half_bits).alias("open_from"),
            probe_key.alias("key"),
        )
    )


def _shift_left(value: Column, num_bits: Column) -> Column:
    return call_function("shiftleft", value, num_bits)
