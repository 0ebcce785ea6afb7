"""Skew-aware joins that salt hot keys and only broadcast tables of known size."""

import operator
import re
from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    explode,
    first,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType, IntegralType, StringType, TimestampType

from ledgermill.functions.columns import coalesce_false, quoted
from ledgermill.plans.staging import StagedFrame, get_shuffle_partitions, stage

# Caps both the number of hot keys and the number of salt buckets per hot key.
MAX_SALT_BUCKETS = 2048
FINGERPRINT_COLUMN = "_fingerprint"

_SAMPLE_FRACTION = 0.02
_BYTE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}

# Split-block Bloom filter: a key sets one bit in each 64-bit word of its block. The false positive rate is under 1%
# at the target number of keys per block. At the maximum it exceeds 50%, and the filter is no longer worth its cost.
_WORDS_PER_BLOCK = 4
_BLOCK_BYTES = 8 * (_WORDS_PER_BLOCK + 2)
_KEYS_PER_BLOCK = 16
_MAX_KEYS_PER_BLOCK = 128


class LookupJoiner:
    """Joins a large, possibly skewed fact table with lookup tables that have few rows per key.

    The lookup table is staged and its size measured. If it fits ``spark.sql.autoBroadcastJoinThreshold``, it is
    broadcast and the fact table is not shuffled. Otherwise the fact table's hot keys are salted across many tasks,
    and only the lookup rows for those keys are replicated. Joins are null-safe.

    Reuse an instance for repeated joins on the same fact table, so its hot keys are detected only once.
    """

    def __init__(self, facts: DataFrame, keys: Sequence[str]):
        self._facts = facts
        self._keys = list(keys)
        self._lanes = min(
            max(get_shuffle_partitions(facts.sparkSession), 4), MAX_SALT_BUCKETS
        )

    def join(self, other: DataFrame | StagedFrame, how: str = "inner") -> DataFrame:
        """Join on the keys; ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``."""
        staged = other if isinstance(other, StagedFrame) else stage(other)
        required_cols = _get_required_columns(staged, self._keys, how)
        return self.join_sized(
            staged.frame.select(required_cols), staged.size_bytes(required_cols), how
        )

    def join_sized(
        self, other: DataFrame, size_bytes: int, how: str = "inner"
    ) -> DataFrame:
        """Like :meth:`join`, but skip staging because the table's size is already known."""
        if size_bytes <= get_broadcast_threshold(self._facts.sparkSession):
            return join_null_safe(self._facts, broadcast(other), self._keys, how)
        salt = when(self._is_hot, self._salt()).otherwise(0)
        exploded_salts = explode(
            sequence(lit(0), when(self._is_hot, self._lanes - 1).otherwise(0))
        )
        key_casts = {
            key: col(key).cast(self._facts.schema[key].dataType) for key in self._keys
        }
        replicated = other.withColumns(key_casts).withColumn("_lane", exploded_salts)
        salted = self._facts.withColumn("_lane", salt)
        # Force a sort-merge join; a low size estimate could otherwise still trigger a broadcast.
        return join_null_safe(
            salted, replicated.hint("merge"), [*self._keys, "_lane"], how
        ).drop("_lane")

    def _salt(self) -> Column:
        """Return a row's salt bucket. It must be stable across task retries, so it uses neither row order nor doubles.

        Hashing the integer and timestamp columns (or string and binary columns, if there are none) spreads a hot key
        within a single input partition. The partition ID spreads exact duplicates from different partitions.
        """
        non_key_fields = [
            field for field in self._facts.schema if field.name not in self._keys
        ]
        fixed_width_cols, variable_width_cols = (
            [
                quoted(field.name)
                for field in non_key_fields
                if isinstance(field.dataType, types)
            ]
            for types in ((IntegralType, TimestampType), (StringType, BinaryType))
        )
        return pmod(
            F.hash(spark_partition_id(), *(fixed_width_cols or variable_width_cols)),
            lit(self._lanes),
        )

    @cached_property
    def _is_hot(self) -> Column:
        """True for the ``_lanes`` most frequent keys in a sample. Sampling affects only load balancing, not results."""
        # PySpark ignores the seed unless the fraction is passed as a keyword argument.
        sample = self._facts.select(fingerprint(*self._keys)).sample(
            fraction=_SAMPLE_FRACTION, seed=0
        )
        hot_keys = (
            sample.groupBy(FINGERPRINT_COLUMN)
            .count()
            .filter("count > 1")
            .orderBy(desc("count"))
            .limit(self._lanes)
        )
        return fingerprint(*self._keys).isin(
            [row[FINGERPRINT_COLUMN] for row in hot_keys.collect()]
        )


def lookup_join(
    facts: DataFrame,
    other: DataFrame | StagedFrame,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run a single join with :class:`LookupJoiner`."""
    return LookupJoiner(facts, keys).join(other, how)


def sparse_lookup_join(
    facts: DataFrame, other: DataFrame | StagedFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a :func:`lookup_join` where few fact rows match. Rows rejected by a Bloom filter skip any shuffle."""
    staged = other if isinstance(other, StagedFrame) else stage(other)
    if staged.size_bytes(
        _get_required_columns(staged, keys, how)
    ) <= get_broadcast_threshold(facts.sparkSession):
        return lookup_join(facts, staged, keys, how)
    candidates, unmatched = split_by_bloom_filter(
        facts, staged.frame, keys, staged.row_count
    )
    joined = lookup_join(candidates, staged, keys, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined
    )


def split_by_bloom_filter(
    facts: DataFrame, other: DataFrame, keys: Sequence[str], other_row_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``facts`` into rows that might match ``other`` and rows that definitely do not, without shuffling them.

    A Bloom filter takes at most three bytes per key, so it can be broadcast even when the keys themselves are far too
    large. If no useful filter fits the broadcast threshold, all rows are returned as candidates. Matching is null-safe.
    Both outputs scan ``facts``, so its plan must be deterministic.
    """
    num_blocks = min(
        other_row_count // _KEYS_PER_BLOCK + 1,
        get_broadcast_threshold(facts.sparkSession) // _BLOCK_BYTES,
    )
    if other_row_count >= num_blocks * _MAX_KEYS_PER_BLOCK:
        return facts, facts.limit(0)
    key_hash = xxhash64(*(col(key).cast(facts.schema[key].dataType) for key in keys))
    block_id = pmod(shiftright(key_hash, 6 * _WORDS_PER_BLOCK), lit(num_blocks))
    bit_offsets = {
        f"_word_{word}": shiftright(key_hash, 6 * word).bitwiseAND(63)
        for word in range(_WORDS_PER_BLOCK)
    }
    masks = {
        word: call_function("shiftleft", lit(1).cast("long"), offset.cast("int"))
        for word, offset in bit_offsets.items()
    }

    bloom_filter = stage(
        other.groupBy(block_id.alias("_block")).agg(
            *(bit_or(mask).alias(word) for word, mask in masks.items())
        )
    )
    probed = facts.join(
        broadcast(bloom_filter.frame), block_id == col("_block"), "left"
    )
    might_match = coalesce_false(
        reduce(
            operator.and_,
            (col(word).bitwiseAND(mask) != 0 for word, mask in masks.items()),
        )
    )
    return probed.filter(might_match).drop("_block", *masks), probed.filter(
        ~might_match
    ).drop("_block", *masks)


def fingerprint(*columns: str) -> Column:
    """Return a 64-bit hash to use in place of a wide join key when pre-filtering rows that have no match.

    Hash collisions are possible, so the remaining rows must still be compared on the full key.
    """
    return xxhash64(*columns).alias(FINGERPRINT_COLUMN)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join with null-safe equality, keeping only the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def full_outer_join_all(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Combine DataFrames that have at most one row per key and share no non-key columns.

    Equivalent to a null-safe full outer join of any number of DataFrames in one shuffle. ``keys`` may be empty.
    """
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames
    )
    agg_exprs = [
        first(name, ignorenulls=True).alias(name)
        for name in unioned.columns
        if name not in keys
    ]
    return unioned.groupBy(*keys).agg(*agg_exprs)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, which is negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * _BYTE_UNITS[unit]


def _get_required_columns(
    other: StagedFrame, keys: Sequence[str], how: str
) -> list[str]:
    return list(keys) if how in ("left_semi", "left_anti") else other.frame.columns
