"""Stratified sampling of payments for audits."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, least, lit, when, xxhash64

from ledgermill.functions.columns import is_valid_number
from ledgermill.functions.rules import (
    HIGH_VALUE_USD,
    is_confirmed,
    is_high_value,
    needs_review,
)
from ledgermill.plans.joins import join_null_safe
from ledgermill.plans.top_rows import top_n_per_key

_STRATUM_KEYS = ("chain", "band")


def audit_sample(
    transactions: DataFrame,
    per_stratum: int = 50,
    seed: int = 0,
    threshold: float = HIGH_VALUE_USD,
) -> DataFrame:
    """Sample up to ``per_stratum`` transaction hashes per chain and size band.

    ``weight`` is the number of transactions each sampled row represents. Rows are deduplicated and ranked by a seeded
    hash, so the sample is deterministic regardless of row order and duplicates are no more likely to be selected.
    """
    band = (
        when(needs_review(threshold), "flagged")
        .when(is_high_value(threshold), "high_value")
        .otherwise("ordinary")
    )
    population = (
        transactions.filter(is_confirmed() & is_valid_number("amount_usd"))
        .select("chain", band.alias("band"), "transaction_hash")
        .distinct()
    )
    sort_keys = [xxhash64(lit(seed), *population.columns), "transaction_hash"]
    sample = top_n_per_key(
        population, _STRATUM_KEYS, sort_keys, per_stratum, "sample_no"
    )
    stratum_sizes = population.groupBy(*_STRATUM_KEYS).agg(
        count("*").alias("stratum_size")
    )
    return join_null_safe(sample, stratum_sizes, _STRATUM_KEYS).select(
        *_STRATUM_KEYS,
        "sample_no",
        "transaction_hash",
        "stratum_size",
        (col("stratum_size") / least("stratum_size", lit(per_stratum))).alias("weight"),
    )
