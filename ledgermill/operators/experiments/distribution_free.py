"""Nonparametric comparisons of continuous metrics."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    lit,
    percentile,
    pmod,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ledgermill.functions.columns import is_valid_number, alias_columns
from ledgermill.operators.experiments.arms import (
    ARMS,
    CONTINUOUS,
    CONTROL,
    has_valid_arm,
    per_arm_aggregates,
    filter_by_metric_type,
)
from ledgermill.operators.experiments.inference import evidence
from ledgermill.plans.joins import lookup_join
from ledgermill.plans.sliced_window import RowSample, SlicedWindow, running_sum
from ledgermill.plans.staging import stage

# Approximate number of distinct values per bootstrap block. Each block is resampled in a single task's memory.
VALUES_PER_BLOCK = 20_000

_BLOCK_KEYS = ("experiment", "arm", "block")


def run_mann_whitney_tests(observations: DataFrame, registry: DataFrame) -> DataFrame:
    """Run a tie-corrected Mann-Whitney U test for each continuous experiment with data in both arms.

    ``u_statistic`` counts the pairs in which the treatment value is larger, with ties counting as half. To avoid a
    cross join, it is computed from a running count of control observations over the sorted distinct values.
    """
    values = _select_continuous_values(observations, registry)
    value_counts = values.groupBy("experiment", "value").agg(
        *per_arm_aggregates("n", count, "value")
    )
    value_window = SlicedWindow(
        value_counts,
        RowSample.of(values.select("experiment", "value")),
        "experiment",
        ["value"],
    )

    n_c, n_t = (col(f"n_{arm}").cast("double") for arm in ARMS)
    n, n_pairs = n_c + n_t, n_c * n_t
    variance = n_pairs / 12 * (n + 1 - col("ties") / (n * (n - 1)))
    z_score = when(
        col("distinct_values") > 1,
        try_divide(col("u_statistic") - n_pairs / 2, sqrt(variance)),
    )
    return (
        value_window.running(controls_so_far=running_sum("n_control"))
        .groupBy("experiment")
        .agg(
            *(F.sum(f"n_{arm}").alias(f"n_{arm}") for arm in ARMS),
            F.sum(n_t * (col("controls_so_far") - n_c / 2)).alias("u_statistic"),
            F.sum(n**3 - n).alias("ties"),
            count("*").alias("distinct_values"),
        )
        .where(n_pairs > 0)
        .select(
            "*",
            (col("u_statistic") / n_pairs).alias("win_probability"),
            *alias_columns(evidence(z_score)),
        )
        .drop("ties", "distinct_values")
    )


def compute_bootstrap_intervals(
    observations: DataFrame, registry: DataFrame, n_resamples: int = 500, seed: int = 0
) -> DataFrame:
    """Compute the lift in means and its 95% percentile bootstrap interval. Requires at least two values per arm.

    Each resample has the same size as its arm. A seeded multinomial allocates the draws across the arm's blocks,
    which are then sampled independently, so no task has to load an entire arm. The draws are deterministic for a
    given seed and input values.
    """
    values = _select_continuous_values(observations, registry)
    arm_stats = stage(
        values.groupBy("experiment")
        .agg(
            *per_arm_aggregates("n", count, "value"),
            *per_arm_aggregates("mean", avg, "value"),
        )
        .where((col("n_control") > 1) & (col("n_treatment") > 1))
    )
    arm_size = when(col("arm") == CONTROL, col("n_control")).otherwise(
        col("n_treatment")
    )
    block_id = pmod(xxhash64("value"), ceil(arm_size / VALUES_PER_BLOCK))
    value_counts = (
        lookup_join(values, arm_stats, ["experiment"])
        .withColumn("block", block_id)
        .groupBy(*_BLOCK_KEYS, "value")
    )
    value_counts = stage(value_counts.agg(count("*").alias("copies"))).frame

    def resample_block(block: pd.DataFrame, allocations: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("value")
        allocation = allocations.iloc[0]
        distinct_values = block["value"].to_numpy()
        probabilities = block["copies"].to_numpy() / block["copies"].sum()
        rng = np.random.default_rng(allocation["stream"])
        totals = [
            (rng.multinomial(n_draws, probabilities) * distinct_values).sum()
            for n_draws in allocation["drawn"]
        ]
        resample_cols = {
            "run": range(n_resamples),
            "drawn": allocation["drawn"],
            "total": totals,
        }
        return pd.DataFrame(
            {
                "experiment": allocation["experiment"],
                "arm": allocation["arm"],
                **resample_cols,
            }
        )

    lift = col("mean_treatment") - col("mean_control")
    intervals = (
        value_counts.groupBy(*_BLOCK_KEYS)
        .cogroup(
            _allocate_block_draws(value_counts, n_resamples, seed).groupBy(*_BLOCK_KEYS)
        )
        .applyInPandas(
            resample_block,
            "experiment string, arm string, run int, drawn long, total double",
        )
        .groupBy("experiment", "run")
        .agg(
            *per_arm_aggregates(
                "mean",
                lambda total, n_draws: try_divide(F.sum(total), F.sum(n_draws)),
                "total",
                "drawn",
            )
        )
        .groupBy("experiment")
        .agg(
            percentile(lift, 0.025).alias("ci_low"),
            percentile(lift, 0.975).alias("ci_high"),
        )
    )
    return arm_stats.frame.join(intervals, "experiment").select(
        "experiment",
        "n_control",
        "n_treatment",
        lift.alias("absolute_lift"),
        "ci_low",
        "ci_high",
    )


def _allocate_block_draws(
    value_counts: DataFrame, n_resamples: int, seed: int
) -> DataFrame:
    """Return each block's draw count per resample (``drawn``) and its RNG seed (``stream``)."""

    def allocate_draws(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for arm_row in (row for batch in batches for row in batch.itertuples()):
            rng = np.random.default_rng(arm_row.stream % 2**64)
            remaining_values = sum(arm_row.sizes)
            remaining_draws = np.full(n_resamples, remaining_values)
            for block_id, block_size in zip(arm_row.blocks, arm_row.sizes):
                draw_counts = rng.binomial(
                    remaining_draws, block_size / remaining_values
                )
                remaining_draws = remaining_draws - draw_counts
                remaining_values = remaining_values - block_size
                allocation = {
                    "block": block_id,
                    "stream": rng.integers(2**63),
                    "drawn": draw_counts,
                }
                yield pd.DataFrame(
                    [
                        {
                            "experiment": arm_row.experiment,
                            "arm": arm_row.arm,
                            **allocation,
                        }
                    ]
                )

    return (
        value_counts.groupBy(*_BLOCK_KEYS)
        .agg(F.sum("copies").alias("size"))
        .groupBy("experiment", "arm")
        .agg(sort_array(collect_list(struct("block", "size"))).alias("parts"))
        .withColumns({"blocks": col("parts.block"), "sizes": col("parts.size")})
        .select(
            "experiment",
            "arm",
            "blocks",
            "sizes",
            xxhash64(lit(seed), "experiment", "arm").alias("stream"),
        )
        .mapInPandas(
            allocate_draws,
            "experiment string, arm string, block long, stream long, drawn array<long>",
        )
    )


def _select_continuous_values(
    observations: DataFrame, registry: DataFrame
) -> DataFrame:
    values = observations.where(has_valid_arm() & is_valid_number("value")).select(
        "experiment", "arm", "value"
    )
    return lookup_join(
        values, filter_by_metric_type(registry, CONTINUOUS), ["experiment"], "left_semi"
    )
