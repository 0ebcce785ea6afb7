"""Sample size planning and enrolment checks for conversion experiments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    ceil,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    sqrt,
    try_divide,
    try_multiply,
    when,
)

from ledgermill.functions.columns import is_valid_number, coalesce_zero
from ledgermill.functions.rules import is_confirmed
from ledgermill.functions.statistics import normal_quantile
from ledgermill.operators.experiments.arms import (
    ARMS,
    DEFAULT_ALPHA,
    DEFAULT_POWER,
    has_valid_arm,
    per_arm_aggregates,
    fill_registry_defaults,
)
from ledgermill.operators.experiments.inference import bernoulli_variance
from ledgermill.plans.joins import lookup_join
from ledgermill.plans.selection import find_nth_earliest

DEFAULT_MDES = (0.005, 0.01, 0.02, 0.05)


def validate_alpha_and_power(alpha: float, power: float) -> None:
    if not (0 < alpha < 1 and 0 < power < 1):
        raise ValueError("alpha and power must lie between 0 and 1")


def with_sample_sizes(plans: DataFrame) -> DataFrame:
    """Add ``expected_treatment_rate``, ``n_per_variant`` and ``n_total`` to a table of experiment plans.

    Requires ``baseline_rate`` and the minimum detectable effect, ``mde_absolute``; ``alpha``, ``power`` and
    ``two_tailed`` are optional. Sample sizes are null for infeasible plans, such as those with a zero effect
    or a rate above 1.
    """
    mde = col("mde_absolute")
    alpha = col("alpha")
    power = col("power")
    control_rate = col("baseline_rate")
    treatment_rate = control_rate + mde
    has_valid_settings = (alpha > 0) & (alpha < 1) & (power > 0) & (power < 1)
    is_feasible = (
        has_valid_settings & control_rate.between(0, 1) & treatment_rate.between(0, 1)
    )

    tail_alpha = when(col("two_tailed"), alpha / 2).otherwise(alpha)
    stddev_h0 = sqrt(2 * bernoulli_variance((control_rate + treatment_rate) / 2))
    stddev_h1 = sqrt(
        bernoulli_variance(control_rate) + bernoulli_variance(treatment_rate)
    )
    weighted_z_sum = (
        normal_quantile(1 - tail_alpha) * stddev_h0 + normal_quantile(power) * stddev_h1
    )
    return (
        fill_registry_defaults(plans)
        .withColumn("expected_treatment_rate", bround(treatment_rate, 6))
        .withColumn(
            "n_per_variant",
            when(is_feasible, ceil(try_divide(weighted_z_sum**2, mde**2))),
        )
        .withColumn("n_total", try_multiply("n_per_variant", lit(2)))
    )


def sample_size_plan(
    transactions: DataFrame,
    segment_cols: Sequence[str] = ("chain", "tx_type"),
    mdes: Sequence[float] = DEFAULT_MDES,
    alpha: float = DEFAULT_ALPHA,
    power: float = DEFAULT_POWER,
) -> DataFrame:
    """Compute one- and two-tailed sample sizes per segment and MDE, using the observed success rate as the baseline."""
    validate_alpha_and_power(alpha, power)
    plans = (
        transactions.groupBy(*segment_cols)
        .agg(try_divide(count_if(is_confirmed()), count("*")).alias("baseline_rate"))
        .withColumns({"alpha": lit(alpha), "power": lit(power)})
        .withColumn("mde_absolute", explode(lit(list(mdes))))
        .withColumn("two_tailed", explode(lit([True, False])))
    )
    return with_sample_sizes(plans).select(
        *segment_cols,
        "mde_absolute",
        "two_tailed",
        "baseline_rate",
        "expected_treatment_rate",
        "n_per_variant",
        "n_total",
    )


def check_enrolment(observations: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each registered experiment's planned and actual arm sizes, and when both arms had reached the planned size."""
    plans = with_sample_sizes(registry).select("experiment", "n_per_variant")
    trials = observations.filter(
        has_valid_arm() & is_valid_number("value") & isnotnull("observed_at")
    )
    trials = trials.select("experiment", "arm", "observed_at")
    arm_sizes = trials.groupBy("experiment").agg(
        *per_arm_aggregates("n", count, "observed_at")
    )

    trials_with_target = lookup_join(
        trials, plans.filter(isnotnull("n_per_variant")), ["experiment"]
    )
    completion_times = (
        find_nth_earliest(
            trials_with_target,
            ["experiment", "arm", "n_per_variant"],
            "observed_at",
            "n_per_variant",
            "full_at",
        )
        .groupBy("experiment")
        .agg(when(count("full_at") == len(ARMS), F.max("full_at")).alias("reached_at"))
    )
    return (
        plans.join(arm_sizes, "experiment", "left")
        .join(completion_times, "experiment", "left")
        .select(
            "experiment",
            "n_per_variant",
            *(coalesce_zero(f"n_{arm}").alias(f"n_{arm}") for arm in ARMS),
            "reached_at",
        )
    )
