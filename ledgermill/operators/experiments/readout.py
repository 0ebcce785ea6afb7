"""Decision readouts for wallet experiments, with one row per experiment."""

from datetime import datetime, timedelta
from math import isfinite

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, least, lit, signum

from ledgermill.functions.columns import alias_columns, coalesce_false
from ledgermill.functions.dates import run_timestamp
from ledgermill.functions.rules import is_confirmed
from ledgermill.operators.experiments.arms import (
    DEFAULT_ALPHA,
    DEFAULT_POWER,
    conversion_counts,
)
from ledgermill.operators.experiments.inference import with_verdict, z_test
from ledgermill.operators.experiments.planning import (
    validate_alpha_and_power,
    with_sample_sizes,
)
from ledgermill.operators.experiments.wallets import (
    OBSERVATION_PERIOD,
    aggregate_member_payments,
    with_srm_test,
)

DEFAULT_MDE = 0.05


def build_conversion_readout(
    assignments: DataFrame,
    transactions: DataFrame,
    registry: DataFrame,
    effect: float = DEFAULT_MDE,
    power: float = DEFAULT_POWER,
    alpha: float = DEFAULT_ALPHA,
    period: timedelta = OBSERVATION_PERIOD,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return the sample size plan, checks, conversion test and recommendation for each experiment with members.

    A member converts by making a confirmed payment within ``period`` of exposure. The baseline is the conversion rate
    over the same period before exposure, and the sample is sized to detect an absolute lift of ``effect`` over it. The
    registry only supplies the planned split. ``size_reached`` and ``mismatch`` are informational and do not affect
    the recommendation.

    Insufficient data does not raise an error: an empty arm yields null statistics and a HOLD recommendation, and the
    planned size is null if the baseline plus ``effect`` falls outside [0, 1]. All metrics come from a single
    aggregation of the members' payments.
    """
    validate_alpha_and_power(alpha, power)
    if effect == 0 or not isfinite(effect):
        raise ValueError("The effect must be a number other than 0")
    period_flags = {
        "earlier": (~col("exposed")).cast("int"),
        "later": col("exposed").cast("int"),
    }
    members = aggregate_member_payments(
        assignments, transactions.filter(is_confirmed()), period, period, **period_flags
    )
    baseline_rate = count_if(col("earlier") > 0) / count("*")
    arm_stats = members.groupBy("experiment").agg(
        baseline_rate.alias("baseline_rate"), *conversion_counts(signum("later"))
    )

    plan_params = {
        "mde_absolute": lit(float(effect)),
        "power": lit(power),
        "alpha": lit(alpha),
    }
    plans = with_sample_sizes(
        with_srm_test(arm_stats, registry).withColumns(plan_params)
    )
    results = plans.select(
        "experiment",
        *plan_params,
        "baseline_rate",
        "n_per_variant",
        coalesce_false(least("n_control", "n_treatment") >= col("n_per_variant")).alias(
            "size_reached"
        ),
        "planned_share",
        col("p_value").alias("split_p_value"),
        "mismatch",
        *alias_columns(z_test().figures()),
    )
    return with_verdict(results).withColumn("generated_at", run_timestamp(as_of))
