"""Analysis of wallet-randomised experiments, using metrics from each wallet's subsequent payments."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    bround,
    col,
    count,
    count_if,
    covar_samp,
    first,
    inline,
    lit,
    signum,
    sqrt,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from ledgermill.functions.columns import alias_columns, coalesce_false, coalesce_zero
from ledgermill.functions.dates import micros_between, timedelta_to_micros
from ledgermill.functions.money import micros_to_dollars, micros
from ledgermill.functions.rules import has_sender, is_confirmed, is_failed
from ledgermill.functions.statistics import sample_variance
from ledgermill.operators.experiments.arms import (
    ARMS,
    CONTROL,
    DEFAULT_TREATMENT_SHARE,
    TREATMENT,
    conversion_counts,
    has_valid_arm,
    moment_aggregates,
    per_arm_aggregates,
    fill_registry_defaults,
)
from ledgermill.operators.experiments.inference import evidence, welch_test, z_test
from ledgermill.plans.joins import lookup_join
from ledgermill.plans.staging import stage

BOTH_ARMS = "both"
OBSERVATION_PERIOD = timedelta(days=14)
SRM_P_VALUE_THRESHOLD = 0.001


def resolve_wallet_arms(assignments: DataFrame) -> DataFrame:
    """Return one row per experiment and wallet with its ``arm`` (or ``both``) and first exposure time, ``start``."""
    only_in_arm = {arm: bool_and(col("arm") == arm) for arm in ARMS}
    return (
        assignments.filter(has_sender() & has_valid_arm())
        .groupBy("experiment", "from_address")
        .agg(
            when(only_in_arm[CONTROL], CONTROL)
            .when(only_in_arm[TREATMENT], TREATMENT)
            .otherwise(BOTH_ARMS)
            .alias("arm"),
            F.min("assigned_at").alias("start"),
        )
    )


def check_sample_ratio(
    assignments: DataFrame,
    registry: DataFrame,
    p_value_threshold: float = SRM_P_VALUE_THRESHOLD,
) -> DataFrame:
    """Count the wallets exposed to both arms and test the rest for sample ratio mismatch (SRM)."""
    counts = (
        resolve_wallet_arms(assignments)
        .groupBy("experiment")
        .agg(
            *(
                count_if(col("arm") == arm).alias(f"n_{arm}")
                for arm in (*ARMS, BOTH_ARMS)
            )
        )
    )
    return with_srm_test(counts, registry, p_value_threshold)


def with_srm_test(
    counts: DataFrame,
    registry: DataFrame,
    p_value_threshold: float = SRM_P_VALUE_THRESHOLD,
) -> DataFrame:
    """Add ``planned_share``, ``chi_square``, ``p_value`` and ``mismatch`` to each experiment's ``n_<arm>`` counts."""
    planned_shares = fill_registry_defaults(registry).select(
        "experiment", "treatment_share"
    )
    wallet_count = col("n_control") + col("n_treatment")
    share = col("treatment_share")
    chi_square = try_divide(
        (col("n_treatment") - wallet_count * share) ** 2,
        wallet_count * share * (1 - share),
    )
    return (
        counts.join(planned_shares, "experiment", "left")
        .fillna({"treatment_share": DEFAULT_TREATMENT_SHARE})
        .select(
            *counts.columns,
            share.alias("planned_share"),
            bround(chi_square, 4).alias("chi_square"),
            evidence(sqrt(chi_square))["p_value"].alias("p_value"),
        )
        .withColumn("mismatch", coalesce_false(col("p_value") < p_value_threshold))
    )


def aggregate_member_payments(
    assignments: DataFrame,
    payments: DataFrame,
    before: timedelta,
    after: timedelta,
    **measures: Column,
) -> DataFrame:
    """Sum each measure over every member's payments in ``[exposure - before, exposure + after)``.

    Members are wallets assigned to exactly one arm; those without payments get totals of 0. Measures can reference
    the ``exposed`` column, which is true for payments at or after the first exposure.
    """
    members = stage(
        resolve_wallet_arms(assignments).filter(col("arm") != BOTH_ARMS),
        earliest=unix_micros(F.min("start")) - timedelta_to_micros(before),
        latest=unix_micros(F.max("start")) + timedelta_to_micros(after),
    )
    # Redundant with the filter below, but this predicate can be pushed down to the scan to skip unrelated history.
    in_time_range = col("timestamp").between(
        *(timestamp_micros(lit(bound)) for bound in members.metrics.values())
    )
    member_columns = members.frame.columns
    elapsed = micros_between("start", "timestamp")
    payment_measures = (
        lookup_join(
            payments.filter(has_sender() & in_time_range), members, ["from_address"]
        )
        .filter(
            (elapsed >= -timedelta_to_micros(before))
            & (elapsed < timedelta_to_micros(after))
        )
        .withColumn("exposed", elapsed >= 0)
        .select(*member_columns, *alias_columns(measures))
    )
    return (
        payment_measures.unionByName(members.frame, allowMissingColumns=True)
        .groupBy(*member_columns)
        .agg(*(coalesce_zero(F.sum(name)).alias(name) for name in measures))
    )


def compute_transaction_lift(
    assignments: DataFrame,
    transactions: DataFrame,
    period: timedelta = OBSERVATION_PERIOD,
) -> DataFrame:
    """Test each experiment for lift in conversion (any confirmed payment) and in payment volume per member."""
    members = aggregate_member_payments(
        assignments,
        transactions.filter(is_confirmed()),
        timedelta(0),
        period,
        txns=lit(1),
        paid=micros("amount_usd"),
    )
    arm_stats = members.groupBy("experiment").agg(
        *conversion_counts(signum("txns")),
        *moment_aggregates(micros_to_dollars("paid")),
    )
    metrics = {
        "conversion": (
            z_test(),
            [try_divide(f"conv_{arm}", f"n_{arm}") for arm in ARMS],
        ),
        "volume": (welch_test(), [col(f"mean_{arm}") for arm in ARMS]),
    }
    results = [
        struct(
            lit(metric).alias("metric"),
            "n_control",
            "n_treatment",
            *(mean.alias(f"{arm}_metric") for arm, mean in zip(ARMS, means)),
            *alias_columns(evidence(test_result.statistic, test_result.p_value)),
        )
        for metric, (test_result, means) in metrics.items()
    ]
    return arm_stats.withColumn("results", array(*results)).select(
        "experiment", inline("results")
    )


def compute_cuped_lift(
    assignments: DataFrame,
    transactions: DataFrame,
    period: timedelta = OBSERVATION_PERIOD,
) -> DataFrame:
    """Compute the volume lift and its standard error, both raw and adjusted for pre-exposure volume (CUPED).

    ``theta`` is the regression slope of post-exposure on pre-exposure volume, pooled over both arms. The adjustment
    subtracts ``theta`` times the pre-exposure volume.
    """
    amount = micros("amount_usd")
    members = aggregate_member_payments(
        assignments,
        transactions.filter(is_confirmed()),
        period,
        period,
        earlier=when(~col("exposed"), amount),
        later=when(col("exposed"), amount),
    )
    members = stage(
        members.withColumns(
            {name: micros_to_dollars(name) for name in ("earlier", "later")}
        )
    ).frame
    slope = try_divide(covar_samp("earlier", "later"), sample_variance("earlier"))
    slopes = members.groupBy("experiment").agg(coalesce_zero(slope).alias("theta"))

    outcomes = {
        "raw": col("later"),
        "adjusted": col("later") - col("theta") * col("earlier"),
    }
    lifts, std_errors = {}, {}
    for name, outcome in outcomes.items():
        mean_c, mean_t = per_arm_aggregates("mean", avg, outcome)
        mean_var_c, mean_var_t = per_arm_aggregates(
            "noise",
            lambda value: try_divide(sample_variance(value), count(value)),
            outcome,
        )
        lifts[f"{name}_lift"] = mean_t - mean_c
        std_errors[f"{name}_std_error"] = sqrt(mean_var_c + mean_var_t)
    return (
        lookup_join(members, slopes, ["experiment"])
        .groupBy("experiment")
        .agg(
            *per_arm_aggregates("n", count, "later"),
            first("theta").alias("theta"),
            *alias_columns(lifts | std_errors),
        )
        .filter((col("n_control") > 1) & (col("n_treatment") > 1))
    )


def check_failure_guardrail(
    assignments: DataFrame,
    transactions: DataFrame,
    period: timedelta = OBSERVATION_PERIOD,
) -> DataFrame:
    """Compare failure rates between arms, using the delta method as wallets, not transactions, were randomised."""
    members = aggregate_member_payments(
        assignments,
        transactions,
        timedelta(0),
        period,
        txns=lit(1),
        failures=is_failed().cast("int"),
    )
    arm_stats = members.groupBy("experiment").agg(
        *per_arm_aggregates("n", count, "txns"),
        *per_arm_aggregates("txns", F.sum, "txns"),
        *per_arm_aggregates("rate", _pooled_rate, "failures", "txns"),
        *per_arm_aggregates("variance", _pooled_rate_variance, "failures", "txns"),
    )
    std_error = sqrt(col("variance_control") + col("variance_treatment"))
    control_is_testable, treatment_is_testable = (
        (col(f"n_{arm}") > 1) & (col(f"txns_{arm}") > 0) for arm in ARMS
    )
    return arm_stats.filter(control_is_testable & treatment_is_testable).select(
        "experiment",
        *(col(f"txns_{arm}").alias(f"{arm}_txns") for arm in ARMS),
        *(col(f"rate_{arm}").alias(f"{arm}_failure_rate") for arm in ARMS),
        *alias_columns(
            evidence(try_divide(col("rate_treatment") - col("rate_control"), std_error))
        ),
    )


def _pooled_rate(events: Column, trials: Column) -> Column:
    return try_divide(F.sum(events), F.sum(trials))


def _pooled_rate_variance(events: Column, trials: Column) -> Column:
    """Return an aggregate expression for the variance of :func:`_pooled_rate`, estimated from per-member residuals."""
    events = events.cast("double")
    trials = trials.cast("double")
    rate = _pooled_rate(events, trials)
    member_count = count(trials)
    squared_residuals = (
        F.sum(events**2)
        - 2 * rate * F.sum(events * trials)
        + rate**2 * F.sum(trials**2)
    )
    # Force an exact zero when all members have the same rate; the three sums cancel only up to floating-point error.
    member_rate = try_divide(events, trials)
    squared_residuals = when(F.min(member_rate) == F.max(member_rate), 0.0).otherwise(
        squared_residuals
    )
    return try_divide(
        member_count * squared_residuals, (member_count - 1) * F.sum(trials) ** 2
    )
