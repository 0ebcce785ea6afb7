"""Test statistics and recommendations, as column expressions over the per-arm aggregates from ``arms``."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    lit,
    nullif,
    sqrt,
    try_divide,
    when,
)

from ledgermill.functions.columns import ColumnOrName, column, coalesce_false
from ledgermill.functions.statistics import (
    normal_two_sided_tail,
    t_critical_95,
    t_two_sided_tail,
)
from ledgermill.operators.experiments.arms import ARMS

# Recommendation labels shown to experiment owners.
DEPLOY = "DEPLOY treatment variant"
REJECT = "REJECT — treatment is worse"
HOLD = "HOLD — not significant"

# Confidence intervals are always 95%, regardless of the experiment's alpha.
_NORMAL_CRITICAL_95 = 1.96


@dataclass(frozen=True)
class HypothesisTestResult:
    """The unrounded result of a two-sided test of treatment against control."""

    sizes: tuple[Column, Column]
    control: Column
    treatment: Column
    lift: Column
    margin: Column
    statistic: Column
    p_value: Column
    places: int

    def figures(self) -> dict[str, Column]:
        """Return the rounded output columns. If an arm is empty, the lift is null and only the sample sizes are set."""
        has_lift = self.lift.isNotNull()
        relative_lift = when(
            has_lift, coalesce(try_divide(100 * self.lift, self.control), lit(0.0))
        )
        return {
            **{
                f"n_{arm}": coalesce(size, lit(0))
                for arm, size in zip(ARMS, self.sizes)
            },
            "control_metric": bround(when(has_lift, self.control), self.places),
            "treatment_metric": bround(when(has_lift, self.treatment), self.places),
            "absolute_lift": bround(self.lift, self.places),
            "relative_lift_pct": bround(relative_lift, 2),
            **evidence(self.statistic, self.p_value),
            "ci_low": bround(self.lift - self.margin, self.places),
            "ci_high": bround(self.lift + self.margin, self.places),
        }


def evidence(statistic: Column, p_value: Column | None = None) -> dict[str, Column]:
    """Return the rounded statistic and p-value columns. Without ``p_value``, the statistic is treated as a z-score."""
    p_value = normal_two_sided_tail(statistic) if p_value is None else p_value
    return {"statistic": bround(statistic, 4), "p_value": bround(p_value, 6)}


def has_valid_counts() -> Column:
    """Check that each arm has at least one trial and a conversion count between 0 and its trial count."""
    is_control_valid, is_treatment_valid = (
        (col(f"n_{arm}") > 0) & col(f"conv_{arm}").between(0, col(f"n_{arm}"))
        for arm in ARMS
    )
    return is_control_valid & is_treatment_valid


def z_test() -> HypothesisTestResult:
    """Build a two-proportion z-test from ``n_<arm>`` and ``conv_<arm>``.

    The statistic uses the pooled standard error and is 0 if all trials have the same outcome. The confidence
    interval uses the unpooled standard error.
    """
    n_c, n_t = (
        when(has_valid_counts(), col(f"n_{arm}").cast("double")) for arm in ARMS
    )
    conv_c, conv_t = (col(f"conv_{arm}").cast("double") for arm in ARMS)
    rate_c = conv_c / n_c
    rate_t = conv_t / n_t
    pooled_rate = (conv_c + conv_t) / (n_c + n_t)
    # Use a single division so that floating-point error does not shift a lift that falls exactly on a rounding tie.
    lift = (conv_t * n_c - conv_c * n_t) / (n_c * n_t)
    pooled_se = sqrt(bernoulli_variance(pooled_rate) * (1 / n_c + 1 / n_t))
    statistic = when(pooled_se == 0, 0.0).otherwise(try_divide(lift, pooled_se))
    return HypothesisTestResult(
        sizes=(col("n_control"), col("n_treatment")),
        control=rate_c,
        treatment=rate_t,
        lift=lift,
        margin=_NORMAL_CRITICAL_95
        * sqrt(bernoulli_variance(rate_c) / n_c + bernoulli_variance(rate_t) / n_t),
        statistic=statistic,
        p_value=normal_two_sided_tail(statistic),
        places=5,
    )


def welch_test() -> HypothesisTestResult:
    """Build Welch's t-test from ``size_<arm>``, ``mean_<arm>`` and ``variance_<arm>``.

    The statistic is null if either arm has a single value or both have zero variance. The p-value uses the
    Welch-Satterthwaite degrees of freedom, while the confidence interval uses the pooled degrees of freedom.
    """
    n_c, n_t = (col(f"size_{arm}") for arm in ARMS)
    se_sq_c, se_sq_t = (try_divide(f"variance_{arm}", f"size_{arm}") for arm in ARMS)
    lift_variance = nullif(se_sq_c + se_sq_t, lit(0.0))
    dof = try_divide(
        lift_variance**2,
        try_divide(se_sq_c**2, n_c - 1) + try_divide(se_sq_t**2, n_t - 1),
    )
    lift = col("mean_treatment") - col("mean_control")
    statistic = lift / sqrt(lift_variance)
    return HypothesisTestResult(
        sizes=(n_c, n_t),
        control=col("mean_control"),
        treatment=col("mean_treatment"),
        lift=lift,
        margin=sqrt(lift_variance) * t_critical_95(n_c + n_t - 2),
        statistic=statistic,
        p_value=t_two_sided_tail(statistic, dof),
        places=4,
    )


def bernoulli_variance(rate: Column) -> Column:
    return rate * (1 - rate)


def with_verdict(
    results: DataFrame, alpha: ColumnOrName = "alpha", p_value_col: str = "p_value"
) -> DataFrame:
    """Add the ``significant`` and ``recommendation`` columns.

    Both are derived from the rounded output columns so that readers can verify them. As a result, a significant
    positive lift that rounds to zero in ``absolute_lift`` is reported as REJECT.
    """
    recommendation = (
        when(~col("significant"), HOLD)
        .when(col("absolute_lift") > 0, DEPLOY)
        .otherwise(REJECT)
    )
    with_significance = results.withColumn(
        "significant", coalesce_false(col(p_value_col) < column(alpha))
    )
    return with_significance.withColumn("recommendation", recommendation)
