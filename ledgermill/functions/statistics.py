"""Normal and Student's t probabilities as JVM expressions.

Spark SQL has no error function, but it ships Apache Commons Math, whose special functions it can call by
reflection. These expressions run on rows that are already aggregated: one per experiment or interim analysis.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    count,
    exp,
    lit,
    log,
    log1p,
    sequence,
    try_divide,
    try_reflect,
    var_samp,
    when,
)

from ledgermill.functions.columns import ColumnOrName

# Above this, the t tail is within 1e-7 of the normal tail and the beta function's argument starts to lose precision.
_NORMAL_APPROX_MIN_DOF = 1e7
# At the 95% level, Newton's method needs eight iterations for the heaviest tail (one degree of freedom).
_NEWTON_STEPS = 12


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    java_class = lit(f"org.apache.commons.math3.special.{class_name}")
    return try_reflect(
        java_class, lit(method), *(value.cast("double") for value in args)
    ).cast("double")


def normal_two_sided_tail(z: Column) -> Column:
    return _call_special_function("Erf", "erfc", F.abs(z) / math.sqrt(2))


def normal_quantile(probability: Column) -> Column:
    return math.sqrt(2) * _call_special_function("Erf", "erfInv", 2 * probability - 1)


def t_two_sided_tail(t: Column, degrees: Column) -> Column:
    exact_tail = _call_special_function(
        "Beta",
        "regularizedBeta",
        try_divide(degrees, degrees + t * t),
        degrees / 2,
        lit(0.5),
    )
    return when(degrees < _NORMAL_APPROX_MIN_DOF, exact_tail).otherwise(
        normal_two_sided_tail(t)
    )


def t_critical_95(degrees: Column) -> Column:
    """Return the 0.975 quantile of Student's t, using Newton's method starting from the normal quantile."""

    def newton_step(t: Column, _: Column) -> Column:
        log_density = (
            -(degrees + 1) / 2 * log1p(t * t / degrees)
            - log(degrees) / 2
            - _call_special_function("Beta", "logBeta", degrees / 2, lit(0.5))
        )
        return t + (t_two_sided_tail(t, degrees) - 0.05) / (2 * exp(log_density))

    iterations = sequence(lit(1), lit(_NEWTON_STEPS))
    return when(
        degrees > 0, aggregate(iterations, normal_quantile(lit(0.975)), newton_step)
    )


def sample_variance(value: ColumnOrName) -> Column:
    """Aggregate to the sample variance: null for a single value and exactly 0 if all values are equal.

    Merging partial aggregates can leave ``var_samp`` slightly above 0 for equal values, and a test statistic
    would then divide by that rounding error.
    """
    all_equal = (count(value) > 1) & (F.min(value) == F.max(value))
    return when(all_equal, 0.0).otherwise(var_samp(value))
