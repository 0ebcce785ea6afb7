"""Experiment arms, metric types and the per-arm aggregates used by the hypothesis tests."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, when

from ledgermill.functions.columns import ColumnOrName, column, nan_as_null
from ledgermill.functions.statistics import sample_variance

CONTROL = "control"
TREATMENT = "treatment"
ARMS = (CONTROL, TREATMENT)

PROPORTION = "proportion"
CONTINUOUS = "continuous"

DEFAULT_ALPHA = 0.05
DEFAULT_POWER = 0.8
DEFAULT_TREATMENT_SHARE = 0.5


def has_valid_arm() -> Column:
    return col("arm").isin(*ARMS)


def is_binary(value: ColumnOrName = "value") -> Column:
    return (column(value) == 0) | (column(value) == 1)


def per_arm_aggregates(
    prefix: str, agg_func: Callable[..., Column], *values: ColumnOrName
) -> list[Column]:
    """Return the conditional aggregates ``<prefix>_control`` and ``<prefix>_treatment``, one per arm."""
    return [
        agg_func(*(when(col("arm") == arm, column(value)) for value in values)).alias(
            f"{prefix}_{arm}"
        )
        for arm in ARMS
    ]


def conversion_counts(value: ColumnOrName = "value") -> list[Column]:
    """Return the aggregates ``n_<arm>`` and ``conv_<arm>``, ignoring values other than 0 and 1."""
    return [
        *per_arm_aggregates("n", count_if, is_binary(value)),
        *per_arm_aggregates("conv", count_if, column(value) == 1),
    ]


def moment_aggregates(value: ColumnOrName = "value") -> list[Column]:
    """Return the aggregates ``size_<arm>``, ``mean_<arm>`` and ``variance_<arm>``, ignoring nulls and NaNs."""
    clean_value = nan_as_null(value)
    agg_funcs = {"size": count, "mean": avg, "variance": sample_variance}
    return [
        expr
        for prefix, agg_func in agg_funcs.items()
        for expr in per_arm_aggregates(prefix, agg_func, clean_value)
    ]


def fill_registry_defaults(registry: DataFrame) -> DataFrame:
    """Apply defaults to experiment settings that are null or missing from the registry's schema."""

    def col_or_null(name: str) -> Column:
        return col(name) if name in registry.columns else lit(None)

    def double_or_null(name: str) -> Column:
        return nan_as_null(col_or_null(name).cast("double"))

    share = double_or_null("treatment_share")
    return registry.withColumns(
        {
            "metric_type": coalesce(col_or_null("metric_type"), lit(PROPORTION)),
            "alpha": coalesce(double_or_null("alpha"), lit(DEFAULT_ALPHA)),
            "power": coalesce(double_or_null("power"), lit(DEFAULT_POWER)),
            "two_tailed": coalesce(col_or_null("two_tailed"), lit(True)),
            "treatment_share": when((share > 0) & (share < 1), share).otherwise(
                DEFAULT_TREATMENT_SHARE
            ),
        }
    )


def filter_by_metric_type(registry: DataFrame, metric_type: str) -> DataFrame:
    """Return the name, metric type and alpha of the experiments that exactly match ``metric_type``."""
    matching = fill_registry_defaults(registry).filter(
        col("metric_type") == metric_type
    )
    return matching.select("experiment", "metric_type", "alpha")
