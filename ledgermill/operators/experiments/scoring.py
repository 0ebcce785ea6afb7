"""Score experiments from a long-format observations table with ``experiment``, ``arm`` and ``value`` columns."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, lit, when

from ledgermill.functions.columns import alias_columns
from ledgermill.functions.dates import run_timestamp
from ledgermill.operators.experiments.arms import (
    CONTINUOUS,
    CONTROL,
    DEFAULT_ALPHA,
    PROPORTION,
    TREATMENT,
    conversion_counts,
    has_valid_arm,
    is_binary,
    moment_aggregates,
    filter_by_metric_type,
    fill_registry_defaults,
)
from ledgermill.operators.experiments.inference import welch_test, with_verdict, z_test


def run_proportion_tests(observations: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the rates, lift, z-test and confidence interval for each registered conversion experiment."""
    arm_counts = (
        observations.filter(has_valid_arm())
        .groupBy("experiment")
        .agg(*conversion_counts())
    )
    experiments = filter_by_metric_type(registry, PROPORTION).join(
        arm_counts, "experiment", "left"
    )
    return experiments.select("experiment", *alias_columns(z_test().figures()))


def run_welch_tests(observations: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the means, lift, Welch's t-test and confidence interval for each registered continuous experiment."""
    arm_stats = (
        observations.filter(has_valid_arm())
        .groupBy("experiment")
        .agg(*moment_aggregates())
    )
    experiments = filter_by_metric_type(registry, CONTINUOUS).join(
        arm_stats, "experiment", "left"
    )
    return experiments.select("experiment", *alias_columns(welch_test().figures()))


def score_experiments(
    observations: DataFrame, registry: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Compute test results and a recommendation for each registered experiment in one pass over the observations.

    Proportion metrics use the z-test. All other metric types use Welch's t-test, which accepts any numeric values.
    """
    arm_stats = (
        observations.filter(has_valid_arm())
        .groupBy("experiment")
        .agg(*conversion_counts(), *moment_aggregates())
    )
    is_proportion = col("metric_type") == PROPORTION
    z_test_cols = z_test().figures()
    welch_cols = welch_test().figures()
    results = (
        fill_registry_defaults(registry)
        .join(arm_stats, "experiment", "left")
        .select(
            "experiment",
            run_timestamp(as_of).alias("timestamp"),
            when(is_proportion, PROPORTION).otherwise(CONTINUOUS).alias("metric_type"),
            *(
                when(is_proportion, z_test_cols[name])
                .otherwise(welch_cols[name])
                .alias(name)
                for name in z_test_cols
            ),
            "alpha",
        )
    )
    return with_verdict(results)


def score_arms(
    control: DataFrame,
    treatment: DataFrame,
    value_col: str = "value",
    metric_type: str = PROPORTION,
    alpha: float = DEFAULT_ALPHA,
    experiment: str = "ab_test",
) -> DataFrame:
    """Score a single unregistered experiment from separate control and treatment DataFrames."""
    if metric_type not in (PROPORTION, CONTINUOUS):
        raise ValueError(
            f"metric_type must be {PROPORTION!r} or {CONTINUOUS!r}, not {metric_type!r}"
        )
    control_observations, treatment_observations = (
        df.select(
            *alias_columns(
                {
                    "experiment": lit(experiment),
                    "arm": lit(arm),
                    "value": col(value_col).cast("double"),
                }
            )
        )
        for arm, df in {CONTROL: control, TREATMENT: treatment}.items()
    )
    registry = control.sparkSession.range(1).select(
        *alias_columns(
            {
                "experiment": lit(experiment),
                "metric_type": lit(metric_type),
                "alpha": lit(alpha),
            }
        )
    )
    return score_experiments(
        control_observations.unionByName(treatment_observations), registry
    )


def compute_segment_lifts(
    observations: DataFrame, registry: DataFrame, segment_col: str = "segment"
) -> DataFrame:
    """Test each conversion experiment per segment, with a Bonferroni correction across its segments."""
    z_test_cols = z_test().figures()
    output_cols = ("n_control", "n_treatment", "absolute_lift", "statistic", "p_value")
    n_segments = count("*").over(Window.partitionBy("experiment"))
    results = (
        observations.filter(has_valid_arm() & is_binary())
        .groupBy("experiment", segment_col)
        .agg(*conversion_counts())
        .join(filter_by_metric_type(registry, PROPORTION), "experiment")
        .withColumn("alpha", col("alpha") / n_segments)
        .withColumns(z_test_cols)
    )
    return with_verdict(results).select(
        "experiment", segment_col, *output_cols, "significant"
    )
