"""Sequential testing over interim analyses ("looks"). Each look is a numbered snapshot of cumulative counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    count,
    desc,
    isnotnull,
    lit,
    max_by,
    row_number,
)

from ledgermill.functions.dates import week_start
from ledgermill.operators.experiments.arms import (
    DEFAULT_ALPHA,
    PROPORTION,
    conversion_counts,
    has_valid_arm,
    is_binary,
    filter_by_metric_type,
)
from ledgermill.operators.experiments.inference import (
    has_valid_counts,
    with_verdict,
    z_test,
)
from ledgermill.plans.joins import lookup_join

COUNT_COLUMNS = ("conv_control", "n_control", "conv_treatment", "n_treatment")


def run_sequential_tests(looks: DataFrame, alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """Return the z-test result and recommendation at each look, Bonferroni-corrected across the experiment's looks.

    Counts are used as reported. A look with invalid counts still counts towards the correction but has null statistics.
    """
    distinct_looks = looks.select(
        "experiment", "observation", *COUNT_COLUMNS
    ).distinct()
    return _score_looks(
        distinct_looks, alpha / count("*").over(Window.partitionBy("experiment"))
    )


def run_weekly_sequential_tests(
    observations: DataFrame, registry: DataFrame
) -> DataFrame:
    """Like :func:`run_sequential_tests`, with one look for each week in which a conversion experiment had trials."""
    experiment_window = Window.partitionBy("experiment")
    cumulative_window = experiment_window.orderBy("week_start")
    looks = (
        observations.filter(has_valid_arm() & is_binary() & isnotnull("observed_at"))
        .groupBy("experiment", week_start("observed_at").alias("week_start"))
        .agg(*conversion_counts())
        .join(filter_by_metric_type(registry, PROPORTION), "experiment")
        .withColumns(
            {"observation": row_number().over(cumulative_window)}
            | {name: F.sum(name).over(cumulative_window) for name in COUNT_COLUMNS}
        )
    )
    return _score_looks(looks, col("alpha") / count("*").over(experiment_window))


def compute_portfolio_decisions(
    looks: DataFrame, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Score each experiment's latest valid look, applying the Benjamini-Hochberg procedure across experiments."""
    z_test_cols = z_test().figures()
    results = (
        looks.filter(has_valid_counts())
        .groupBy("experiment")
        .agg(
            F.max("observation").alias("observation"),
            *(max_by(name, "observation").alias(name) for name in COUNT_COLUMNS)
        )
        .select(
            "experiment",
            "observation",
            *(z_test_cols[name].alias(name) for name in ("absolute_lift", "p_value"))
        )
    )
    adjusted_results = lookup_join(results, _compute_q_values(results), ["p_value"])
    return with_verdict(adjusted_results, lit(false_discovery_rate), "q_value").drop(
        "significant"
    )


def _score_looks(looks: DataFrame, corrected_alpha: Column) -> DataFrame:
    results = looks.withColumn("alpha", corrected_alpha).withColumns(z_test().figures())
    return with_verdict(results).withColumn("alpha_corrected", bround("alpha", 6))


def _compute_q_values(results: DataFrame) -> DataFrame:
    """Compute the Benjamini-Hochberg q-value for each distinct p-value.

    P-values are rounded to six decimals, so the unpartitioned windows process at most 1,000,001 rows regardless of
    the number of experiments.
    """
    p_value_rank = F.sum("count").over(Window.orderBy("p_value"))
    n_experiments = F.sum("count").over(Window.partitionBy())
    return (
        results.groupBy("p_value")
        .count()
        .withColumn("bound", col("p_value") * n_experiments / p_value_rank)
        .select(
            "p_value",
            F.min("bound").over(Window.orderBy(desc("p_value"))).alias("q_value"),
        )
    )
