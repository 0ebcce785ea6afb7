"""Entry points for experiment jobs that read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgermill.operators.experiments import (
    distribution_free,
    planning,
    readout,
    scoring,
    sequential,
    wallets,
)
from ledgermill.operators.experiments.arms import DEFAULT_ALPHA, DEFAULT_POWER
from ledgermill.plans.staging import new_staging_path
from ledgermill.sources.tables import overwrite_json, read_table, read_transactions


def sample_size_plan(
    spark: SparkSession,
    data_dir: str,
    alpha: float = DEFAULT_ALPHA,
    power: float = DEFAULT_POWER,
) -> DataFrame:
    """Compute the sample size needed to detect a given lift in success rate, per chain and transaction type."""
    return planning.sample_size_plan(
        read_transactions(spark, data_dir), alpha=alpha, power=power
    )


def experiment_enrolment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and when each experiment reached its planned sample size."""
    return planning.check_enrolment(*_read_observations_and_registry(spark, data_dir))


def ab_proportion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a two-proportion z-test for each conversion experiment."""
    return scoring.run_proportion_tests(
        *_read_observations_and_registry(spark, data_dir)
    )


def ab_welch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test for each continuous experiment."""
    return scoring.run_welch_tests(*_read_observations_and_registry(spark, data_dir))


def ab_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's recommendation with its per-arm metrics, relative lift and confidence interval."""
    return scoring.score_experiments(
        *_read_observations_and_registry(spark, data_dir)
    ).drop("timestamp")


def ab_test(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score all registered experiments, write the full results as JSON and return the recommendations."""
    results = scoring.score_experiments(
        *_read_observations_and_registry(spark, data_dir)
    )
    saved_results = overwrite_json(
        results, output_dir or new_staging_path(spark, "experiment-results")
    )
    return saved_results.drop(
        "timestamp",
        "control_metric",
        "treatment_metric",
        "relative_lift_pct",
        "ci_low",
        "ci_high",
    )


def ab_segment_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each conversion experiment per client segment, with a Bonferroni correction across segments."""
    return scoring.compute_segment_lifts(
        *_read_observations_and_registry(spark, data_dir)
    )


def ab_sequential(
    spark: SparkSession, data_dir: str, alpha: float = DEFAULT_ALPHA
) -> DataFrame:
    """Return a recommendation for each interim look reported by merchants, controlling the false positive rate."""
    output_cols = (
        "absolute_lift",
        "statistic",
        "p_value",
        "alpha_corrected",
        "significant",
        "recommendation",
    )
    results = sequential.run_sequential_tests(
        read_table(spark, data_dir, "ab_looks"), alpha
    )
    return results.select("experiment", "observation", *output_cols)


def ab_sequential_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run sequential tests on each conversion experiment's cumulative weekly counts."""
    output_cols = ("statistic", "p_value", "alpha_corrected", "significant")
    results = sequential.run_weekly_sequential_tests(
        *_read_observations_and_registry(spark, data_dir)
    )
    return results.select(
        "experiment",
        "observation",
        "week_start",
        *sequential.COUNT_COLUMNS,
        *output_cols
    )


def ab_portfolio_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final recommendations for all merchants' experiments, controlling the false discovery rate at 5%."""
    return sequential.compute_portfolio_decisions(
        read_table(spark, data_dir, "ab_looks")
    )


def ab_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Mann-Whitney U test, which is robust to outliers, for each continuous experiment."""
    return distribution_free.run_mann_whitney_tests(
        *_read_observations_and_registry(spark, data_dir)
    )


def ab_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a bootstrap confidence interval for each continuous experiment's lift, using 500 resamples."""
    return distribution_free.compute_bootstrap_intervals(
        *_read_observations_and_registry(spark, data_dir)
    )


def ab_sample_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for randomisation errors: wallets assigned to both arms, and sample ratio mismatch (SRM)."""
    registry = read_table(spark, data_dir, "ab_experiments")
    return wallets.check_sample_ratio(
        read_table(spark, data_dir, "ab_assignments"), registry
    )


def ab_transaction_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lift in wallets' payment frequency and volume in the two weeks after exposure."""
    return wallets.compute_transaction_lift(
        *_read_assignments_and_transactions(spark, data_dir)
    )


def ab_variance_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the volume lift with CUPED, using each wallet's pre-exposure spend to reduce the standard error."""
    return wallets.compute_cuped_lift(
        *_read_assignments_and_transactions(spark, data_dir)
    )


def ab_failure_guardrail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether a treatment changes the transaction failure rate."""
    return wallets.check_failure_guardrail(
        *_read_assignments_and_transactions(spark, data_dir)
    )


def experiment_readout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    effect: float = readout.DEFAULT_MDE,
    power: float = DEFAULT_POWER,
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Build each wallet experiment's readout (sample size, checks, test and recommendation) and write it as JSON."""
    registry = read_table(spark, data_dir, "ab_experiments")
    assignments, transactions = _read_assignments_and_transactions(spark, data_dir)
    results = readout.build_conversion_readout(
        assignments, transactions, registry, effect, power, alpha
    )
    saved_results = overwrite_json(
        results, output_dir or new_staging_path(spark, "experiment-readouts")
    )
    check_cols = (
        "baseline_rate",
        "n_per_variant",
        "n_control",
        "n_treatment",
        "size_reached",
        "mismatch",
    )
    test_cols = (
        "control_metric",
        "treatment_metric",
        "absolute_lift",
        "relative_lift_pct",
        "p_value",
        "ci_low",
        "ci_high",
    )
    return saved_results.select("experiment", *check_cols, *test_cols, "recommendation")


def _read_observations_and_registry(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "ab_observations"), read_table(
        spark, data_dir, "ab_experiments"
    )


def _read_assignments_and_transactions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "ab_assignments"), read_transactions(
        spark, data_dir
    )
