import json
import math
from collections import defaultdict
from datetime import timedelta
from statistics import NormalDist, fmean, variance

import pytest
from pyspark.sql.functions import col

from ledgermill.operators.experiments import distribution_free, queries
from ledgermill.operators.experiments.arms import ARMS
from ledgermill.operators.experiments.distribution_free import (
    compute_bootstrap_intervals,
    run_mann_whitney_tests,
)
from ledgermill.operators.experiments.inference import DEPLOY, HOLD, REJECT
from ledgermill.operators.experiments.planning import with_sample_sizes
from ledgermill.operators.experiments.scoring import score_arms, score_experiments
from ledgermill.operators.experiments.sequential import (
    COUNT_COLUMNS,
    compute_portfolio_decisions,
    run_sequential_tests,
)
from ledgermill.sources.tables import read_table
from tests.support import (
    NAN,
    assert_same_rows,
    only,
    collect_dicts,
    stored_rows,
    table,
    collect_tuples,
)
from tests.textbook import welch_t_test


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def experiments(spark, metric_type, **arms_by_name):
    """Build the observations and registry DataFrames from ``name=(control values, treatment values)``."""
    rows = [
        {"experiment": name, "arm": arm, "value": value}
        for name, arms in arms_by_name.items()
        for arm, values in zip(ARMS, arms)
        for value in values
    ]
    registry = [
        {"experiment": name, "metric_type": metric_type} for name in arms_by_name
    ]
    return table(spark, "ab_observations", rows), table(
        spark, "ab_experiments", registry
    )


def make_binary_outcomes(conversions, sample_size):
    return [1] * conversions + [0] * (sample_size - conversions)


def make_looks_df(spark, **counts_by_name):
    rows = [
        {
            "experiment": name,
            "observation": look_number,
            **dict(zip(COUNT_COLUMNS, counts)),
        }
        for name, looks in counts_by_name.items()
        for look_number, counts in enumerate(looks, start=1)
    ]
    return table(spark, "ab_looks", rows)


def read_arm_values(input_dir, column="value"):
    values = defaultdict(list)
    for row in stored_rows(input_dir, "ab_observations"):
        if row["value"] is not None and row[column] is not None:
            values[row["experiment"], row["arm"]].append(row[column])
    return values


def round_or_none(value, ndigits):
    return None if value is None else round(value, ndigits)


def test_sample_sizes_match_reference_formula(spark):
    feasible = [(0.03, 0.01, None), (0.03, 0.01, False), (0.10, 0.02, True)]
    infeasible = [(0.5, 0.0, True), (0.99, 0.02, True), (NAN, 0.1, True)]
    schema = "baseline_rate double, mde_absolute double, two_tailed boolean"
    result_df = with_sample_sizes(spark.createDataFrame(feasible + infeasible, schema))
    assert collect_tuples(result_df, "n_per_variant", "n_total") == [
        (5301, 10602),
        (4176, 8352),
        (3841, 7682),
        *[(None, None)] * 3,
    ]


def test_z_test_statistics_and_recommendations(spark):
    inputs = experiments(
        spark,
        "proportion",
        better=(make_binary_outcomes(180, 6000), make_binary_outcomes(240, 6000)),
        worse=(make_binary_outcomes(240, 6000), make_binary_outcomes(180, 6000)),
        unclear=(
            make_binary_outcomes(15, 500),
            [*make_binary_outcomes(16, 500), 2, NAN, None],
        ),
        from_zero=(make_binary_outcomes(0, 100), make_binary_outcomes(5, 100)),
        all_zero=([0, 0], [0]),
        one_armed=([1], []),
    )
    columns = (
        "experiment",
        "relative_lift_pct",
        "statistic",
        "p_value",
        "ci_low",
        "ci_high",
        "recommendation",
    )
    assert_same_rows(
        collect_tuples(score_experiments(*inputs), *columns),
        [
            ("better", 33.33, 2.9803, 0.002879, 0.00343, 0.01657, DEPLOY),
            ("worse", -25.0, -2.9803, 0.002879, -0.01657, -0.00343, REJECT),
            ("unclear", 6.67, 0.1825, 0.855225, -0.01948, 0.02348, HOLD),
            ("from_zero", 0.0, 2.2646, 0.02354, 0.00728, 0.09272, DEPLOY),
            ("all_zero", 0.0, 0.0, 1.0, 0.0, 0.0, HOLD),
            ("one_armed", None, None, None, None, None, HOLD),
        ],
    )


def test_welch_test_statistics_and_recommendations(spark):
    control = [1, 2, 3, 4, 5]
    treatment = [2, 4, 6, 8, 10, 12]
    inputs = experiments(
        spark,
        "continuous",
        plain=(control, [*treatment, NAN]),
        huge_mean=(
            [value + 1e9 for value in control],
            [value + 1e9 for value in treatment],
        ),
        one_value=([1], treatment),
        constant=([0.1] * 7, [0.3] * 7),
        no_data=([], []),
    )
    columns = (
        "experiment",
        "absolute_lift",
        "statistic",
        "p_value",
        "ci_low",
        "ci_high",
        "recommendation",
    )
    assert_same_rows(
        collect_tuples(score_experiments(*inputs), *columns),
        [
            ("plain", 4.0, 2.3764, 0.049284, 0.1922, 7.8078, DEPLOY),
            ("huge_mean", 4.0, 2.3764, 0.049284, 0.1922, 7.8078, DEPLOY),
            ("one_value", 6.0, None, None, None, None, HOLD),
            ("constant", 0.2, None, None, None, None, HOLD),
            ("no_data", None, None, None, None, None, HOLD),
        ],
    )


def test_scores_two_dataframes_without_registry(spark):
    control_df, treatment_df = (
        spark.range(6000).select((col("id") < conversions).alias("paid"))
        for conversions in (180, 240)
    )
    result_df = score_arms(control_df, treatment_df, "paid", alpha=0.001)
    assert collect_tuples(result_df, "p_value", "recommendation") == [(0.002879, HOLD)]
    with pytest.raises(ValueError, match="metric_type"):
        score_arms(control_df, treatment_df, "paid", metric_type="Proportion")


def test_welch_jobs_match_reference_implementation(spark, folder):
    values = read_arm_values(folder)
    metric_types = {
        row["experiment"]: row["metric_type"]
        for row in stored_rows(folder, "ab_experiments")
    }

    def build_expected_row(name):
        statistic, p_value = welch_t_test(*(values[name, arm] for arm in ARMS))
        return (
            name,
            *(len(values[name, arm]) for arm in ARMS),
            round_or_none(statistic, 4),
            round_or_none(p_value, 6),
        )

    columns = ("experiment", "n_control", "n_treatment", "statistic", "p_value")
    continuous_rows = [
        build_expected_row(name)
        for name, metric_type in metric_types.items()
        if metric_type == "continuous"
    ]
    assert_same_rows(
        collect_tuples(queries.ab_welch(spark, folder), *columns), continuous_rows
    )

    non_proportion_rows = [
        build_expected_row(name)
        for name, metric_type in metric_types.items()
        if metric_type not in ("proportion", None)
    ]
    proportion_rows = collect_tuples(queries.ab_proportion(spark, folder), *columns)
    for job in (queries.ab_test, queries.ab_decision):
        assert_same_rows(
            collect_tuples(job(spark, folder), *columns),
            non_proportion_rows + proportion_rows,
        )


def test_full_results_are_saved_as_json(spark, awkward_dir, tmp_path):
    result_df = queries.ab_test(spark, awkward_dir, str(tmp_path / "out"))
    records = [
        json.loads(line)
        for file in (tmp_path / "out").glob("part-*")
        for line in file.read_bytes().splitlines()
    ]
    assert (
        len(records)
        == result_df.count()
        == len(stored_rows(awkward_dir, "ab_experiments"))
    )
    required_fields = {
        "timestamp",
        "control_metric",
        "relative_lift_pct",
        "ci_low",
        "ci_high",
    }
    assert all(required_fields <= record.keys() for record in records)


def test_enrolment_check_matches_reference_implementation(spark, folder):
    timestamps = read_arm_values(folder, "observed_at")
    expected = []
    for plan in stored_rows(folder, "ab_experiments"):
        arms = [sorted(timestamps[plan["experiment"], arm]) for arm in ARMS]
        p1, mde, sample_size, reached_at = (
            plan["baseline_rate"],
            plan["mde_absolute"],
            None,
            None,
        )
        if p1 is not None and mde and 0 <= (p2 := p1 + mde) <= 1:
            tails = 1 if plan["two_tailed"] is False else 2
            quantiles = map(
                NormalDist().inv_cdf,
                (1 - (plan["alpha"] or 0.05) / tails, plan["power"] or 0.8),
            )
            variances = ((p1 + p2) * (1 - (p1 + p2) / 2), p1 * (1 - p1) + p2 * (1 - p2))
            sample_size = math.ceil(
                (sum(z * math.sqrt(var) for z, var in zip(quantiles, variances)) / mde)
                ** 2
            )
            reached_at = (
                max(arm[sample_size - 1] for arm in arms)
                if min(map(len, arms)) >= sample_size
                else None
            )
        expected.append((plan["experiment"], sample_size, *map(len, arms), reached_at))
    assert any(row[-1] for row in expected)
    assert_same_rows(
        collect_tuples(queries.experiment_enrolment_check(spark, folder)), expected
    )


def test_transaction_lift_matches_per_wallet_reference_implementation(spark, folder):
    exposures = defaultdict(list)
    payments = defaultdict(list)
    outcomes = defaultdict(list)
    for row in stored_rows(folder, "ab_assignments"):
        if row["from_address"] is not None and row["arm"] in ARMS:
            exposures[row["experiment"], row["from_address"]].append(
                (row["assigned_at"], row["arm"])
            )
    for row in stored_rows(folder, "chain_transactions"):
        if row["status"] == "confirmed" and row["timestamp"]:
            payments[row["from_address"]].append(
                (row["timestamp"], row["amount_usd"] or 0)
            )
    for (name, wallet), assignments in exposures.items():
        start, arm = min(assignments)
        if all(assigned_arm == arm for _, assigned_arm in assignments):
            amounts = [
                amount
                for ts, amount in payments[wallet]
                if start <= ts < start + timedelta(days=14)
            ]
            outcomes[name, "volume", arm].append(sum(amounts))
            outcomes[name, "conversion", arm].append(bool(amounts))

    results = collect_dicts(queries.ab_transaction_lift(spark, folder))
    assert {(row["experiment"], row["metric"]) for row in results} == {
        key[:2] for key in outcomes
    }
    for name, metric, *actual in map(dict.values, results):
        control, treatment = arms = [outcomes[name, metric, arm] for arm in ARMS]
        statistic, p_value = welch_t_test(*arms) if metric == "volume" else (None, None)
        if metric == "conversion" and control and treatment:
            pooled_rate = fmean(control + treatment)
            std_error = math.sqrt(
                pooled_rate
                * (1 - pooled_rate)
                * (1 / len(control) + 1 / len(treatment))
            )
            statistic = (
                (fmean(treatment) - fmean(control)) / std_error if std_error else 0.0
            )
            p_value = 2 * NormalDist().cdf(-abs(statistic))
        means = (fmean(arm) if arm else None for arm in arms)
        assert actual == pytest.approx(
            [
                *map(len, arms),
                *means,
                round_or_none(statistic, 4),
                round_or_none(p_value, 6),
            ]
        )


def test_interim_looks_use_bonferroni_corrected_alpha(spark):
    looks = [(60, 2000, 80, 2000), (120, 4000, 160, 4000), (180, 6000, 240, 6000)]
    looks_df = make_looks_df(spark, shop=looks)
    result_df = run_sequential_tests(looks_df.union(looks_df)).orderBy("observation")
    assert collect_tuples(
        result_df, "p_value", "alpha_corrected", "recommendation"
    ) == [
        (0.085307, 0.016667, HOLD),
        (0.014957, 0.016667, DEPLOY),
        (0.002879, 0.016667, DEPLOY),
    ]


def test_fdr_correction_holds_single_winner_among_many_flat_experiments(spark):
    winning_looks = [(120, 4000, 160, 4000), (9, 1, 0, 0)]
    flat_experiments = {f"flat{i}": [(5, 100, 5, 100)] for i in range(9)}
    assert (
        only(compute_portfolio_decisions(make_looks_df(spark, win=winning_looks)))[
            "recommendation"
        ]
        == DEPLOY
    )
    decision = only(
        compute_portfolio_decisions(
            make_looks_df(spark, win=winning_looks, **flat_experiments)
        ).filter("experiment = 'win'")
    )
    assert (
        decision["observation"],
        decision["q_value"],
        decision["recommendation"],
    ) == (1, pytest.approx(0.14957), HOLD)


def test_mann_whitney_u_matches_pair_count_and_is_invariant_to_monotonic_transform(
    spark,
):
    arms = ([0, 0, 1, 3, 3], [0, 3, 3, 50])
    inputs = experiments(
        spark,
        "continuous",
        raw=arms,
        stretched=[[math.exp(value) for value in arm] for arm in arms],
    )
    raw, transformed = (
        row[1:] for row in collect_tuples(run_mann_whitney_tests(*inputs))
    )
    assert raw == transformed
    assert raw[2] == sum((t > c) + (t == c) / 2 for c in arms[0] for t in arms[1])


@pytest.mark.parametrize(
    "values_per_block", [20_000, 300], ids=["whole arms", "arms in blocks"]
)
def test_bootstrap_intervals_are_close_to_normal_approximation(
    spark, large_dir, monkeypatch, values_per_block
):
    monkeypatch.setattr(distribution_free, "VALUES_PER_BLOCK", values_per_block)
    values = read_arm_values(large_dir)
    intervals = collect_tuples(queries.ab_bootstrap_interval(spark, large_dir))
    assert len(intervals) >= 5
    for name, *sizes, lift, ci_low, ci_high in intervals:
        control, treatment = arms = [values[name, arm] for arm in ARMS]
        std_error = math.sqrt(sum(variance(arm) / len(arm) for arm in arms))
        assert [*sizes, lift] == pytest.approx(
            [len(control), len(treatment), fmean(treatment) - fmean(control)]
        )
        assert [ci_low, ci_high] == pytest.approx(
            [lift - 1.96 * std_error, lift + 1.96 * std_error],
            abs=0.6 * std_error + 1e-9,
        )


def test_bootstrap_depends_on_seed_but_not_on_row_order(spark, awkward_dir):
    observations_df, registry_df = (
        read_table(spark, awkward_dir, name)
        for name in ("ab_observations", "ab_experiments")
    )
    intervals = sorted(
        collect_tuples(compute_bootstrap_intervals(observations_df, registry_df))
    )
    assert [name for name, *_ in intervals] == ["flat", "mean"]
    assert_same_rows(
        collect_tuples(
            compute_bootstrap_intervals(observations_df.repartition(5), registry_df)
        ),
        intervals,
    )
    assert (
        sorted(
            collect_tuples(
                compute_bootstrap_intervals(observations_df, registry_df, seed=1)
            )
        )
        != intervals
    )
