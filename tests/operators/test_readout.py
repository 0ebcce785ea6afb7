import json

import pytest

from ledgermill.operators.experiments.inference import DEPLOY, HOLD
from ledgermill.operators.experiments.queries import experiment_readout
from ledgermill.operators.experiments.readout import build_conversion_readout
from tests.support import NAN, at, make_payment, collect_dicts, table, transactions

EXPOSURE_DATE = "2024-01-15"


def exposed(experiment: str, arm: str, wallets: list[str]) -> list[dict]:
    exposure = {"experiment": experiment, "arm": arm, "assigned_at": at(EXPOSURE_DATE)}
    return [exposure | {"from_address": wallet} for wallet in wallets]


@pytest.fixture(scope="module")
def inputs(spark):
    control_wallets, treatment_wallets = (
        [f"{prefix}{i}" for i in range(20)] for prefix in "ct"
    )
    assignments = [
        *exposed("winner", "control", control_wallets),
        *exposed("winner", "treatment", treatment_wallets),
        *exposed("one_arm", "control", ["c0"]),
        *exposed("no_members", "control", ["c0"]),
        *exposed("no_members", "treatment", ["c0"]),
    ]
    payments = [
        *(
            make_payment(wallet, time=EXPOSURE_DATE)
            for wallet in (*control_wallets[:2], *treatment_wallets[:16])
        ),
        make_payment("c0", time="2024-01-01"),
        make_payment("c1", time="2023-12-31T23:59:59.999999"),
        make_payment("c2", time="2024-01-29"),
        make_payment("c3", time="2024-01-10", status="failed"),
    ]
    registry = table(
        spark,
        "ab_experiments",
        [{"experiment": "winner", "treatment_share": 0.1, "alpha": 1e-9}],
    )
    return (
        table(spark, "ab_assignments", assignments),
        transactions(spark, payments),
        registry,
    )


def collect_readouts(*dfs, **parameters) -> dict[str, dict]:
    rows = collect_dicts(
        build_conversion_readout(*dfs, as_of=at("2024-02-01"), **parameters)
    )
    return {row["experiment"]: row for row in rows}


@pytest.fixture(scope="module")
def by_default(inputs):
    return collect_readouts(*inputs)


def test_periods_are_start_inclusive_and_end_exclusive(by_default):
    winner = by_default["winner"]
    assert (
        winner["baseline_rate"],
        winner["control_metric"],
        winner["treatment_metric"],
    ) == (1 / 40, 0.1, 0.8)


def test_recommendation_ignores_diagnostic_flags_and_registered_alpha(by_default):
    winner = by_default["winner"]
    assert (winner["size_reached"], winner["mismatch"], winner["recommendation"]) == (
        False,
        True,
        DEPLOY,
    )


def test_holds_single_arm_experiments_and_excludes_empty_ones(by_default):
    assert by_default.keys() == {"winner", "one_arm"}
    columns = (
        "baseline_rate",
        "n_per_variant",
        "size_reached",
        "p_value",
        "recommendation",
    )
    assert [by_default["one_arm"][name] for name in columns] == [
        1.0,
        None,
        False,
        None,
        HOLD,
    ]


def test_duplicate_rows_do_not_affect_readout(inputs, by_default):
    assignments, payments, registry = inputs
    assert (
        collect_readouts(
            assignments.union(assignments), payments.union(payments), registry
        )
        == by_default
    )


def test_parameters_control_required_sample_size_and_recommendation(inputs):
    assert collect_readouts(*inputs, effect=0.6)["winner"]["size_reached"]
    assert collect_readouts(*inputs, alpha=1e-6)["winner"]["recommendation"] == HOLD


@pytest.mark.parametrize(
    "parameters", [{"effect": 0.0}, {"effect": NAN}, {"alpha": 0.0}, {"power": 1.0}]
)
def test_rejects_invalid_parameters(inputs, parameters):
    with pytest.raises(ValueError):
        build_conversion_readout(*inputs, **parameters)


def test_saved_readouts_include_parameters_and_run_timestamp(spark, tiny_dir, tmp_path):
    result = experiment_readout(
        spark, tiny_dir, str(tmp_path), effect=0.1, power=0.9, alpha=0.01
    )
    saved = [
        json.loads(line)
        for file in tmp_path.glob("part-*")
        for line in file.read_text().splitlines()
    ]
    assert len(saved) == result.count() > 0
    assert {
        (readout["mde_absolute"], readout["power"], readout["alpha"])
        for readout in saved
    } == {(0.1, 0.9, 0.01)}
    assert all(readout["generated_at"] for readout in saved)
