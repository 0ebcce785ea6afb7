from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import rand

from ledgermill.operators.compliance.audit import audit_sample
from ledgermill.operators.compliance.monitoring import (
    detect_amount_spikes,
    pass_through_transfers,
    sender_velocity,
    detect_structuring,
)
from ledgermill.operators.compliance.tiers import top_risk_senders
from ledgermill.sources.tables import read_transactions
from tests.support import at, make_payment, stored_rows, transactions, collect_tuples


def test_risk_report_matches_hand_computed_values(six):
    assert collect_tuples(top_risk_senders(six)) == [
        ("a", 2, 39700, 29700, 2, 1, "LOW")
    ]


def test_tier_boundaries(spark):
    expected_tiers = {
        (11, 3): "HIGH",
        (11, 2): "MEDIUM",
        (10, 3): "MEDIUM",
        (6, 1): "MEDIUM",
        (5, 3): "LOW",
    }
    rows = [
        make_payment(str(case), 1e4, chain=f"c{index % case[1]}")
        for case in expected_tiers
        for index in range(case[0])
    ]
    actual_tiers = dict(
        collect_tuples(
            top_risk_senders(transactions(spark, rows)), "from_address", "risk_tier"
        )
    )
    assert actual_tiers == {str(case): tier for case, tier in expected_tiers.items()}


def test_tied_senders_share_rank_and_top_n_breaks_ties_by_address(spark):
    amounts = {"e": 3e4, "d": 3e4, "c": 2e4, "b": 2e4, "a": 1e4}
    report_df = top_risk_senders(
        transactions(spark, [make_payment(*item) for item in amounts.items()]), top=3
    )
    assert collect_tuples(report_df, "from_address", "volume_rank") == [
        ("d", 1),
        ("e", 1),
        ("b", 3),
    ]


def test_velocity_window_includes_end_and_excludes_start(spark):
    timestamps = [
        "2024-01-01",
        "2024-01-01",
        "2024-01-01T23:59:59.999999",
        "2024-01-02",
        "2024-01-08",
    ]
    velocity_df = sender_velocity(
        transactions(spark, [make_payment(time=ts) for ts in timestamps])
    ).orderBy("timestamp")
    assert collect_tuples(velocity_df, "txn_count_24h", "txn_count_7d") == [
        (2, 2),
        (3, 3),
        (2, 4),
        (1, 3),
    ]


def test_spike_requires_minimum_history_and_more_than_ten_times_baseline(spark):
    amounts_by_sender = {
        "exactly ten": [1000.1, 1000.2, 1000.3, 10002.0],
        "just over": [1000.1, 1000.2, 1000.3, 10002.000001],
        "too new": [1.0, 1.0, 5e4],
        "forgotten": [9e5, *[1.0] * 7, 1e4],
    }
    rows = [
        make_payment(sender, amount)
        for sender, amounts in amounts_by_sender.items()
        for amount in amounts
    ]
    spikes = collect_tuples(
        detect_amount_spikes(transactions(spark, rows)),
        "from_address",
        "txn_number",
        "baseline_usd",
    )
    assert sorted(spikes) == [("forgotten", 9, 1.0), ("just over", 4, 1000.2)]


def test_structuring_window_spans_midnight_and_ignores_duplicates(spark):
    overnight_payments = [
        make_payment("smurf", 9500.0, ts)
        for ts in ("2024-01-01T23:00", "2024-01-02T01:00", "2024-01-02T22:59")
    ]
    duplicates = [make_payment("echo", 9500.0, transaction_hash="same")] * 3
    df = transactions(
        spark,
        [*overnight_payments, *duplicates, make_payment("smurf", 9000.0, "2024-02-01")],
    )
    assert collect_tuples(detect_structuring(df)) == [
        ("smurf", 3, at("2024-01-02T22:59"), 28500, 4)
    ]


def test_pass_through_matches_only_latest_strictly_earlier_inbound_transfer(spark):
    rows = [
        make_payment(
            "x", 20000.0, "2024-01-01T09:00", to_address="mule", transaction_hash="in"
        ),
        make_payment(
            "mule", 20000.0, "2024-01-01T09:00", transaction_hash="simultaneous"
        ),
        make_payment(
            "mule", 17999.999999, "2024-01-01T09:30", transaction_hash="too little"
        ),
        make_payment("mule", 18000.0, "2024-01-01T10:00", transaction_hash="out"),
        make_payment(
            "mule", 18000.0, "2024-01-01T10:00:00.000001", transaction_hash="too late"
        ),
        make_payment("x", 20000.0, "2024-01-01T12:00", to_address="mule"),
        make_payment("x", 90000.0, "2024-01-01T12:10", to_address="mule"),
        make_payment("mule", 20000.0, "2024-01-01T12:20", transaction_hash="shadowed"),
    ]
    assert collect_tuples(
        pass_through_transfers(transactions(spark, rows)), "in_hash", "out_hash"
    ) == [("in", "out")]


def test_audit_sample_covers_every_stratum_and_weights_sum_to_stratum_size(
    spark, awkward_dir
):
    strata = defaultdict(set)
    for row in stored_rows(awkward_dir, "chain_transactions"):
        if row["status"] == "confirmed" and (amount := row["amount_usd"]) is not None:
            band = (
                "flagged"
                if amount >= 5e4
                else "high_value" if amount >= 1e4 else "ordinary"
            )
            strata[row["chain"], band].add(row["transaction_hash"])

    samples = defaultdict(list)
    for chain, band, *row in collect_tuples(
        audit_sample(read_transactions(spark, awkward_dir), per_stratum=10)
    ):
        samples[chain, band].append(row)
    assert samples.keys() == strata.keys()
    for stratum, population in strata.items():
        ranks, hashes, sizes, weights = zip(*sorted(samples[stratum]))
        assert ranks == tuple(range(1, min(10, len(population)) + 1))
        assert len(set(hashes) & population) == len(hashes)
        assert set(sizes) == {len(population)} and sum(weights) == pytest.approx(
            len(population)
        )


def test_audit_sample_depends_on_seed_but_not_on_row_order_or_duplicates(
    spark, data_dir
):
    df = read_transactions(spark, data_dir)
    sample = set(collect_tuples(audit_sample(df, seed=1)))
    assert sample == set(
        collect_tuples(audit_sample(df.union(df).orderBy(rand(0)), seed=1))
    )
    assert sample != set(collect_tuples(audit_sample(df, seed=2)))


def test_audit_sample_is_approximately_uniform_within_strata(spark):
    df = spark.range(20_000).selectExpr(
        "string(id div 10) AS chain",
        "string(id % 10) AS transaction_hash",
        "1d AS amount_usd",
        "'confirmed' AS status",
    )
    sample_counts = Counter(
        collect_tuples(audit_sample(df, per_stratum=2), "transaction_hash")
    )
    assert list(sample_counts.values()) == pytest.approx([400] * 10, abs=70)
