from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date

import pytest

from ledgermill.operators.revenue import queries
from ledgermill.operators.revenue.daily import daily_revenue
from ledgermill.operators.revenue.recovery import failed_payment_recovery
from ledgermill.operators.revenue.series import (
    compute_gap_filled_volume,
    detect_volume_anomalies,
    compute_week_over_week_growth,
)
from tests.support import (
    only,
    make_payment,
    collect_dicts,
    stored_rows,
    transactions,
    collect_tuples,
)


def test_daily_revenue_matches_expected_values_and_order(six):
    assert collect_tuples(daily_revenue(six)) == [
        (date(2024, 1, 8), "gamma", 1, 29700, 5, 29700, 29700, 0.0168),
        (date(2024, 1, 8), "alpha", 1, 300, 5, 10400, 5200, 1.6667),
        (date(2024, 1, 1), "alpha", 2, 10100, 3, 10100, 10100, 0.0297),
    ]


def test_rolling_totals_use_active_days_and_trailing_totals_use_calendar_days(spark):
    alternate_day_txns = transactions(
        spark, [make_payment(time=f"2024-01-{day:02d}") for day in range(1, 17, 2)]
    )
    assert (
        collect_dicts(daily_revenue(alternate_day_txns))[0]["rolling_7d_volume_usd"]
        == 7
    )
    gap_filled = collect_dicts(
        compute_gap_filled_volume(alternate_day_txns).orderBy("trade_date")
    )
    assert (len(gap_filled), gap_filled[-1]["trailing_7d_volume_usd"]) == (15, 4)


def test_growth_is_minus_100_for_zero_volume_and_null_for_zero_baseline(spark):
    df = transactions(
        spark, [make_payment(time="2024-01-01"), make_payment(time="2024-01-09")]
    )
    growth = dict(
        collect_tuples(
            compute_week_over_week_growth(df), "trade_date", "wow_volume_growth_pct"
        )
    )
    assert (growth[date(2024, 1, 8)], growth[date(2024, 1, 9)]) == (-100, None)


def test_spike_is_anomalous_only_with_nonzero_baseline_variance(spark):
    amounts = {"flat": [0.1, 0.1, 0.1, 9.0], "lively": [1.0, 2.0, 3.0, 9.0]}
    rows = [
        make_payment("a", amount, f"2024-01-0{day}", chain=chain)
        for chain, series in amounts.items()
        for day, amount in enumerate(series, start=1)
    ]
    scored = detect_volume_anomalies(
        transactions(spark, rows), baseline_days=3
    ).orderBy("chain")
    assert collect_tuples(scored, "z_score", "is_anomaly") == [
        (None, False),
        (7.0, True),
    ]


def test_recovery_requires_later_payment_with_different_hash_within_24_hours(spark):
    same_hash_retries = [
        ("2024-01-01T23:10", "failure"),
        ("2024-01-02T00:10", "failure"),
    ]
    retries = {
        "same instant": [("2024-01-01T23:00", "other")],
        "same hash": same_hash_retries,
        "behind its own hash": [*same_hash_retries, ("2024-01-02T01:00", "other")],
        "last moment": [("2024-01-02T23:00", "other")],
        "too late": [("2024-01-02T23:00:00.000001", "other")],
    }
    failure = {"status": "failed", "transaction_hash": "failure"}
    rows = [
        make_payment(case, 5.0, "2024-01-01T23:00", chain=case, **failure)
        for case in retries
    ]
    rows += [
        make_payment(case, 5.0, timestamp, transaction_hash=txn_hash)
        for case, attempts in retries.items()
        for timestamp, txn_hash in attempts
    ]
    recovery_seconds = dict(
        collect_tuples(
            failed_payment_recovery(transactions(spark, rows)),
            "chain",
            "avg_recovery_seconds",
        )
    )
    assert recovery_seconds == dict.fromkeys(retries) | {
        "behind its own hash": 7200,
        "last moment": 86400,
    }


def test_recovery_handles_hot_sender_receiver_pair(spark):
    attempts = spark.range(3000).selectExpr(
        "'bot' AS from_address",
        "'shop' AS to_address",
        "5d AS amount_usd",
        "'alpha' AS chain",
        "timestamp_seconds(id) AS timestamp",
        "string(id div 100) AS transaction_hash",
        "if(id % 100 = 0, 'failed', 'confirmed') AS status",
    )
    assert collect_tuples(failed_payment_recovery(attempts))[0][2:] == (30, 29, 5, 101)


def test_one_successful_retry_recovers_all_duplicate_failures(spark):
    rows = [make_payment(status="failed", transaction_hash="f")] * 3 + [
        make_payment(time="2024-01-01T00:01")
    ]
    summary = only(failed_payment_recovery(transactions(spark, rows)))
    assert (
        summary["failed_count"],
        summary["recovered_count"],
        summary["lost_volume_usd"],
    ) == (3, 3, 0)


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir"])
def test_approximate_quantiles_are_within_rank_error_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    amounts = defaultdict(list)
    for row in stored_rows(data_dir, "chain_transactions"):
        if (
            row["status"] == "confirmed"
            and row["timestamp"]
            and row["amount_usd"] is not None
        ):
            amounts[row["chain"], row["timestamp"].date().replace(day=1)].append(
                row["amount_usd"]
            )

    estimates = collect_tuples(queries.approx_amount_quantiles(spark, data_dir))
    assert len(estimates) == len(amounts)
    for chain, month, count, *quantiles in estimates:
        sorted_amounts = sorted(amounts[chain, month])
        assert count == len(sorted_amounts)
        for level, estimate in zip((0.5, 0.95, 0.99), quantiles):
            assert bisect_left(sorted_amounts, estimate) <= (level + 0.0005) * count + 1
            assert (
                bisect_right(sorted_amounts, estimate) >= (level - 0.0005) * count - 1
            )
