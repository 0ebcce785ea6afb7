from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from ledgermill.operators.users import queries
from ledgermill.operators.users.activity import count_daily_active_users
from ledgermill.operators.users.cohorts import compute_growth_accounting, user_cohorts
from ledgermill.operators.users.concentration import (
    power_users,
    compute_volume_concentration,
)
from ledgermill.operators.users.sketches import (
    estimate_active_users_by_period,
    build_daily_user_sketches,
    find_heavy_hitters,
)
from tests.support import make_payment, stored_rows, transactions, collect_tuples


def test_cohorts_match_expected_values_and_order(six):
    assert collect_tuples(user_cohorts(six)) == [
        (date(2024, 1, 1), 1, 3, 39800, 39800, 1),
        (date(2024, 1, 8), 1, 1, 300, 300, 2),
    ]


def test_wau_and_mau_use_7_and_30_day_windows(spark):
    null_sender_rows = [
        make_payment(None, time=f"2024-01-{day:02d}") for day in (7, 8, 30, 31)
    ]
    active_users = count_daily_active_users(
        transactions(spark, [make_payment("a"), *null_sender_rows])
    ).orderBy("activity_date")
    assert collect_tuples(active_users, "dau", "wau", "mau") == [
        (1, 1, 1),
        (0, 1, 1),
        (0, 0, 1),
        (0, 0, 1),
        (0, 0, 0),
    ]


def test_growth_accounting_includes_inactive_weeks(spark):
    activity = [
        ("a", "2024-01-01"),
        ("b", "2024-01-02"),
        ("a", "2024-01-08"),
        ("b", "2024-01-22"),
    ]
    weekly_growth = compute_growth_accounting(
        transactions(spark, [make_payment(user, time=day) for user, day in activity])
    )
    counts = [row[1:] for row in sorted(collect_tuples(weekly_growth))]
    assert counts == [
        (2, 2, 0, 0, 0),
        (1, 0, 1, 0, 1),
        (0, 0, 0, 0, 1),
        (1, 0, 0, 1, 0),
    ]


@pytest.mark.parametrize(
    ("users", "top"), [(9, ["u00"]), (19, ["u00"]), (20, ["u00", "u01"])]
)
def test_top_decile_rounds_down_and_breaks_ties_by_lowest_address(spark, users, top):
    df = transactions(spark, [make_payment(f"u{i:02d}") for i in range(users)])
    assert [user for user, *_ in sorted(collect_tuples(power_users(df)))] == top


def test_gini_matches_expected_values(spark):
    rows = [
        make_payment("a", 1.0),
        make_payment("b", 3.0),
        make_payment("refunded", -1.0),
        make_payment("a", 5.0, chain="solo"),
    ]
    assert sorted(
        collect_tuples(compute_volume_concentration(transactions(spark, rows)))
    ) == [
        ("alpha", 2, 4, 75, 75, 0.25),
        ("solo", 1, 5, 100, 100, 0),
    ]


def test_active_user_sketches_are_exact_at_low_cardinality(spark, awkward_dir):
    senders_by_period = defaultdict(list)
    for row in stored_rows(awkward_dir, "chain_transactions"):
        if row["timestamp"] and row["from_address"] is not None:
            day = row["timestamp"].date()
            for period in {
                "day": day,
                "week": day - timedelta(day.weekday()),
                "month": day.replace(day=1),
            }.items():
                senders_by_period[row["chain"], *period].append(row["from_address"])
    estimates = {
        row[:3]: row[3:]
        for row in collect_tuples(queries.approx_active_users(spark, awkward_dir))
    }
    assert estimates == {
        period: (len(senders), len(set(senders)))
        for period, senders in senders_by_period.items()
    }


def test_active_user_sketches_are_accurate_compact_and_unaffected_by_duplicates(spark):
    txns = spark.range(200_000).selectExpr(
        "'alpha' AS chain",
        "string(id % 120000) AS from_address",
        "timestamp_seconds(86400 * (id div 100000)) AS timestamp",
    )
    estimates, estimates_with_duplicates = (
        sorted(
            collect_tuples(
                estimate_active_users_by_period(build_daily_user_sketches(df)),
                "grain",
                "active_users",
            )
        )
        for df in (txns, txns.union(txns).repartition(5))
    )
    assert estimates == estimates_with_duplicates
    assert [users for _, users in estimates] == pytest.approx(
        [100_000, 100_000, 120_000, 120_000], rel=0.04
    )
    assert (
        build_daily_user_sketches(txns).agg(F.max(length("senders"))).first()[0]
        < 70_000
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    sender_expr = "if(id % 3 = 0, 'hub', if(id < 4800, 'early', if(id > 297900, 'minor', string(id))))"
    df = spark.range(300_000).selectExpr(
        "'alpha' AS chain", f"{sender_expr} AS from_address"
    )
    heavy_hitters = dict(
        collect_tuples(find_heavy_hitters(df), "from_address", "estimated_txns")
    )
    assert heavy_hitters == pytest.approx({"hub": 100_000, "early": 3200}, abs=750)


def test_heavy_hitters_match_exact_counts_on_edge_case_data(spark, awkward_dir):
    rows = [
        row
        for row in stored_rows(awkward_dir, "chain_transactions")
        if row["from_address"] is not None
    ]
    exact_counts = Counter((row["chain"], row["from_address"]) for row in rows)
    chain_totals = Counter(row["chain"] for row in rows)
    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_tuples(queries.approx_heavy_senders(spark, awkward_dir))
    }
    for (chain, sender), (estimate, total) in heavy_hitters.items():
        assert (estimate, total) == (exact_counts[chain, sender], chain_totals[chain])
        assert estimate >= 0.005 * total
    assert {
        key
        for key, count in exact_counts.items()
        if count > 0.01 * chain_totals[key[0]]
    } <= heavy_hitters.keys()
