from pyspark.sql.functions import col

from ledgermill.operators.kpis.comparison import compare_weeks, period_over_period
from ledgermill.operators.kpis.families import (
    KPI_FAMILIES,
    all_kpis,
    compliance_kpis,
    revenue_kpis,
    transaction_kpis,
    user_kpis,
)
from ledgermill.operators.kpis.source import SourceColumns
from tests.support import (
    NAN,
    at,
    only,
    make_payment,
    collect_dicts,
    transactions,
    collect_tuples,
)

EXPECTED_KPIS = {
    "transaction": (6, 4, 66.67, 40100, 10025, 5150, 26745, 29109),
    "revenue": (20, 100000, 0.02, 12500, 50000, 50, 8),
    "compliance": (3, 89700, 50, 1, 16.667, 1),
    "users": (3, 2, 2, 33333.33, 2, 2, 59.9),
}


def test_each_kpi_family_matches_expected_values(six):
    families = (transaction_kpis, revenue_kpis, compliance_kpis, user_kpis)
    assert [collect_tuples(family(six))[0] for family in families] == list(
        EXPECTED_KPIS.values()
    )


def test_all_kpis_returns_every_family_and_run_timestamp(six):
    kpis = only(all_kpis(six, as_of=at("2024-02-01T08:00")))
    assert {
        family: tuple(kpis[family].values()) for family in KPI_FAMILIES
    } == EXPECTED_KPIS
    assert kpis["generated_at"] == at("2024-02-01T08:00")


def test_grouped_kpis_match_kpis_of_filtered_input(six):
    kpis_by_chain = {
        row.pop("chain"): row
        for row in collect_dicts(all_kpis(six, ["chain"]).drop("generated_at"))
    }
    assert kpis_by_chain["beta"] == only(
        all_kpis(six.filter("chain = 'beta'")).drop("generated_at")
    )


def test_empty_input_returns_zero_counts_and_null_averages(six):
    kpis = only(all_kpis(six.limit(0)))
    assert {family: tuple(kpis[family].values()) for family in KPI_FAMILIES} == {
        "transaction": (0, 0, 0, 0, None, None, None, None),
        "revenue": (0, 0, 0, None, None, None, 0),
        "compliance": (0, 0, 0, 0, 0, 0),
        "users": (0, None, None, None, None, None, 0),
    }


def test_thresholds_are_inclusive_and_configurable(spark):
    df = transactions(
        spark,
        [
            make_payment(amount=amount)
            for amount in (9999.99, 1e4, 49999.99, 5e4, NAN, None)
        ],
    )
    columns = ("high_value_transaction_count", "flagged_for_review")
    assert collect_tuples(compliance_kpis(df), *columns) == [(3, 1)]
    assert collect_tuples(compliance_kpis(df, threshold=2000), *columns) == [(4, 3)]


def test_half_cents_round_to_even(spark):
    amount_pairs = {"a": (0.12, 0.13), "b": (2.67, 2.68)}
    rows = [
        make_payment(amount=amount, chain=chain)
        for chain, pair in amount_pairs.items()
        for amount in pair
    ]
    kpis = transaction_kpis(transactions(spark, rows), ["chain"]).orderBy("chain")
    assert collect_tuples(kpis, "avg_transaction_usd", "median_transaction_usd") == [
        (0.12, 0.12),
        (2.68, 2.68),
    ]


def test_peak_daily_volume_counts_inactive_days_as_zero(spark):
    refunds = transactions(
        spark,
        [make_payment("a", -6.0, "2024-01-01"), make_payment("a", -3.0, "2024-01-03")],
    )
    assert collect_tuples(
        revenue_kpis(refunds), "avg_daily_volume_usd", "peak_daily_volume_usd"
    ) == [(-3, 0)]


def test_supports_custom_column_mapping_without_status_or_fee(spark):
    payouts = spark.createDataFrame(
        [
            (1, 10, "2024-01-01T23:30:00-08:00"),
            (2, 30, "2024-01-04 00:00:00"),
            (2, 5, "unknown"),
        ],
        "payer int, gross int, paid string",
    )
    kpis = only(
        all_kpis(
            payouts,
            columns=SourceColumns(amount="gross", user="payer", timestamp="paid"),
        )
    )
    assert (
        kpis["transaction"]["success_rate_pct"],
        kpis["compliance"]["failed_transaction_count"],
    ) == (100, 0)
    assert (
        kpis["revenue"]["total_fee_revenue_usd"],
        kpis["revenue"]["days_analyzed"],
    ) == (0, 3)
    assert kpis["users"]["total_unique_users"] == 2


def test_transaction_and_compliance_kpis_require_only_amount_column(six):
    amounts = six.select("amount_usd")
    assert only(transaction_kpis(amounts))["total_volume_usd"] == 1e5
    assert only(compliance_kpis(amounts))["flagged_for_review"] == 1


def test_period_over_period_matches_expected_values(six):
    is_current = col("timestamp") >= at("2024-01-08")
    *deltas, current, prior = collect_tuples(
        period_over_period(six.filter(is_current), six.filter(~is_current))
    )[0]
    assert deltas == [19900, 197.03, -2, -50, 50]
    assert (current["median_transaction_usd"], prior["median_transaction_usd"]) == (
        15000,
        5050,
    )


def test_group_missing_from_one_period_defaults_to_zero(spark):
    current, prior = (
        transactions(spark, [make_payment(amount=5.0, chain=chain)])
        for chain in ("new", "gone")
    )
    comparison = period_over_period(current, prior, ["chain"])
    assert dict(collect_tuples(comparison, "chain", "volume_growth_pct")) == {
        "new": 500,
        "gone": -100,
    }


def test_weekly_delta_is_null_when_previous_week_is_missing(spark):
    df = transactions(
        spark,
        [make_payment(time=day) for day in ("2024-01-07", "2024-01-08", "2024-01-22")],
    )
    assert collect_tuples(
        compare_weeks(df).orderBy("week_start"), "volume_delta_usd"
    ) == [(None,), (0,), (None,)]


def test_six_decimals_option_limits_precision_before_rounding(spark):
    df = transactions(spark, [make_payment(amount=0.1250001)])
    columns = (
        "revenue.total_volume_usd",
        "transaction.median_transaction_usd",
        "revenue.peak_daily_volume_usd",
    )
    assert collect_tuples(all_kpis(df, users=False, six_decimals=True), *columns) == [
        (0.12, 0.12, 0.12)
    ]
    assert collect_tuples(all_kpis(df, users=False), *columns) == [(0.13, 0.13, 0.13)]
