"""Tests for physical plan properties that checking results on small datasets cannot verify."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgermill.catalog import discover_jobs
from ledgermill.operators.features.payment_windows import window_metrics
from ledgermill.operators.ingest.quality import get_latest_deliveries
from ledgermill.operators.kpis import families
from ledgermill.operators.kpis.cube import kpi_cube
from ledgermill.operators.kpis.families import (
    kpis_overall_and_per_chain,
    transaction_kpis,
)
from ledgermill.operators.kpis.periods import Periods
from ledgermill.operators.reports.executive import (
    build_requested_reports,
    weekly_reports,
)
from ledgermill.plans import selection
from ledgermill.plans.staging import stage
from ledgermill.plans.top_rows import top_n_per_key
from ledgermill.sources.tables import read_table, read_transactions
from tests.support import (
    NO_BROADCAST,
    count_scans,
    make_payment,
    get_physical_plan,
    settings,
    table,
    collect_tuples,
)


@pytest.fixture
def plan_of(spark, data_dir):
    def get_job_plan(job_name: str) -> str:
        with settings(
            spark, {**NO_BROADCAST, "spark.sql.maxMetadataStringLength": "1000"}
        ):
            return get_physical_plan(discover_jobs()[job_name].run(spark, data_dir))

    return get_job_plan


def test_daily_revenue_pushes_down_filter_and_prunes_columns(plan_of):
    plan = plan_of("daily_revenue")
    assert "EqualTo(status,confirmed)" in plan
    assert (
        "struct<chain:string,amount_usd:double,gas_fee_usd:double,status:string,timestamp:timestamp>"
        in plan
    )


def test_risk_report_pushes_down_threshold_and_limits_before_ranking(plan_of):
    plan = plan_of("compliance_risk_tiers")
    assert "GreaterThanOrEqual(amount_usd,10000.0)" in plan
    assert plan.index("Window") < plan.index("TakeOrderedAndProject")


@pytest.mark.parametrize(
    "name", ["top_transactions_per_sender", "audit_sample", "daily_volume_restatement"]
)
def test_top_n_applies_partial_limit_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(name))


def test_window_metrics_reuses_last_window_shuffle_for_sorting(plan_of):
    plan = plan_of("window_metrics")
    assert plan.count("Exchange rangepartitioning") == 1
    assert plan.index("Window [") < plan.index("Exchange rangepartitioning")


@pytest.mark.parametrize(
    "name",
    [
        "all_kpis",
        "period_over_period",
        "ab_transaction_lift",
        "failed_payment_recovery",
        "feed_reconciliation",
        "pass_through_transfers",
        "sender_velocity",
    ],
)
def test_no_cross_joins_python_udfs_or_unused_wide_columns(plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|memo", plan_of(name)
    )


def test_deduplication_shuffles_whole_rows_at_most_once(spark, data_dir):
    with settings(spark, {**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"}):
        plan = get_physical_plan(
            get_latest_deliveries(read_transactions(spark, data_dir))
        )
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


def test_feed_is_parsed_once_per_line(plan_of):
    assert plan_of("conform_transactions").count("from_json(") == 1


@pytest.mark.parametrize(
    ("job", "passes"),
    [
        (transaction_kpis, 2),
        (kpis_overall_and_per_chain, 3),
        (weekly_reports, 3),
        (window_metrics, 4),
    ],
)
def test_transaction_scan_count(spark, tiny_dir, job, passes):
    assert count_scans(read_transactions(spark, tiny_dir), job) == passes


def test_requested_reports_use_three_scans_in_total(spark, tiny_dir):
    requests_df = read_table(spark, tiny_dir, "report_requests")
    assert (
        count_scans(
            read_transactions(spark, tiny_dir),
            lambda df: build_requested_reports(df, requests_df),
        )
        == 3
    )


def test_users_are_shuffled_before_fan_out_to_requested_periods(
    spark, tiny_dir, monkeypatch
):
    plans = []

    def capture_plan_and_stage(df, **metrics):
        plans.append(get_physical_plan(df))
        return stage(df, **metrics)

    monkeypatch.setattr(families, "stage", capture_plan_and_stage)
    reports_df = build_requested_reports(
        read_transactions(spark, tiny_dir),
        read_table(spark, tiny_dir, "report_requests"),
    )
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*)\)",
        "".join([*plans, get_physical_plan(reports_df)]),
    )
    user_shuffle_keys = [keys for keys in shuffle_keys if "_user#" in keys]
    assert len(user_shuffle_keys) == 3 and not any(
        "_period" in keys for keys in user_shuffle_keys
    )


def test_weekly_reports_compute_dau_without_reshuffling_users(spark, tiny_dir):
    plan = get_physical_plan(weekly_reports(read_transactions(spark, tiny_dir)))
    assert "_dau#" in plan and not re.search(
        r"Exchange hashpartitioning\(.*\b_user#", plan
    )


def test_amount_bands_are_shuffled_before_fan_out_to_requested_periods(
    spark, tiny_dir, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        selection, "stage", lambda df: plans.append(get_physical_plan(df)) or stage(df)
    )
    build_requested_reports(
        read_transactions(spark, tiny_dir),
        read_table(spark, tiny_dir, "report_requests"),
    )
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*)\)", plans[0])
    assert [re.findall(r"(\w+)#", keys) for keys in shuffle_keys] == [
        ["_period"],
        ["_band"],
    ]


def test_no_shuffle_after_exploding_wallets_by_experiment(plan_of):
    downstream_plan, generate_node, _ = plan_of("ab_uplift_model").partition(
        "Generate inline(outlook"
    )
    assert generate_node and "Exchange" not in downstream_plan


def test_requested_periods_are_pushed_down_deduplicated_and_clipped_to_data_range(
    spark, tiny_dir
):
    open_ended_period = {"current_start": date(2024, 1, 1), "current_end": date.max}
    periods = Periods(
        table(
            spark,
            "report_requests",
            [{"request_id": i, **open_ended_period} for i in range(50)],
        )
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            read_transactions(spark, tiny_dir).filter(
                periods.may_hold(col("timestamp"))
            )
        )
    assert "GreaterThanOrEqual(timestamp,2024-01-01" in plan

    single_day_df = spark.sql("SELECT 'alpha' AS chain, DATE '2024-02-01' AS _day")
    staged_days = stage(single_day_df, first_day=F.min("_day"), last_day=F.max("_day"))
    assert periods.spreader(staged_days)(single_day_df).count() == 1


def test_cube_uses_single_scan_without_collect_aggregates_or_joins(spark, data_dir):
    with settings(spark, NO_BROADCAST):
        plan = get_physical_plan(kpi_cube(read_transactions(spark, data_dir)))
    assert plan.count("FileScan") == 1 and not re.search("collect_|Join", plan)


@pytest.mark.parametrize("senders", [2_000_000, 20_000_000])
def test_cube_bounds_senders_per_partition_as_input_grows(spark, senders):
    columns = {
        name: lit(value)
        for name, value in make_payment(token_symbol="USD", tx_type="transfer").items()
    }
    df = spark.range(senders).withColumns(
        columns | {"from_address": col("id").cast("string")}
    )
    (num_partitions,) = re.findall(
        r"hashpartitioning\(from_address#\d+, (\d+)\), REPARTITION",
        get_physical_plan(kpi_cube(df)),
    )
    assert senders / int(num_partitions) <= 50_000


def test_reconciliation_shuffles_regular_hashes_once(plan_of):
    assert plan_of("feed_reconciliation").count("Exchange") == 1


def test_top_n_uses_salted_first_pass_for_large_n(spark):
    top_df = top_n_per_key(
        spark.range(20_000).withColumn("key", col("id") % 2),
        ["key"],
        ["id"],
        1001,
        "place",
    )
    assert "_lane" in get_physical_plan(top_df)
    assert sorted(collect_tuples(top_df, "id", "place")) == [
        (i, i // 2 + 1) for i in range(2002)
    ]
