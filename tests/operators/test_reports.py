import json
from datetime import date

import pytest
from pyspark.sql.functions import col, element_at, lit, raise_error

from ledgermill.operators.reports import standard
from ledgermill.operators.reports.executive import (
    ReportOptions,
    build_period_report,
    build_requested_reports,
    weekly_reports,
)
from ledgermill.operators.reports.markdown import markdown, write_markdown
from ledgermill.plans.staging import stage
from ledgermill.sources.tables import overwrite_json, overwrite_partitions
from tests.support import at, only, settings, table, collect_tuples

OPTIONS = ReportOptions(as_of=at("2024-01-15T06:30:00.000001"))

EXPECTED_SECOND_WEEK_REPORT = """\
# Weekly KPI Summary
**Generated:** 2024-01-15T06:30:00  |  **Author:** Analytics Team
**Period:** 2024-01-08 → 2024-01-08

## Executive Summary
- Total transaction volume reached $30,000 with 2 transactions (100.0% success rate).
- Fee revenue totaled $10 (0.033% of volume).
- 1 high-value transactions (≥$10K) totaling $29,700 — 0 flagged for compliance review.
- WoW volume up 197.0% ($+19,900).

## Transaction KPIs
| Metric | Value |
|--------|-------|
| Total Transactions | 2 |
| Success Rate | 100.0% |
| Total Volume (USD) | $30,000.00 |
| Avg Transaction (USD) | $15,000.00 |
| P99 Transaction (USD) | $29,406.00 |

## Revenue KPIs
| Metric | Value |
|--------|-------|
| Fee Revenue (USD) | $10.00 |
| Fee Rate | 0.0333% |
| Avg Daily Volume (USD) | $30,000.00 |
| WoW Volume Growth | 197.03% |

## Compliance KPIs
| Metric | Value |
|--------|-------|
| High-Value Txns (≥$10K) | 1 |
| High-Value Volume (USD) | $29,700.00 |
| Flagged for Review | 0 |
| Failed Tx Rate | 0.000% |

## Period-over-Period
| Metric | Delta |
|--------|-------|
| Volume | $+19,900.00 (+197.0%) |
| Transaction Count | -2 (-50.0%) |
| Success Rate | +50.00 pp |
"""


@pytest.fixture(scope="module")
def two_weeks(six):
    return stage(weekly_reports(six, options=OPTIONS)).frame


def test_writes_expected_markdown_to_one_file_per_report(spark, two_weeks, tmp_path):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        documents = dict(
            collect_tuples(
                write_markdown(two_weeks, ["week_start"], str(tmp_path / "out"))
            )
        )
    assert documents[date(2024, 1, 8)] == EXPECTED_SECOND_WEEK_REPORT
    assert "Period-over-Period" not in documents[date(2024, 1, 1)]
    (file,) = (tmp_path / "out" / "week_start=2024-01-08").glob("part-*")
    assert file.read_text(encoding="utf-8") == EXPECTED_SECOND_WEEK_REPORT


def test_period_report_matches_weekly_report(six, two_weeks):
    is_current = col("timestamp") >= at("2024-01-08")
    expected = only(two_weeks.filter("week_start = '2024-01-08'").drop("week_start"))
    assert (
        only(
            build_period_report(
                six.filter(is_current), six.filter(~is_current), options=OPTIONS
            )
        )
        == expected
    )


def test_markdown_reflects_report_options(six):
    options = ReportOptions(title="Treasury", author="Finance", threshold=2500)
    text = only(
        build_period_report(six, options=options).select(
            markdown(options.threshold).alias("text")
        )
    )["text"]
    assert text.startswith("# Treasury\n") and "**Author:** Finance" in text
    assert (
        "- 4 high-value transactions (≥$2.5K)" in text
        and "| High-Value Txns (≥$2.5K) | 4 |" in text
    )
    assert "| WoW Volume Growth | 50.00% |" in text and "Period-over-Period" not in text


def test_each_request_uses_its_own_period_chain_and_comparison(spark, six):
    first_week, second_week = (
        (date(2024, 1, day), date(2024, 1, day + 6)) for day in (1, 8)
    )
    date_columns = ("current_start", "current_end", "prior_start", "prior_end")
    requests = [
        {
            "request_id": 1,
            "chain": "alpha",
            **dict(zip(date_columns, second_week + first_week)),
        },
        {
            "request_id": 2,
            "chain": "gamma",
            **dict(zip(date_columns, second_week + first_week)),
        },
        {"request_id": 3, "chain": "gamma", **dict(zip(date_columns, first_week))},
    ]
    reports = build_requested_reports(six, table(spark, "report_requests", requests))
    assert dict(
        collect_tuples(reports.select("request_id", element_at("narrative", -1)))
    ) == {
        1: "WoW volume down 97.0% ($-9,800).",
        2: "WoW volume up 2970000.0% ($+29,700).",
    }


def test_json_round_trips_values_and_writes_explicit_nulls(two_weeks, tmp_path):
    saved = overwrite_json(two_weeks, str(tmp_path / "out"))
    assert (
        saved.orderBy("week_start").collect()
        == two_weeks.orderBy("week_start").collect()
    )
    lines = [
        line
        for file in (tmp_path / "out").glob("part-*")
        for line in file.read_bytes().splitlines()
    ]
    assert [
        json.loads(line)["kpis"]["revenue"]["wow_volume_growth_pct"] for line in lines
    ] == [None, None]


def test_overwriting_one_week_preserves_other_partitions(two_weeks, tmp_path):
    path = str(tmp_path / "out")
    overwrite_partitions(two_weeks, path, ["week_start"])
    revised = two_weeks.filter("week_start = '2024-01-08'").withColumn(
        "author", lit("Revised")
    )
    saved = overwrite_partitions(revised, path, ["week_start"])
    assert collect_tuples(saved.orderBy("week_start"), "author") == [
        ("Analytics Team",),
        ("Revised",),
    ]


def test_rerun_after_failure_publishes_complete_standard_reports(
    six, tmp_path, monkeypatch
):
    failing_report = standard.StandardReport(
        lambda df: df.select(raise_error("stopped").cast("double").alias("x")), "x"
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setitem(standard.STANDARD_REPORTS, "user_cohorts", failing_report)
        standard.publish_standard_reports(six, str(tmp_path))
    assert sorted(
        collect_tuples(standard.publish_standard_reports(six, str(tmp_path)))
    ) == [
        ("compliance_risk_tiers", 1, 39700),
        ("daily_revenue", 3, 40100),
        ("user_cohorts", 2, 40100),
        ("window_metrics", 4, 40100),
    ]
