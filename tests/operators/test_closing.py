import json
from datetime import date

import pytest

from ledgermill.operators.ingest.ledger import merge_ledger
from ledgermill.operators.ingest.validation import split_accepted_and_rejected
from ledgermill.operators.reports.closing import run_ledger_close
from ledgermill.operators.reports.executive import ReportOptions
from ledgermill.operators.reports.standard import STANDARD_REPORTS
from tests.support import (
    NAN,
    NO_BROADCAST,
    at,
    make_payment,
    count_parquet_rows,
    settings,
    count_shuffled_rows,
    table,
    collect_tuples,
)

LOW_BROADCAST_THRESHOLD = {"spark.sql.autoBroadcastJoinThreshold": "1k"}
LEDGER_COLUMNS = ("transaction_hash", "source", "from_address", "amount_usd")
EXPECTED_LEDGER = [
    ("corrected", "update", None, None),
    ("fed", "feed", "gateway", 7.0),
    ("redelivered", "indexer", "late", 600.0),
    ("restored", "update", "a", 5.0),
    ("undated", "indexer", "a", 1.0),
]


def update(update_id: int, txn_hash: str, removed: bool = False, **overrides) -> dict:
    return make_payment(
        transaction_hash=txn_hash,
        update_id=update_id,
        updated_at=at(f"2024-02-0{update_id}"),
        removed=removed,
        **overrides,
    )


def make_feed_line(line_id: int, txn_hash: str, amount: float = 7.0) -> dict:
    fields = {
        "transaction_hash": txn_hash,
        "from_address": "gateway",
        "amount_usd": amount,
        "status": "confirmed",
    }
    return {
        "line_id": line_id,
        "payload": json.dumps(fields | {"timestamp": "2024-01-08 00:00:00"}),
    }


@pytest.fixture(scope="module")
def sources(spark):
    updates = [
        update(1, "corrected", sender=None, amount=NAN),
        update(2, "dropped"),
        update(3, "dropped", removed=True),
        update(4, "restored", removed=True),
        update(5, "restored", amount=5.0),
    ]
    indexer_rows = [
        make_payment(transaction_hash="corrected"),
        make_payment(transaction_hash="dropped"),
        make_payment("early", 900.0, transaction_hash="redelivered"),
        make_payment(
            "late", 600.0, transaction_hash="redelivered", ingested_at=at("2024-01-02")
        ),
        make_payment(time=None, transaction_hash="undated"),
    ]
    feed_lines = [
        make_feed_line(1, "fed", -1.0),
        make_feed_line(2, "fed"),
        make_feed_line(3, "fed", 8.0),
        make_feed_line(4, "dropped"),
        make_feed_line(5, "undated"),
    ]
    table_names = ("txn_updates", "chain_transactions", "txn_feed")
    return [
        table(spark, name, rows)
        for name, rows in zip(table_names, (updates, indexer_rows, feed_lines))
    ]


@pytest.fixture(scope="module")
def closed(spark, sources, tmp_path_factory):
    """Run the ledger close twice and return the output directory and the second run's result.

    The first run includes an extra week, so tests can check that stale output is removed.
    """
    output_dir = tmp_path_factory.mktemp("books")
    updates_df, indexer_df, feed_df = sources
    stale_df = table(
        spark,
        "chain_transactions",
        [make_payment(time="2023-06-01", transaction_hash="stale")],
    )
    run_ledger_close(updates_df, indexer_df.union(stale_df), feed_df, str(output_dir))
    return output_dir, run_ledger_close(
        *sources, str(output_dir), ReportOptions("Close", "Finance", 500.0)
    )


def test_ledger_takes_whole_row_from_highest_priority_source(spark, closed):
    output_dir, _ = closed
    assert (
        sorted(
            collect_tuples(spark.read.parquet(f"{output_dir}/ledger"), *LEDGER_COLUMNS)
        )
        == EXPECTED_LEDGER
    )


def test_duplicate_input_rows_do_not_change_ledger(spark, sources):
    updates_df, indexer_df, feed_df = (df.union(df) for df in sources)
    with settings(spark, NO_BROADCAST):
        accepted_df, _ = split_accepted_and_rejected(feed_df)
        assert (
            sorted(
                collect_tuples(
                    merge_ledger(updates_df, indexer_df, accepted_df), *LEDGER_COLUMNS
                )
            )
            == EXPECTED_LEDGER
        )


def test_non_conflicting_rows_are_not_shuffled_when_conflicts_exceed_broadcast_threshold(
    spark,
):
    indexer_rows = [make_payment(transaction_hash=f"h{n}") for n in range(5_000)]
    indexer_rows += [
        make_payment("late", transaction_hash=f"h{n}", ingested_at=at("2024-01-02"))
        for n in range(100)
    ]
    updates = [
        update(1, f"h{n}", removed=n >= 140, amount=2.0) | {"update_id": n}
        for n in range(50, 150)
    ]
    feed_lines = [
        make_feed_line(n, f"h{n}") for n in (*range(130, 180), *range(5_000, 5_050))
    ]
    with settings(spark, LOW_BROADCAST_THRESHOLD):
        source_dfs = table(spark, "txn_updates", updates), table(
            spark, "chain_transactions", indexer_rows
        )
        accepted_df, _ = split_accepted_and_rejected(
            table(spark, "txn_feed", feed_lines)
        )
        ledger_df = merge_ledger(*source_dfs, accepted_df)
        assert 0 < count_shuffled_rows(ledger_df) < 2_000
        rows = collect_tuples(ledger_df, *LEDGER_COLUMNS)

    expected = {
        range(50): ("indexer", "late", 1.0),
        range(50, 140): ("update", "a", 2.0),
        range(150, 5_000): ("indexer", "a", 1.0),
        range(5_000, 5_050): ("feed", "gateway", 7.0),
    }
    assert sorted(rows) == sorted(
        (f"h{n}", *row) for id_range, row in expected.items() for n in id_range
    )


def test_unique_lines_are_not_shuffled_when_duplicates_exceed_broadcast_threshold(
    spark,
):
    feed_df = table(
        spark, "txn_feed", [make_feed_line(n, f"h{n % 2_000}") for n in range(2_100)]
    )
    with settings(spark, LOW_BROADCAST_THRESHOLD):
        accepted_df, rejected_df = split_accepted_and_rejected(feed_df)
        assert 0 < count_shuffled_rows(accepted_df) < 500
        assert sorted(collect_tuples(accepted_df, "line_id")) == [
            (n,) for n in range(2_000)
        ]
        assert sorted(collect_tuples(rejected_df, "line_id", "reason")) == [
            (n, "duplicate_hash") for n in range(2_000, 2_100)
        ]


def test_weekly_summary_counts_rows_by_source(closed):
    _, weekly_df = closed
    columns = (
        "update_rows",
        "indexer_rows",
        "feed_rows",
        "total_transactions",
        "high_value_transaction_count",
    )
    assert sorted(collect_tuples(weekly_df, "week_start", *columns)) == [
        (date(2024, 1, 1), 2, 1, 0, 3, 1),
        (date(2024, 1, 8), 0, 0, 1, 1, 0),
    ]


def test_rejected_lines_are_quarantined_with_their_reason(spark, closed):
    output_dir, _ = closed
    rejected = collect_tuples(
        spark.read.parquet(f"{output_dir}/quarantine"), "line_id", "reason"
    )
    assert sorted(rejected) == [(1, "bad_amount"), (3, "duplicate_hash")]


def test_standard_reports_use_merged_ledger_and_configured_threshold(spark, closed):
    output_dir, _ = closed
    assert {
        path.name for path in (output_dir / "reports").iterdir()
    } == STANDARD_REPORTS.keys()
    assert count_parquet_rows(output_dir / "reports/window_metrics") == len(
        EXPECTED_LEDGER
    )
    assert collect_tuples(
        spark.read.parquet(f"{output_dir}/reports/compliance_risk_tiers"),
        "from_address",
    ) == [("late",)]


def test_rerun_leaves_one_json_and_one_markdown_report_per_current_week(closed):
    output_dir, _ = closed
    json_reports = [
        json.loads(line)
        for file in output_dir.glob("weekly/json/part-*")
        for line in file.read_text().splitlines()
    ]
    assert sorted(report["week_start"] for report in json_reports) == [
        "2024-01-01",
        "2024-01-08",
    ]
    for report in json_reports:
        assert (report["title"], report["author"]) == ("Close", "Finance")
        assert report["kpis"].keys() == {
            "transaction",
            "revenue",
            "compliance",
            "users",
        }
        assert report["computed_at"] < report["generated_at"]
    markdown_reports = [
        file.read_text() for file in output_dir.glob("weekly/markdown/*/part-*")
    ]
    assert len(markdown_reports) == 2 and all(
        text.startswith("# Close\n") for text in markdown_reports
    )
