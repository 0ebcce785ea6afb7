import json
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from ledgermill.catalog import discover_jobs
from ledgermill.sources.folders import Folder
from ledgermill.sources.tables import read_table
from ledgermill.streaming.compliance import ReviewAlerts, SenderRisk
from ledgermill.streaming.counters import ArmStatistics, DailyKpis
from ledgermill.streaming.feed import FeedIngest
from ledgermill.streaming.sessions import SenderSessions
from ledgermill.streaming.settlement import PendingSettlement
from tests.support import (
    assert_matches_sql,
    at,
    make_payment,
    count_parquet_rows,
    table,
    collect_tuples,
)


def land_and_process_file(job, table_name, rows):
    """Append one Parquet file to the landing directory and run the job until it catches up."""
    table(job.spark, table_name, rows).coalesce(1).write.mode("append").parquet(
        job.landing_dir(table_name)
    )
    job.catch_up()


@pytest.mark.parametrize(
    ("name", "after_commit"),
    [
        ("stream_daily_kpis", False),
        ("stream_daily_kpis", True),
        ("stream_sender_risk", True),
        ("stream_review_alerts", True),
        ("stream_sender_sessions", True),
        ("stream_feed_ingest", True),
        ("stream_pending_settlement", False),
    ],
)
def test_recovers_from_mid_batch_crash_without_loss_or_duplicates(
    spark, awkward_dir, tmp_path, monkeypatch, name, after_commit
):
    original_write_text = Folder.write_text
    commit_counter = count(1)

    def fail_on_second_commit(folder, file_name, text):
        is_second_commit = next(commit_counter) == 2
        if after_commit or not is_second_commit:
            original_write_text(folder, file_name, text)
        if is_second_commit:
            raise OSError("power lost")

    monkeypatch.setattr(Folder, "write_text", fail_on_second_commit)
    job = discover_jobs()[name]
    with pytest.raises(StreamingQueryException, match="power lost"):
        job.run(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        job.run(spark, awkward_dir, str(tmp_path)), job.plain_sql, awkward_dir
    )


def test_late_event_merges_sessions_across_week_boundary(spark, tmp_path):
    job = SenderSessions(spark, str(tmp_path))
    event_times = (
        "2023-12-01",
        "2024-01-07T23:45",
        "2024-01-08T00:45",
        "2024-01-08T01:15:00.000001",
    )
    land_and_process_file(
        job, "chain_transactions", [make_payment(time=time) for time in event_times]
    )
    assert job.read().count() == 4
    unaffected_partition_folders = job.table.folders()["2023-11-27"]

    land_and_process_file(
        job,
        "chain_transactions",
        [make_payment(time="2024-01-08T00:15", status="failed")],
    )
    sessions = collect_tuples(
        job.read().orderBy("session_start"), "session_end", "txn_count", "failed_count"
    )
    assert sessions == [
        (at(event_times[0]), 1, 0),
        (at(event_times[2]), 3, 1),
        (at(event_times[3]), 1, 0),
    ]
    assert job.table.folders()["2023-11-27"] == unaffected_partition_folders


def test_alert_is_emitted_immediately_and_deduplicated_across_batches(spark, tmp_path):
    job = ReviewAlerts(spark, str(tmp_path))
    land_and_process_file(
        job,
        "chain_transactions",
        [make_payment("a", 5e4, transaction_hash="h"), make_payment("a", 49999.99)],
    )
    assert collect_tuples(job.read(), "transaction_hash", "amount_usd") == [("h", 5e4)]
    land_and_process_file(
        job,
        "chain_transactions",
        [make_payment("a", 9e4, "2025-06-01", transaction_hash="h")],
    )
    assert collect_tuples(job.read(), "transaction_hash", "amount_usd") == [("h", 5e4)]


def test_risk_tier_escalates_across_batches_and_survives_compaction(spark, tmp_path):
    job = SenderRisk(spark, str(tmp_path))
    job.table.max_folders = 2
    tiers = []
    for chain in "xyz":
        land_and_process_file(
            job, "chain_transactions", [make_payment(None, 1e4, None, chain=chain)] * 4
        )
        tiers += collect_tuples(job.read(), "risk_tier")
    assert tiers == [("LOW",), ("MEDIUM",), ("HIGH",)]
    assert job.table.stored().count() == 2


def test_out_of_order_settlement_matches_until_earlier_pending_event_invalidates_it(
    spark, tmp_path
):
    def make_pending_event(event_time):
        return make_payment(time=event_time, status="pending", transaction_hash="h")

    job = PendingSettlement(spark, str(tmp_path))
    table(spark, "chain_transactions", []).write.parquet(
        job.landing_dir("chain_transactions")
    )
    settlement = make_payment(
        transaction_hash="h",
        update_id=1,
        updated_at=at("2024-02-02"),
        removed=False,
        status="failed",
    )
    land_and_process_file(job, "txn_updates", [settlement])
    assert collect_tuples(job.read()) == []
    land_and_process_file(job, "chain_transactions", [make_pending_event("2024-02-01")])
    assert collect_tuples(job.read()) == [
        ("h", at("2024-02-01"), "failed", at("2024-02-02"))
    ]
    land_and_process_file(
        job, "chain_transactions", [make_pending_event("2024-01-31T23:59")]
    )
    assert collect_tuples(job.read()) == [
        ("h", at("2024-01-31T23:59"), "unsettled", None)
    ]


def test_feed_ingest_keeps_highest_line_id_regardless_of_arrival_order(spark, tmp_path):
    def make_feed_record(line_id, received_date, **payload_fields):
        return {
            "line_id": line_id,
            "received_at": at(received_date),
            "payload": json.dumps({"transaction_hash": "h", **payload_fields}),
        }

    job = FeedIngest(spark, str(tmp_path))
    land_and_process_file(
        job, "txn_feed", [make_feed_record(9, "2024-03-01", status="confirmed")]
    )
    land_and_process_file(
        job,
        "txn_feed",
        [make_feed_record(1, "2024-01-01", status="pending", chain="alpha")],
    )
    assert collect_tuples(job.read(), "line_id", "status", "chain", "deliveries") == [
        (9, "confirmed", None, 2)
    ]


def test_deliveries_and_quarantine_account_for_every_feed_line(
    spark, awkward_dir, tmp_path
):
    feed_df = read_table(spark, awkward_dir, "txn_feed")
    job = FeedIngest(spark, str(tmp_path))
    total_deliveries = sum(
        deliveries
        for (deliveries,) in collect_tuples(
            job.backfill(feed_df, batches=2), "deliveries"
        )
    )
    assert total_deliveries + job.quarantine.read().count() == feed_df.count()
    assert set(collect_tuples(job.quarantine.read(), "reason")) == {
        ("malformed",),
        ("no_hash",),
    }


def test_backfill_rerun_rejects_history_with_added_rows(spark, tmp_path):
    job = ReviewAlerts(spark, str(tmp_path))
    history_df = table(spark, "chain_transactions", [make_payment()])
    job.backfill(history_df, batches=1)
    with pytest.raises(ValueError, match="another history"):
        job.backfill(history_df.union(history_df), batches=1)


def test_running_query_updates_table_and_uses_configured_state_partitions(
    spark, tmp_path
):
    job = DailyKpis(spark, str(tmp_path))
    original_shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    writer = table(spark, "chain_transactions", [make_payment()]).write.mode("append")
    writer.parquet(job.landing_dir("chain_transactions"))
    query = job.start(*job.landing_streams(), every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert collect_tuples(job.read(), "total_transactions") == [(1,)]
        assert (
            query.recentProgress[0]["stateOperators"][0]["numShufflePartitions"]
            == job.state_partitions
        )
        assert (
            spark.conf.get("spark.sql.shuffle.partitions")
            == original_shuffle_partitions
        )

        writer.parquet(job.landing_dir("chain_transactions"))
        # Call twice: the first call may return after a trigger that listed the directory just before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        assert collect_tuples(job.read(), "total_transactions") == [(2,)]
    finally:
        query.stop()


def test_streaming_variance_is_numerically_stable_with_large_mean(spark, tmp_path):
    job = ArmStatistics(spark, str(tmp_path))
    for offsets in ([1, 2], [3, 4, 5]):
        observations = [
            {"experiment": "e", "arm": "control", "value": 1e9 + offset}
            for offset in offsets
        ]
        land_and_process_file(job, "ab_observations", observations)
    assert collect_tuples(job.read(), "n", "value_mean", "value_variance") == [
        (5, 1e9 + 3, pytest.approx(2.5))
    ]


@pytest.mark.parametrize("job_type", [FeedIngest, PendingSettlement, SenderSessions])
def test_small_batch_causes_no_write_amplification(spark, tmp_path, job_type):
    def generate_source_rows(line_ids):
        for line_id in line_ids:
            key = f"k{line_id % 2000}"
            feed_fields = {
                "line_id": line_id,
                "payload": json.dumps({"transaction_hash": key}),
            }
            yield make_payment(
                key,
                transaction_hash=key,
                status="pending",
                received_at=at("2024-01-01"),
                **feed_fields,
            )

    job = job_type(spark, str(tmp_path))
    primary_input, *other_inputs = job.inputs
    for input_name in other_inputs:
        table(spark, input_name, []).write.parquet(job.landing_dir(input_name))
    land_and_process_file(job, primary_input, generate_source_rows(range(2000)))
    land_and_process_file(job, primary_input, generate_source_rows(range(2000, 2010)))
    assert (count_parquet_rows(tmp_path / "table"), job.read().count()) == (2010, 2000)


def test_backlog_is_processed_in_bounded_micro_batches(spark, tmp_path):
    job = SenderSessions(spark, str(tmp_path))
    job.batch_bytes = 1
    backlog_df = table(spark, "chain_transactions", [make_payment()] * 3)
    backlog_df.write.option("maxRecordsPerFile", 1).parquet(
        job.landing_dir("chain_transactions")
    )
    job.catch_up()
    assert job.table.has_batch(2) and collect_tuples(job.read(), "txn_count") == [(3,)]
