from datetime import date

import pytest
from ledgermill.operators.users.cohorts import (
    aggregate_cohort_totals,
    aggregate_sender_totals,
)
from ledgermill.sources.arrivals import split_into_arrival_batches
from ledgermill.sources.schemas import TRANSACTION_SCHEMA
from ledgermill.sources.tables import read_transactions
from ledgermill.streaming.incremental import DailyVolumeTable, SenderLifetimeTable
from ledgermill.streaming.job import read_landing_folder
from ledgermill.streaming.queries import update_daily_volume, update_user_cohorts
from tests.support import (
    assert_same_rows,
    make_payment,
    count_parquet_rows,
    transactions,
    collect_tuples,
)

OUT_OF_ORDER_BATCHES_WITH_REPLAY = (2, 0, 3, 0, 1)


@pytest.fixture
def batches(spark, awkward_dir):
    return split_into_arrival_batches(
        read_transactions(spark, awkward_dir), "ingested_at", 4
    )


def test_incremental_cohorts_match_full_recompute(
    spark, awkward_dir, batches, tmp_path
):
    for batch_id in OUT_OF_ORDER_BATCHES_WITH_REPLAY:
        SenderLifetimeTable(spark, str(tmp_path)).apply(batches[batch_id], batch_id)
    recomputed_df = aggregate_cohort_totals(
        aggregate_sender_totals(read_transactions(spark, awkward_dir))
    )
    expected = recomputed_df.selectExpr(
        "cohort_date", "new_users", "total_txns", "volume_micros / 1e6"
    )
    assert_same_rows(
        collect_tuples(SenderLifetimeTable(spark, str(tmp_path)).cohorts()),
        collect_tuples(expected),
    )


def test_late_row_rewrites_only_its_date_partition(spark, tmp_path):
    daily_volume = DailyVolumeTable(spark, str(tmp_path))
    daily_volume.apply(
        transactions(
            spark, [make_payment(time=f"2024-01-0{day}") for day in (1, 2, 3)]
        ),
        0,
    )
    folders_before = daily_volume.table.folders()
    daily_volume.apply(transactions(spark, [make_payment(time="2024-01-02")]), 1)
    assert [
        day
        for day, folders in daily_volume.table.folders().items()
        if folders != folders_before[day]
    ] == ["2024-01-02"]


def test_late_streamed_row_moves_sender_to_earlier_cohort(spark, tmp_path):
    sender_table = SenderLifetimeTable(spark, str(tmp_path / "table"))
    landing_dir = str(tmp_path / "landing")
    for day in ("2024-01-09", "2024-01-02"):
        transactions(spark, [make_payment(time=day)]).write.mode("append").parquet(
            landing_dir
        )
        writer = read_landing_folder(
            spark, landing_dir, TRANSACTION_SCHEMA
        ).writeStream.foreachBatch(sender_table.apply)
        writer.trigger(availableNow=True).start(
            checkpointLocation=str(tmp_path / "progress")
        ).awaitTermination()
    assert collect_tuples(sender_table.cohorts()) == [(date(2024, 1, 2), 1, 2, 2.0)]


@pytest.mark.parametrize("update", [update_daily_volume, update_user_cohorts])
def test_scheduled_update_is_idempotent(spark, awkward_dir, tmp_path, update):
    first, retried = (
        collect_tuples(update(spark, awkward_dir, str(tmp_path), "2024-03-29"))
        for _ in range(2)
    )
    assert first
    assert_same_rows(retried, first)


def test_batch_writes_only_affected_senders(spark, tmp_path):
    sender_table = SenderLifetimeTable(spark, str(tmp_path))
    for count in (2000, 10):
        sender_table.apply(
            transactions(spark, [make_payment(f"s{i}") for i in range(count)]), count
        )
    assert count_parquet_rows(tmp_path) == 2010
    assert collect_tuples(sender_table.cohorts(), "new_users", "total_txns") == [
        (2000, 2010)
    ]
