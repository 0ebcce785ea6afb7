import json
from itertools import permutations

import pytest
from pyspark.sql.functions import spark_partition_id

from ledgermill.operators.ingest import reconciliation
from ledgermill.operators.ingest.corrections import CorrectedTransactions
from ledgermill.operators.ingest.reconciliation import reconcile
from ledgermill.operators.ingest.validation import ingest_feed_files
from ledgermill.sources.tables import overwrite_json
from tests.support import (
    at,
    make_payment,
    count_parquet_rows,
    table,
    transactions,
    collect_tuples,
)


def feed(spark, payloads):
    raw_payloads = (
        payload if isinstance(payload, str) else json.dumps(payload)
        for payload in payloads
    )
    return table(
        spark,
        "txn_feed",
        [
            {"line_id": line_id, "payload": raw}
            for line_id, raw in enumerate(raw_payloads)
        ],
    )


def update(update_id, txn_hash, update_date, removed=False, **overrides):
    return make_payment(
        update_id=update_id,
        transaction_hash=txn_hash,
        updated_at=at(update_date),
        removed=removed,
        **overrides,
    )


def test_ingest_accepts_or_quarantines_each_line_and_is_idempotent(spark, tmp_path):
    valid = {
        "transaction_hash": "h",
        "timestamp": "2024-01-01 00:00:00",
        "amount_usd": "5",
    }
    # Synthetic payloads: one valid line plus one for each rejection reason.
    payloads = [
        valid | {"amount_usd": 0},
        valid,
        valid,
        valid | {"timestamp": "soon"},
        {"transaction_hash": ""},
        '{"cut',
    ]
    overwrite_json(feed(spark, payloads), str(tmp_path / "files"))
    for _ in range(2):
        ingest_feed_files(spark, str(tmp_path / "files"), str(tmp_path))

    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "accepted")), "line_id", "amount_usd", "year"
    ) == [(1, 5, 2024)]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).orderBy("line_id")
    reasons, raw_payloads = zip(*collect_tuples(quarantine_df, "reason", "payload"))
    assert reasons == (
        "bad_amount",
        "duplicate_hash",
        "bad_timestamp",
        "no_hash",
        "malformed",
    )
    assert raw_payloads[-1] == '{"cut'


def test_amounts_match_when_difference_is_below_half_cent_tolerance(spark):
    stored_amounts = [-0.002, 0.0, 99.9975, 100.0, 100.004999]
    matches_by_offset = {
        -0.005: False,
        -0.004999: True,
        0.0: True,
        0.004999: True,
        0.005: False,
        0.0099: False,
    }
    cases = {
        f"{amount} {offset}": (amount, offset)
        for amount in stored_amounts
        for offset in matches_by_offset
    }
    stored_df = transactions(
        spark,
        [
            make_payment("a", amount, transaction_hash=txn_hash)
            for txn_hash, (amount, _) in cases.items()
        ],
    )
    payloads = [
        {
            "transaction_hash": txn_hash,
            "status": "confirmed",
            "amount_usd": round(amount + offset, 6),
        }
        for txn_hash, (amount, offset) in cases.items()
    ]
    outcomes = dict(
        collect_tuples(
            reconcile(stored_df, feed(spark, payloads)), "transaction_hash", "outcome"
        )
    )
    assert outcomes == {
        txn_hash: "matched" if matches_by_offset[offset] else "amount_differs"
        for txn_hash, (_, offset) in cases.items()
    }


def test_amount_and_status_must_match_on_same_record_pair(spark):
    payments = [
        make_payment("a", 1.0, transaction_hash="h"),
        make_payment("a", 2.0, transaction_hash="h", status="failed"),
    ]
    feed_df = feed(
        spark, [{"transaction_hash": "h", "amount_usd": 1, "status": "failed"}]
    )
    assert collect_tuples(reconcile(transactions(spark, payments), feed_df)) == [
        ("h", 1, 2, "status_differs")
    ]


@pytest.mark.parametrize("hashes", [1_000, 4_000])
def test_reconcile_partition_size_stays_bounded_as_table_grows(
    spark, monkeypatch, hashes
):
    monkeypatch.setattr(reconciliation, "RECORDS_PER_TASK", 100, raising=False)
    hot_key_rows = [
        make_payment(amount=float(i), transaction_hash="busy") for i in range(500)
    ]
    stored_df = transactions(spark, [make_payment()] * hashes + hot_key_rows)
    payloads = [
        {"transaction_hash": txn_hash, "amount_usd": 1, "status": "confirmed"}
        for txn_hash in ("t001", "busy", "new")
    ]
    outcomes_df = reconcile(stored_df, feed(spark, payloads))

    partition_sizes = [
        count
        for _, count in collect_tuples(
            outcomes_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == hashes + 2 and max(partition_sizes) <= 150
    assert sorted(collect_tuples(outcomes_df.filter("outcome != 'stored_only'"))) == [
        ("busy", 1, 500, "matched"),
        ("new", 1, 0, "feed_only"),
        ("t001", 1, 1, "matched"),
    ]


@pytest.mark.parametrize(
    "order", list(permutations(["older", "newer"])), ids=" then ".join
)
def test_updates_are_order_independent_and_idempotent(spark, tmp_path, order):
    batches = {
        "older": [
            update(1, "moved", "2024-03-01", amount=2.0),
            update(2, "dropped", "2024-03-01", amount=2.0),
            update(3, "back", "2024-03-02", removed=True),
        ],
        "newer": [
            update(4, "moved", "2024-03-02", amount=3.0, time="2024-02-15"),
            update(5, "dropped", "2024-03-02", removed=True),
            update(6, "back", "2024-03-02", amount=None),
        ],
    }
    base_rows = [
        make_payment(transaction_hash=txn_hash)
        for txn_hash in ("moved", "moved", "dropped", "kept", "kept")
    ]
    CorrectedTransactions(spark, str(tmp_path)).initialise(
        transactions(spark, base_rows)
    )
    for batch_name in [*order, order[0]]:
        CorrectedTransactions(spark, str(tmp_path)).apply(
            table(spark, "txn_updates", batches[batch_name])
        )

    corrected_df = (
        CorrectedTransactions(spark, str(tmp_path)).read().orderBy("transaction_hash")
    )
    assert collect_tuples(
        corrected_df, "transaction_hash", "amount_usd", "update_id"
    ) == [
        ("back", None, 6),
        ("kept", 1, None),
        ("kept", 1, None),
        ("moved", 3, 4),
    ]


def test_applying_updates_before_initialise_raises(spark, tmp_path):
    with pytest.raises(RuntimeError, match="Initialise"):
        CorrectedTransactions(spark, str(tmp_path)).apply(
            table(spark, "txn_updates", [])
        )


def test_updates_are_stored_without_rewriting_base_table(spark, tmp_path):
    corrected_table = CorrectedTransactions(spark, str(tmp_path))
    corrected_table.initialise(transactions(spark, [make_payment()] * 2000))
    overrides = {"amount": 2.0, "updated_at": at("2024-02-01"), "removed": False}
    updates = [
        make_payment(transaction_hash=f"t{i}", update_id=i, **overrides)
        for i in range(100, 110)
    ]
    corrected_table.apply(table(spark, "txn_updates", updates))
    assert count_parquet_rows(tmp_path) == 2010
    assert dict(
        collect_tuples(corrected_table.read().groupBy("amount_usd").count())
    ) == {1.0: 1990, 2.0: 10}
