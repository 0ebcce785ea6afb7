from datetime import date

import pytest

from ledgermill.operators.features import queries
from ledgermill.operators.features.payment_windows import window_metrics
from tests.support import make_payment, collect_dicts, transactions, collect_tuples


def test_window_metrics_match_hand_computed_values_and_order(six):
    jan_1, jan_8 = date(2024, 1, 1), date(2024, 1, 8)
    assert collect_tuples(window_metrics(six)) == [
        ("a", jan_1, 100, 100, 100, 3, None, None, 1),
        ("a", jan_1, 10000, 10100, 5050, 2, 100, 9900, 3),
        ("a", jan_8, 29700, 39800, pytest.approx(39800 / 3), 1, 10000, 19700, 4),
        ("c", jan_8, 300, 300, 300, 1, None, None, 2),
    ]


@pytest.mark.parametrize("copies", [2, 8])
def test_duplicate_rows_are_ordered_consistently_across_window_columns(spark, copies):
    df = transactions(spark, [make_payment(transaction_hash="same")] * copies)
    metrics = collect_tuples(
        window_metrics(df), "running_total_usd", "txn_rank_by_amount", "amount_quartile"
    )
    assert metrics == [
        (index + 1, index + 1, index // max(copies // 4, 1) + 1)
        for index in range(copies)
    ]


def test_output_is_sorted_by_sender_and_time_when_skewed_senders_are_split(
    spark, data_dir
):
    rows = collect_dicts(queries.window_metrics(spark, data_dir))
    sort_keys = [
        (row["from_address"] or "", row["trade_date"] or date.min) for row in rows
    ]
    assert sort_keys == sorted(sort_keys)
    assert all(
        row["prev_txn_usd"] == prev_row["amount_usd"]
        for prev_row, row in zip(rows, rows[1:])
        if row["from_address"] == prev_row["from_address"]
    )
