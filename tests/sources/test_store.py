import pytest

from ledgermill.sources.arrivals import split_into_arrival_batches
from ledgermill.sources.schemas import TRANSACTION_SCHEMA, conform_to_schema
from ledgermill.sources.store import TransactionStore
from tests.support import (
    NAN,
    at,
    only,
    make_payment,
    get_physical_plan,
    transactions,
    collect_tuples,
)


def test_conform_to_schema_drops_adds_and_casts_columns(spark):
    source_df = spark.createDataFrame(
        [("x", "12.5", NAN, "2024-01-01 09:00:00", "soon")],
        "extra string, amount_usd string, gas_fee_usd double, timestamp string, year string",
    )
    expected = dict.fromkeys(TRANSACTION_SCHEMA.names) | {
        "amount_usd": 12.5,
        "timestamp": at("2024-01-01T09:00"),
    }
    assert only(conform_to_schema(source_df)) == expected


def test_load_overwrites_store_and_keeps_duplicates(spark, tmp_path):
    path = str(tmp_path / "store")
    TransactionStore(spark, path).load_by_date(
        transactions(spark, [make_payment("old")])
    )
    for _ in range(2):
        TransactionStore(spark, path).load(
            transactions(spark, [make_payment("new", transaction_hash="h")] * 2)
        )
    assert collect_tuples(TransactionStore(spark, path).read(), "from_address") == [
        ("new",),
        ("new",),
    ]


def test_load_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        TransactionStore(spark, str(tmp_path)).load(
            transactions(spark, [make_payment()])
        )
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_date_filter_prunes_partitions(spark, tmp_path):
    store = TransactionStore(spark, str(tmp_path / "store"))
    rows = [
        make_payment("a", day=31),
        make_payment("b", 1, "2024-01-02"),
        make_payment("c", 1, None),
    ]
    store.load_by_date(transactions(spark, rows))
    first_day_df = store.read().filter("year = 2024 AND month = 1 AND day = 1")
    assert collect_tuples(first_day_df, "from_address") == [("a",)]
    assert "PartitionFilters: [isnotnull(year" in get_physical_plan(first_day_df)
    assert collect_tuples(store.read().filter("year IS NULL"), "from_address") == [
        ("c",)
    ]


def test_query_supports_arbitrary_parameterized_sql(spark, tmp_path):
    store = TransactionStore(spark, str(tmp_path / "store"))
    store.load(
        transactions(
            spark,
            [
                make_payment("a", 5.0),
                make_payment("b", 50.0),
                make_payment("shop", 500.0),
            ],
        )
    )
    sql = "SELECT from_address FROM transactions WHERE amount_usd > :floor EXCEPT SELECT to_address FROM transactions"
    assert collect_tuples(store.query(sql, {"floor": 10})) == [("b",)]


def test_arrival_batches_contain_each_row_once_in_order(spark):
    history_df = spark.createDataFrame(
        [(value,) for value in (None, 0, 0, 3, 4, 9, 9)], "arrival long"
    )
    batches = [
        [value for (value,) in collect_tuples(batch)]
        for batch in split_into_arrival_batches(history_df, "arrival", 3)
    ]
    assert batches == [[None, 0, 0, 3], [4], [9, 9]]


def test_rejects_zero_batch_count(spark):
    with pytest.raises(ValueError, match="at least 1"):
        split_into_arrival_batches(spark.range(1), "id", 0)
