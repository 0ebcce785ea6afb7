import pytest

from ledgermill.operators.compliance.cases import write_alerts_and_cases
from tests.support import (
    NAN,
    assert_same_rows,
    at,
    make_payment,
    table,
    transactions,
    collect_tuples,
)


def make_reviews_df(spark, rows):
    return table(
        spark,
        "address_reviews",
        (
            {
                "review_id": review_id,
                "address": address,
                "reviewed_at": at(timestamp),
                "outcome": outcome,
            }
            for review_id, (address, timestamp, outcome) in enumerate(rows)
        ),
    )


@pytest.fixture(scope="module")
def no_reviews(spark):
    return make_reviews_df(spark, [])


def test_each_rule_writes_alerts_and_rerun_overwrites_them(spark, no_reviews, tmp_path):
    payments = [
        *[make_payment("whale", 50_000.0, status="failed", transaction_hash="twice")]
        * 2,
        *(make_payment("saver", 10.0, f"2024-01-0{day}") for day in (1, 2, 3)),
        make_payment("saver", 10_000.0, "2024-01-04", transaction_hash="leap"),
        *(
            make_payment(
                "splitter",
                9500.0,
                f"2024-01-01T0{hour}",
                transaction_hash=f"part{hour}",
            )
            for hour in (1, 2, 3, 4)
        ),
        make_payment("source", 20_000.0, "2024-01-01T10:00", to_address="mule"),
        make_payment("mule", 19_000.0, "2024-01-01T10:30", transaction_hash="onward"),
        *(make_payment("regular", 10_000.0, chain=f"chain{i % 3}") for i in range(11)),
        make_payment(None, 90_000.0),
        make_payment("unpriced", NAN),
    ]
    cases_df = write_alerts_and_cases(
        transactions(spark, payments), no_reviews, str(tmp_path)
    )
    assert_same_rows(
        collect_tuples(cases_df),
        [
            ("whale", "NONE", 1, 0, 0, 0, None, 1, "new"),
            ("saver", "LOW", 0, 1, 0, 0, None, 1, "new"),
            ("splitter", "NONE", 0, 0, 2, 0, None, 2, "new"),
            ("mule", "LOW", 0, 0, 0, 1, None, 1, "new"),
            ("regular", "HIGH", 0, 0, 0, 0, None, 0, "new"),
        ],
    )
    rule_by_hash = dict(
        collect_tuples(
            spark.read.parquet(f"{tmp_path}/alerts"), "transaction_hash", "rule"
        )
    )
    assert rule_by_hash == {
        "twice": "large",
        "leap": "spike",
        "part3": "structuring",
        "part4": "structuring",
        "onward": "pass_through",
    }

    assert (
        write_alerts_and_cases(
            transactions(spark, []), no_reviews, str(tmp_path)
        ).count()
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/alerts").count() == 0


def test_case_status_depends_on_latest_review_and_subsequent_alerts(spark, tmp_path):
    payments = [
        make_payment(wallet, 60_000.0, "2024-01-05")
        for wallet in ("same instant", "earlier", "tied", "withdrawn")
    ]
    payments.append(make_payment("undated", 60_000.0, None))
    reviews = [
        ("same instant", "2024-01-01", "escalated"),
        ("same instant", "2024-01-05", "cleared"),
        ("earlier", "2024-01-04", "cleared"),
        ("earlier", "2024-01-09", None),
        ("tied", "2024-01-02", "cleared"),
        ("tied", "2024-01-02", "escalated"),
        ("withdrawn", "2024-01-09", "withdrawn"),
        ("undated", "2024-01-09", "cleared"),
        ("never paid", "2024-01-09", "escalated"),
    ]
    cases_df = write_alerts_and_cases(
        transactions(spark, payments), make_reviews_df(spark, reviews), str(tmp_path)
    )
    assert_same_rows(
        collect_tuples(cases_df, "from_address", "open_alerts", "case_status"),
        [
            ("same instant", 0, "cleared"),
            ("earlier", 1, "reopened"),
            ("tied", 1, "escalated"),
            ("withdrawn", 1, "new"),
            ("undated", 1, "reopened"),
        ],
    )
