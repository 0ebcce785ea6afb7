import pytest

from tests.support import make_payment, transactions


@pytest.fixture(scope="session")
def six(spark):
    """Return six sample transactions whose expected results are easy to compute by hand."""
    return transactions(
        spark,
        [
            make_payment(
                "a", 100.0, "2024-01-01T09:00", chain="alpha", gas_fee_usd=1.0
            ),
            make_payment(
                "a", 10000.0, "2024-01-01T10:00", chain="alpha", gas_fee_usd=2.0
            ),
            make_payment(
                "b",
                9900.0,
                "2024-01-01T11:00",
                chain="beta",
                gas_fee_usd=3.0,
                status="failed",
            ),
            make_payment(
                "b",
                50000.0,
                "2024-01-03T09:00",
                chain="beta",
                gas_fee_usd=4.0,
                status="pending",
            ),
            make_payment(
                "c", 300.0, "2024-01-08T09:00", chain="alpha", gas_fee_usd=5.0
            ),
            make_payment(
                "a", 29700.0, "2024-01-08T10:00", chain="gamma", gas_fee_usd=5.0
            ),
        ],
    )
