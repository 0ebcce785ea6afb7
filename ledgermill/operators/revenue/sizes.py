"""Amount and fee distributions of confirmed payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, monotonically_increasing_id, percentile_approx

from ledgermill.functions.columns import is_valid_number, nan_as_null
from ledgermill.functions.dates import month_start, utc_date
from ledgermill.functions.money import sum_usd_or_zero
from ledgermill.functions.rules import has_timestamp, is_confirmed
from ledgermill.plans.selection import compute_money_quantiles
from ledgermill.plans.sliced_window import RowSample, SlicedWindow
from ledgermill.plans.staging import stage
from ledgermill.plans.tiles import AmountTiles


def compute_daily_fee_percentiles(transactions: DataFrame) -> DataFrame:
    """Compute the exact median, p95 and p99 fee per day and chain."""
    payments = transactions.filter(is_confirmed() & has_timestamp()).withColumn(
        "trade_date", utc_date("timestamp")
    )
    probabilities = {"median_fee_usd": 0.5, "p95_fee_usd": 0.95, "p99_fee_usd": 0.99}
    quantiles = compute_money_quantiles(
        payments, ["trade_date", "chain"], "gas_fee_usd", probabilities
    )
    return quantiles.withColumnRenamed("value_count", "txn_count")


def estimate_amount_quantiles(
    transactions: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the median, p95 and p99 amount per chain and month, in one pass with fixed memory per group.

    Each estimate is an actual amount from the group, with a relative rank error of at most ``rank_error``.
    """
    probabilities = {"median_usd": 0.5, "p95_usd": 0.95, "p99_usd": 0.99}
    estimates = percentile_approx(
        "amount_usd", list(probabilities.values()), round(1 / rank_error)
    )
    return (
        transactions.filter(
            is_confirmed() & has_timestamp() & is_valid_number("amount_usd")
        )
        .groupBy("chain", month_start("timestamp").alias("month_start"))
        .agg(
            count("*").alias("txn_count"),
            *(estimates[index].alias(name) for index, name in enumerate(probabilities))
        )
    )


def aggregate_by_amount_quartile(transactions: DataFrame) -> DataFrame:
    """Bucket priced payments into global, equal-count amount quartiles and aggregate per quartile and chain."""
    order_cols = ["amount_usd", "timestamp", "transaction_hash", "chain", "fee_usd"]
    priced_txns = transactions.filter(is_confirmed() & is_valid_number("amount_usd"))
    quartiles = AmountTiles(priced_txns, "amount_usd", 4)
    payments = priced_txns.withColumn("fee_usd", nan_as_null("gas_fee_usd")).select(
        order_cols
    )
    boundary_rows = stage(
        payments.filter(quartiles.is_undecided).withColumn(
            "_copy", monotonically_increasing_id()
        )
    )
    amount_window = SlicedWindow(
        boundary_rows.frame,
        RowSample.of(boundary_rows.frame, boundary_rows.row_count),
        None,
        order_cols,
    )
    return (
        quartiles.assign(payments, amount_window, "amount_quartile")
        .groupBy("amount_quartile", "chain")
        .agg(
            count("*").alias("txn_count"),
            F.min("amount_usd").alias("min_amount_usd"),
            F.max("amount_usd").alias("max_amount_usd"),
            sum_usd_or_zero("amount_usd").alias("volume_usd"),
            sum_usd_or_zero("fee_usd").alias("fees_usd"),
        )
    )
