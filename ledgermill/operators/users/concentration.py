"""Volume concentration among the top senders, across all statuses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, greatest, least, lit, rint, when

from ledgermill.functions.columns import ColumnOrName, column, coalesce_zero
from ledgermill.functions.money import (
    micros_to_dollars,
    money_share_pct,
    sum_micros_or_zero,
)
from ledgermill.functions.rules import has_sender
from ledgermill.plans.joins import lookup_join
from ledgermill.plans.selection import sum_top_n
from ledgermill.plans.sliced_window import (
    RowSample,
    SlicedWindow,
    row_number,
    running_sum,
)
from ledgermill.plans.staging import stage


def top_count(users: ColumnOrName, one_in: int = 10) -> Column:
    """Return the size of the top ``1 / one_in`` fraction of ``users``, rounded down with a minimum of one."""
    return greatest(floor(column(users) / one_in), lit(1))


def power_users(transactions: DataFrame) -> DataFrame:
    """Return the top 10% of users by volume, with their rank and cumulative share of total volume."""
    users = stage(
        _aggregate_sender_volumes(transactions),
        total=coalesce_zero(F.sum("volume_micros")),
    )
    sample = RowSample.of(users.frame, users.row_count)
    volume_desc_window = SlicedWindow(
        users.frame, sample, key=None, order=["smallness", "from_address"]
    )
    return (
        volume_desc_window.running(
            user_rank=row_number(), cumulative_micros=running_sum("volume_micros")
        )
        .filter(col("user_rank") <= top_count(lit(users.row_count)))
        .select(
            "from_address",
            "user_rank",
            micros_to_dollars("volume_micros").alias("total_volume_usd"),
            money_share_pct("cumulative_micros", lit(users.metrics["total"])).alias(
                "cumulative_share_pct"
            ),
        )
    )


def compute_power_user_share(transactions: DataFrame) -> DataFrame:
    """Return one row with the user count and the size, volume and share of the top 10%, without sorting users."""
    users = stage(
        _aggregate_sender_volumes(transactions).select("volume_micros"),
        total=coalesce_zero(F.sum("volume_micros")),
    )
    return sum_top_n(users.frame, [], "volume_micros", top_count, "top_micros").select(
        lit(users.row_count).cast("long").alias("users"),
        least(top_count(lit(users.row_count)), lit(users.row_count)).alias(
            "power_users"
        ),
        micros_to_dollars(coalesce_zero("top_micros")).alias("power_user_volume_usd"),
        money_share_pct(coalesce_zero("top_micros"), lit(users.metrics["total"])).alias(
            "volume_share_pct"
        ),
    )


def compute_volume_concentration(transactions: DataFrame) -> DataFrame:
    """Compute the top 1% and 10% volume shares and the Gini coefficient per chain, over senders with positive volume."""
    senders = stage(
        _aggregate_sender_volumes(transactions, "chain").filter(col("smallness") < 0)
    )
    chain_totals = senders.frame.groupBy("chain").agg(
        count("*").alias("senders"), F.sum("volume_micros").alias("chain_micros")
    )
    sample = RowSample.of(senders.frame, senders.row_count)
    ranked = SlicedWindow(
        senders.frame, sample, key="chain", order=["smallness"]
    ).running(rank=row_number())

    def top_share_pct(one_in: int) -> Column:
        is_top = col("rank") <= top_count("senders", one_in)
        return money_share_pct(
            F.sum(when(is_top, col("volume_micros"))), "chain_micros"
        )

    # The number of senders ranked below this one minus the number ranked above it.
    gini_weight = col("senders") + 1 - 2 * col("rank")
    return (
        lookup_join(ranked, chain_totals, ["chain"])
        .groupBy("chain", "senders", "chain_micros")
        .agg(
            micros_to_dollars("chain_micros").alias("volume_usd"),
            top_share_pct(100).alias("top_1pct_share_pct"),
            top_share_pct(10).alias("top_10pct_share_pct"),
            (
                F.sum(gini_weight * col("volume_micros"))
                / (col("senders") * col("chain_micros"))
            ).alias("gini"),
        )
        .drop("chain_micros")
    )


def _aggregate_sender_volumes(transactions: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate volume per sender and add a ``smallness`` sort key that orders by volume descending.

    The key is rounded to whole micro-dollars, so USD volumes that are equal to six decimal places tie.
    """
    return (
        transactions.filter(has_sender())
        .groupBy(*group_cols, "from_address")
        .agg(sum_micros_or_zero("amount_usd").alias("volume_micros"))
        .withColumn("smallness", 0.0 - rint("volume_micros"))
    )
