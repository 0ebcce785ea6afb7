"""Inflow, outflow and net flow per address."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    isnotnull,
    lit,
    rint,
    sort_array,
    stack,
    when,
)

from ledgermill.functions.money import micros_to_dollars, sum_micros_or_zero
from ledgermill.functions.rules import is_confirmed


def compute_net_flows(transactions: DataFrame) -> DataFrame:
    """Return each address's sent and received counts and volumes, net flow, and number of distinct counterparties.

    Payments are pre-aggregated to one row per unordered address pair. Counting counterparties then needs no distinct
    count, and a high-degree address's rows are partitioned by counterparty, which limits skew.
    """
    endpoints = sort_array(array("from_address", "to_address"))
    amount = col("amount_usd")
    is_sent_by = {
        side: col("from_address").eqNullSafe(col(side)) for side in ("low", "high")
    }
    pairs = (
        transactions.filter(is_confirmed())
        .withColumns({"low": endpoints[0], "high": endpoints[1]})
        .groupBy("low", "high")
        .agg(
            *(
                count_if(is_sender).alias(f"{side}_count")
                for side, is_sender in is_sent_by.items()
            ),
            *(
                sum_micros_or_zero(when(is_sender, amount)).alias(f"{side}_micros")
                for side, is_sender in is_sent_by.items()
            ),
        )
        .withColumn("has_partner", col("low") != col("high"))
    )

    def endpoint_columns(
        address: Column, side: str, other_side: str
    ) -> list[Column | str]:
        return [
            address,
            f"{side}_count",
            f"{other_side}_count",
            f"{side}_micros",
            f"{other_side}_micros",
        ]

    # A self-payment is already counted in both directions of its pair, so emit only one endpoint to avoid double counting.
    high_address = when(~col("high").eqNullSafe(col("low")), col("high"))
    unpivoted = stack(
        lit(2),
        *endpoint_columns(col("low"), "low", "high"),
        *endpoint_columns(high_address, "high", "low"),
    )
    return (
        pairs.select(
            "has_partner",
            unpivoted.alias(
                "address", "sent", "received", "sent_micros", "received_micros"
            ),
        )
        .filter(isnotnull("address"))
        .groupBy("address")
        .agg(
            F.sum("sent").alias("sent_count"),
            F.sum("received").alias("received_count"),
            micros_to_dollars(F.sum("sent_micros")).alias("sent_usd"),
            micros_to_dollars(F.sum("received_micros")).alias("received_usd"),
            micros_to_dollars(
                rint(F.sum(col("received_micros") - col("sent_micros")))
            ).alias("net_flow_usd"),
            count_if("has_partner").alias("counterparties"),
        )
    )
