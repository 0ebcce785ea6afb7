"""Connected components of the high-value transfer graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ledgermill.functions.money import micros_to_dollars, micros
from ledgermill.functions.rules import HIGH_VALUE_USD, has_distinct_addresses
from ledgermill.operators.compliance.tiers import filter_high_value_payments
from ledgermill.plans.components import connected_components
from ledgermill.plans.joins import lookup_join
from ledgermill.plans.staging import stage


def find_high_value_clusters(
    transactions: DataFrame, threshold: float = HIGH_VALUE_USD
) -> DataFrame:
    """Return each connected address with its cluster's ID (the lowest address in it), size and volume."""
    edges = filter_high_value_payments(transactions, threshold).filter(
        has_distinct_addresses()
    )
    components = connected_components(
        edges, "from_address", "to_address"
    ).withColumnRenamed("node", "address")
    sent_totals = edges.groupBy(col("from_address").alias("address")).agg(
        F.sum(micros("amount_usd")).alias("sent_micros")
    )
    members = stage(components.join(sent_totals, "address", "left")).frame
    clusters = members.groupBy("component").agg(
        F.min("address").alias("cluster_id"),
        count("*").alias("cluster_size"),
        micros_to_dollars(F.sum("sent_micros")).alias("cluster_volume_usd"),
    )
    return lookup_join(members, clusters, ["component"]).drop(
        "component", "sent_micros"
    )
