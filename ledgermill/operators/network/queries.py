"""Payment network jobs that read from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgermill.operators.network import clusters, exposure, flow_rank, flows
from ledgermill.sources.tables import read_transactions


def address_net_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address's inflow, outflow, net flow and counterparty count."""
    return flows.compute_net_flows(read_transactions(spark, data_dir))


def high_value_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of addresses connected by high-value transfers, so one compliance case can cover a cluster."""
    return clusters.find_high_value_clusters(read_transactions(spark, data_dir))


def risk_exposure_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses reachable from HIGH-tier senders through high-value payments, with their hop counts."""
    return exposure.compute_exposure_hops(read_transactions(spark, data_dir))


def address_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address's centrality in the payment network, measured by amount-weighted PageRank."""
    return flow_rank.compute_flow_rank(read_transactions(spark, data_dir))
