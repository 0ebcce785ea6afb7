"""Behavioural segmentation of senders."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    lit,
    sqrt,
)

from ledgermill.functions.money import log_scale, sum_usd_or_zero
from ledgermill.functions.rules import has_sender, is_confirmed
from ledgermill.functions.statistics import sample_variance
from ledgermill.plans.staging import stage

_FEATURE_COLUMNS = ("txn_count", "volume_usd", "chains_used")


def cluster_senders(
    transactions: DataFrame, num_segments: int = 5, seed: int = 0, max_iter: int = 100
) -> DataFrame:
    """Cluster senders with k-means on the standardised logs of confirmed transaction count, volume and chain count.

    Segments are numbered from 0 in ascending order of centroid volume, so labels are comparable across runs.
    """
    senders = stage(
        transactions.filter(is_confirmed() & has_sender())
        .groupBy("from_address")
        .agg(
            count("*").alias("txn_count"),
            sum_usd_or_zero("amount_usd").alias("volume_usd"),
            count_distinct("chain").alias("chains_used"),
        ),
        **{f"mean_{feature}": avg(log_scale(feature)) for feature in _FEATURE_COLUMNS},
        **{
            f"spread_{feature}": sqrt(sample_variance(log_scale(feature)))
            for feature in _FEATURE_COLUMNS
        },
    )
    if senders.row_count < 2:
        return senders.frame.withColumn("segment", lit(0))

    def standardise(feature: str) -> Column:
        mean = senders.metrics[f"mean_{feature}"]
        stddev = senders.metrics[f"spread_{feature}"]
        return (log_scale(feature) - mean) / stddev if stddev else lit(0.0)

    features_df = senders.frame.withColumn(
        "features", array_to_vector(array(*map(standardise, _FEATURE_COLUMNS)))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=max_iter, tol=0.005).fit(
        features_df
    )

    centroid_volumes = [
        centroid[_FEATURE_COLUMNS.index("volume_usd")]
        for centroid in model.clusterCenters()
    ]
    cluster_ids_by_volume = sorted(
        range(len(centroid_volumes)), key=centroid_volumes.__getitem__
    )
    segment = array_position(lit(cluster_ids_by_volume), col("prediction")) - 1
    return model.transform(features_df).select(
        "from_address", *_FEATURE_COLUMNS, segment.cast("int").alias("segment")
    )
