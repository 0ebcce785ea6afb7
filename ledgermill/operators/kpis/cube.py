"""Core KPIs pre-aggregated for every dimension combination, so dashboards only need to filter."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_get, col, count, count_if, explode, lit, when

from ledgermill.functions.columns import alias_columns
from ledgermill.functions.dates import month_start
from ledgermill.functions.money import micros_to_dollars, sum_micros_or_zero
from ledgermill.functions.rules import is_confirmed
from ledgermill.plans.staging import estimate_task_count

DIMENSIONS = ("month_start", "chain", "token_symbol", "tx_type")
# Each task holds about 400 bytes of aggregation state per (sender, cube row) pair.
SENDER_TOTALS_PER_TASK = 750_000


def kpi_cube(
    transactions: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Compute counts, volume, fees and exact distinct users for every grouping set of ``dimensions``.

    ``rolled_up`` is a grouping ID bitmask with one bit set per rolled-up dimension; the first dimension is the most
    significant bit. It distinguishes subtotals from nulls in the data.
    """
    with_month = transactions.withColumn("month_start", month_start("timestamp"))
    aggregates = {
        "total_transactions": count("*"),
        "confirmed_transactions": count_if(is_confirmed()),
        "confirmed_micros": sum_micros_or_zero(when(is_confirmed(), col("amount_usd"))),
        "fee_micros": sum_micros_or_zero("gas_fee_usd"),
    }
    sum_exprs = [F.sum(name).alias(name) for name in aggregates]
    masked_dimensions = {
        name: when(bit_get("rolled_up", lit(bit)) == 0, col(name))
        for bit, name in enumerate(reversed(dimensions))
    }
    num_grouping_sets = 2 ** len(dimensions)
    # Size for the worst case: every transaction has a distinct sender, giving one aggregate per grouping set.
    num_partitions = estimate_task_count(
        transactions.sparkSession,
        transactions.count() * num_grouping_sets,
        SENDER_TOTALS_PER_TASK,
    )
    # Spark's built-in cube would shuffle each sender once per cube row. Instead, shuffle only the finest-grained
    # aggregates by sender, then explode and re-aggregate them within each partition.
    return (
        with_month.groupBy("from_address", *dimensions)
        .agg(*alias_columns(aggregates))
        .repartition(num_partitions, "from_address")
        .withColumn("rolled_up", explode(lit(list(range(num_grouping_sets)))))
        .withColumns(masked_dimensions)
        .groupBy("from_address", "rolled_up", *dimensions)
        .agg(*sum_exprs)
        .groupBy("rolled_up", *dimensions)
        .agg(*sum_exprs, count("from_address").alias("unique_users"))
        .withColumns(
            {
                name: micros_to_dollars(name)
                for name in ("confirmed_micros", "fee_micros")
            }
        )
        .withColumnsRenamed(
            {
                "confirmed_micros": "confirmed_volume_usd",
                "fee_micros": "fee_revenue_usd",
            }
        )
    )
