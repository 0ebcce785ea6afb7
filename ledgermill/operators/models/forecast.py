"""Short-term forecasting of daily fee revenue."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    explode,
    greatest,
    isnotnull,
    lit,
    median,
    sequence,
    weekday,
    when,
)

from ledgermill.functions.columns import coalesce_zero
from ledgermill.functions.dates import utc_date
from ledgermill.functions.money import (
    micros_to_dollars,
    mean_dollars,
    sum_micros_or_zero,
)
from ledgermill.functions.rules import has_timestamp
from ledgermill.plans.staging import stage

BASELINE_DAYS = 28
SEASONALITY_LOOKBACK_DAYS = 84


def forecast_fee_revenue(
    transactions: DataFrame,
    first_day: date,
    days: int = 14,
    season_days: int = SEASONALITY_LOOKBACK_DAYS,
) -> DataFrame:
    """Return actual, naive baseline and forecast fee revenue per chain for ``days`` days from ``first_day``.

    The baseline is the chain's mean daily revenue over the previous four weeks. The forecast scales it by day-of-week
    seasonality and trend, estimated across all chains over ``season_days`` because per-chain fees are too noisy.
    """
    daily_totals = stage(
        transactions.filter(has_timestamp() & isnotnull("chain"))
        .groupBy("chain", utc_date("timestamp").alias("day"))
        .agg(
            count("*").alias("txns"),
            sum_micros_or_zero("gas_fee_usd").alias("fee_micros"),
        )
        .withColumn("offset", datediff("day", lit(first_day)))
    ).frame
    history = daily_totals.filter(col("offset") < 0)
    baseline_fee_micros = coalesce_zero(
        F.sum(when(col("offset") >= -BASELINE_DAYS, col("fee_micros")))
    )
    horizon = sequence(lit(first_day), lit(first_day + timedelta(days=days - 1)))

    days_since_baseline_midpoint = (
        datediff("day", lit(first_day)) + (BASELINE_DAYS + 1) / 2
    )
    scale_factor = col("weekday_factor") * (
        1 + col("daily_growth") * days_since_baseline_midpoint
    )
    return (
        history.groupBy("chain")
        .agg(
            mean_dollars(baseline_fee_micros, lit(BASELINE_DAYS)).alias(
                "baseline_fee_usd"
            )
        )
        .withColumn("day", explode(horizon))
        .withColumn("weekday", weekday("day"))
        .join(
            broadcast(_estimate_seasonality_and_trend(history, season_days)),
            "weekday",
            "left",
        )
        .join(daily_totals, ["chain", "day"], "left")
        .select(
            "chain",
            col("day").alias("forecast_date"),
            micros_to_dollars(coalesce_zero("fee_micros")).alias("actual_fee_usd"),
            "baseline_fee_usd",
            greatest(
                col("baseline_fee_usd") * coalesce(scale_factor, lit(1)), lit(0.0)
            ).alias("forecast_fee_usd"),
        )
    )


def _estimate_seasonality_and_trend(history: DataFrame, season_days: int) -> DataFrame:
    """Return up to one row per weekday with its seasonal index ``weekday_factor`` and the overall ``daily_growth``.

    Both are estimated from transaction counts, which are less volatile than fees, and use medians for robustness to
    one-off spikes and outages. Growth compares each day with the same weekday ``season_days // 2`` days earlier.
    """
    lag_days = season_days // 2
    lagged_txns = F.max("txns").over(
        Window.partitionBy("weekday")
        .orderBy("offset")
        .rangeBetween(-lag_days, -lag_days)
    )
    global_window = Window.partitionBy()
    return (
        history.filter(col("offset") >= -season_days)
        .groupBy("offset", weekday("day").alias("weekday"))
        .agg(F.sum("txns").alias("txns"))
        .withColumn("growth", (1 - lagged_txns / col("txns")) / lag_days)
        .withColumn("daily_growth", coalesce_zero(median("growth").over(global_window)))
        .groupBy("weekday", "daily_growth")
        .agg(median("txns").alias("typical"))
        .select(
            "weekday",
            "daily_growth",
            (col("typical") / avg("typical").over(global_window)).alias(
                "weekday_factor"
            ),
        )
    )
