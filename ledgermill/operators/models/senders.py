"""Predict churn and payment volume for existing senders over the next four weeks.

Both models are trained on a snapshot taken four weeks before the cutoff, so all labels are known by the cutoff.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    expm1,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    try_divide,
    when,
)

from ledgermill.functions.columns import is_valid_number, coalesce_zero
from ledgermill.functions.dates import micros_between, timedelta_to_micros, utc_midnight
from ledgermill.functions.money import log_scale, sum_usd_or_zero
from ledgermill.functions.rules import has_sender, is_confirmed, is_high_value
from ledgermill.operators.models.fitting import (
    fit_logistic_regression,
    fit_linear_regression,
    probability,
)

HORIZON_DAYS = 28

# Ages are capped at this value so that the scoring snapshot's longer history does not cause feature drift.
LOOKBACK_DAYS = 2 * HORIZON_DAYS
_FEATURE_COLUMNS = (
    "idle_time",
    "tenure",
    "recent_pace",
    "earlier_pace",
    "missed_payments",
    "typical_size",
    "large_share",
)


def predict_churn(
    transactions: DataFrame, cutoff: date, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Predict the probability of no payment in the four weeks after ``cutoff``, for senders active in the prior four."""
    snapshots = _build_train_and_scoring_snapshots(transactions, cutoff, lookback_days)
    train_df, scoring_df = (
        snapshot.filter(col("recent_txns") > 0) for snapshot in snapshots
    )
    churned = col("future_txns") == 0
    model = fit_logistic_regression(
        train_df.withColumn("label", churned.cast("double")), _FEATURE_COLUMNS
    )
    return model.transform(scoring_df).select(
        "from_address",
        "last_active_at",
        churned.alias("churned"),
        probability().alias("churn_probability"),
    )


def predict_volume(
    transactions: DataFrame,
    cutoff: date,
    lookback_days: int = LOOKBACK_DAYS,
    extrapolate: bool = False,
) -> DataFrame:
    """Predict the next four weeks' volume for each sender who paid before ``cutoff``.

    The model is fitted on a log scale, so it predicts a typical outcome and summing predictions understates the total.
    Linear extrapolation greatly overestimates outliers such as exchange wallets, so predictions are capped at the
    largest training label unless ``extrapolate`` is set.
    """
    train_df, scoring_df = _build_train_and_scoring_snapshots(
        transactions, cutoff, lookback_days
    )
    model = fit_linear_regression(
        train_df.withColumn("label", log_scale("actual_volume_usd")), _FEATURE_COLUMNS
    )
    upper_bound = (
        None
        if extrapolate
        else model.stages[-1].summary.predictions.agg(F.max("label")).first()[0]
    )
    predicted_volume = expm1(least(greatest("prediction", lit(0.0)), lit(upper_bound)))
    return model.transform(scoring_df).select(
        "from_address",
        "past_volume_usd",
        "actual_volume_usd",
        predicted_volume.alias("predicted_volume_usd"),
    )


def _build_train_and_scoring_snapshots(
    transactions: DataFrame, cutoff: date, lookback_days: int
) -> list[DataFrame]:
    return [
        _build_snapshot(transactions, day, lookback_days)
        for day in (cutoff - timedelta(days=HORIZON_DAYS), cutoff)
    ]


def _build_snapshot(
    transactions: DataFrame, snapshot_date: date, lookback_days: int
) -> DataFrame:
    """Return one row per sender seen before ``snapshot_date``, with prior features and the next four weeks' outcomes."""
    age_days = micros_between(
        "timestamp", utc_midnight(snapshot_date)
    ) / timedelta_to_micros(timedelta(days=1))
    is_past = age_days > 0
    amount = col("amount_usd")
    horizon_end = utc_midnight(snapshot_date + timedelta(days=HORIZON_DAYS))

    def cap_at_lookback(days: Column) -> Column:
        return least(days, lit(float(lookback_days)))

    senders = (
        transactions.filter(
            is_confirmed() & has_sender() & (col("timestamp") < horizon_end)
        )
        .groupBy("from_address")
        .agg(
            F.max(when(is_past, col("timestamp"))).alias("last_active_at"),
            cap_at_lookback(F.min(when(is_past, age_days))).alias("idle_days"),
            cap_at_lookback(F.max(age_days)).alias("known_days"),
            count_if(is_past & (age_days <= HORIZON_DAYS)).alias("recent_txns"),
            count_if((age_days > HORIZON_DAYS) & (age_days <= lookback_days)).alias(
                "earlier_txns"
            ),
            coalesce_zero(
                avg(when(is_past & is_valid_number(amount), log_scale(amount)))
            ).alias("typical_size"),
            try_divide(count_if(is_past & is_high_value()), count_if(is_past)).alias(
                "large_share"
            ),
            sum_usd_or_zero(when(is_past, amount)).alias("past_volume_usd"),
            count_if(~is_past).alias("future_txns"),
            sum_usd_or_zero(when(~is_past, amount)).alias("actual_volume_usd"),
        )
        .filter(isnotnull("last_active_at"))
    )
    # Add a week to the active span as smoothing, so that a single burst does not inflate the daily rate.
    daily_rate = (col("recent_txns") + col("earlier_txns")) / (
        col("known_days") - col("idle_days") + 7
    )
    return senders.withColumns(
        {
            "idle_time": col("idle_days") / HORIZON_DAYS,
            "tenure": log1p("known_days"),
            "recent_pace": log1p("recent_txns"),
            "earlier_pace": log1p("earlier_txns"),
            "missed_payments": log1p(col("idle_days") * daily_rate),
        }
    )
