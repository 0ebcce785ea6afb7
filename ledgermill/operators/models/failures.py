"""Predict transaction failure probability from features available at submission time.

Features are discretised so that there are few distinct combinations. Training and scoring use one row per
combination, so only one aggregation and one join scale with the input size.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, concat_ws, count, log, rint, when

from ledgermill.functions.columns import coalesce_false
from ledgermill.functions.dates import utc_midnight
from ledgermill.functions.money import log_scale
from ledgermill.functions.rules import is_confirmed, is_failed
from ledgermill.operators.models.fitting import (
    TAGS_COLUMN,
    fit_logistic_regression,
    probability,
    save_and_reload,
    tags,
)
from ledgermill.plans.joins import lookup_join

_FEATURE_COLUMNS = ("chain", "tx_type", "has_fee", "log_fee", "log_amount")


def train_failure_model(transactions: DataFrame) -> PipelineModel:
    """Fit a logistic regression model on confirmed and failed transactions."""
    training_df = (
        _with_features(transactions.filter(is_confirmed() | is_failed()))
        .groupBy(*_FEATURE_COLUMNS)
        .agg(avg(is_failed().cast("double")).alias("label"), count("*").alias("weight"))
    )
    return fit_logistic_regression(
        _with_categorical_features(training_df), ["log_fee", "log_amount"]
    )


def score_failures(model: PipelineModel, transactions: DataFrame) -> DataFrame:
    """Add a ``failure_probability`` column. Transaction status is not used for scoring."""
    features_df = _with_features(transactions)
    predictions = model.transform(
        _with_categorical_features(features_df.select(*_FEATURE_COLUMNS).distinct())
    )
    scores = predictions.select(
        *_FEATURE_COLUMNS, probability().alias("failure_probability")
    )
    return lookup_join(features_df, scores, _FEATURE_COLUMNS).select(
        *transactions.columns, "failure_probability"
    )


def backtest_failures(
    transactions: DataFrame, cutoff: date, model_dir: str
) -> DataFrame:
    """Train on settled transactions before ``cutoff``, save the model, and score those on or after it."""
    is_before_cutoff = col("timestamp") < utc_midnight(cutoff)
    model = save_and_reload(
        train_failure_model(transactions.filter(is_before_cutoff)), model_dir
    )
    scored = score_failures(
        model, transactions.filter(~is_before_cutoff & (is_confirmed() | is_failed()))
    )
    return scored.select(
        "transaction_hash",
        "timestamp",
        is_failed().alias("failed"),
        "failure_probability",
    )


def _with_features(transactions: DataFrame) -> DataFrame:
    """Add ``has_fee`` and the binned log fee and log amount.

    Underpaid fees are the main cause of failure, so the fee uses finer bins than the amount.
    """
    fee = col("gas_fee_usd")
    has_fee = coalesce_false((fee > 0) & (fee < float("inf")))
    log_fee = when(has_fee, rint(8 * log(fee)) / 8).otherwise(0.0)
    log_amount = rint(log_scale("amount_usd"))
    return transactions.withColumns(
        {"has_fee": has_fee, "log_fee": log_fee, "log_amount": log_amount}
    )


def _with_categorical_features(features_df: DataFrame) -> DataFrame:
    """Add categorical features for chain and transaction type, each crossed with ``has_fee``.

    These capture how typical fees vary by chain and type. Transactions without a valid fee get separate categories,
    so that their imputed ``log_fee`` of 0 is not interpreted as a $1 fee.
    """
    categories = {
        name: concat_ws("/", name, col("has_fee").cast("string"))
        for name in ("chain", "tx_type")
    }
    return features_df.withColumn(TAGS_COLUMN, tags(categories))
