from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, when

from ledgermill.operators.models import queries
from ledgermill.operators.models.failures import (
    backtest_failures,
    score_failures,
    train_failure_model,
)
from ledgermill.operators.models.fitting import (
    fit_logistic_regression,
    probability,
    tags,
)
from ledgermill.operators.models.forecast import forecast_fee_revenue
from ledgermill.operators.models.reviews import (
    prioritise_reviews,
    build_wallet_history_features,
)
from ledgermill.operators.models.segments import cluster_senders
from ledgermill.operators.models.senders import predict_churn, predict_volume
from ledgermill.operators.models.uplift import score_wallets
from ledgermill.sources.tables import read_table, read_transactions
from tests.support import (
    NAN,
    assert_same_rows,
    at,
    make_payment,
    stored_rows,
    transactions,
    collect_tuples,
)
from tests.textbook import roc_auc

CUTOFF = date(2024, 3, 1)


def frame(df):
    return df.toArrow().to_pandas()


def log_volume(volumes):
    return np.log1p(volumes.clip(lower=0))


def test_failure_model_beats_historical_baseline_and_is_calibrated(
    spark, data_dir, tmp_path
):
    scored = frame(queries.failure_model(spark, data_dir, str(tmp_path / "model")))

    txns = pd.read_parquet(f"{data_dir}/chain_transactions.parquet").query(
        "status in ('confirmed', 'failed')"
    )
    txns = txns.assign(
        failed=txns.status == "failed",
        kind=txns.chain.astype(str) + "/" + txns.tx_type.astype(str),
    )
    train = txns[txns.timestamp < at("2024-03-01")]
    holdout = txns[txns.timestamp >= at("2024-03-01")]
    baseline = holdout.kind.map(train.groupby("kind").failed.mean()).fillna(0)

    assert sorted(scored.transaction_hash) == sorted(holdout.transaction_hash)
    assert (
        roc_auc(scored.failure_probability, scored.failed)
        > roc_auc(baseline, holdout.failed) + 0.1
    )
    assert scored.failure_probability.mean() == pytest.approx(
        scored.failed.mean(), rel=0.3
    )

    edge_cases = [
        make_payment(None, NAN, chain="unseen", gas_fee_usd=fee)
        for fee in (None, NAN, 0.0, -1.0, float("inf"))
    ]
    edge_case_scores = score_failures(
        PipelineModel.load(str(tmp_path / "model")), transactions(spark, edge_cases)
    )
    assert [
        0 < prob < 1
        for (prob,) in collect_tuples(edge_case_scores, "failure_probability")
    ] == [True] * 5


def test_failure_probability_is_near_zero_when_trained_without_failures(spark):
    df = transactions(spark, [make_payment()] * 50)
    assert max(
        collect_tuples(
            score_failures(train_failure_model(df), df), "failure_probability"
        )
    ) < (0.01,)


def test_post_cutoff_statuses_do_not_leak_into_failure_model(
    spark, awkward_dir, tmp_path
):
    txns = read_transactions(spark, awkward_dir)
    is_holdout_success = (col("timestamp") >= at("2024-03-01")) & (
        col("status") == "confirmed"
    )
    relabelled = txns.withColumn(
        "status", when(is_holdout_success, "failed").otherwise(col("status"))
    )
    before, after = (
        collect_tuples(backtest_failures(df, CUTOFF, str(tmp_path)).drop("failed"))
        for df in (txns, relabelled)
    )
    assert before
    assert_same_rows(after, before)


def test_churn_model_matches_recency_auc_and_beats_constant_baseline(spark, data_dir):
    scored = frame(queries.churn_model(spark, data_dir))
    recency_auc = roc_auc(-scored.last_active_at.astype("int64"), scored.churned)
    assert roc_auc(scored.churn_probability, scored.churned) > recency_auc - 0.01
    assert (
        (scored.churn_probability - scored.churned) ** 2
    ).mean() < 0.9 * scored.churned.var(ddof=0)


def test_volume_model_beats_mean_baseline_on_log_rmse(spark, data_dir):
    scored = frame(queries.ltv_model(spark, data_dir))
    actual = log_volume(scored.actual_volume_usd)
    assert np.sqrt(
        ((log_volume(scored.predicted_volume_usd) - actual) ** 2).mean()
    ) < 0.8 * actual.std(ddof=0)


def test_churn_and_volume_labels_match_reference_implementation(spark, awkward_dir):
    cutoff = at("2024-03-01")
    horizon = timedelta(days=28)
    past = defaultdict(list)
    future = defaultdict(list)
    for row in stored_rows(awkward_dir, "chain_transactions"):
        timestamp = row["timestamp"]
        if (
            row["status"] == "confirmed"
            and row["from_address"] is not None
            and timestamp
            and timestamp < cutoff + horizon
        ):
            (past if timestamp < cutoff else future)[row["from_address"]].append(
                (timestamp, row["amount_usd"] or 0)
            )

    churn = collect_tuples(queries.churn_model(spark, awkward_dir))
    expected_churn = [
        (user, max(rows)[0], not future[user])
        for user, rows in past.items()
        if max(rows)[0] >= cutoff - horizon
    ]
    assert_same_rows([row[:3] for row in churn], expected_churn)
    assert all(0 <= row[3] <= 1 for row in churn)

    volumes = collect_tuples(queries.ltv_model(spark, awkward_dir))
    expected_volumes = [
        (
            user,
            *(sum(amount for _, amount in period[user]) for period in (past, future)),
        )
        for user in past
    ]
    assert_same_rows([row[:3] for row in volumes], expected_volumes)
    assert all(0 <= row[3] < float("inf") for row in volumes)


@pytest.mark.parametrize(
    ("predict", "outcome"),
    [
        (predict_churn, "churned"),
        (predict_volume, "actual_volume_usd"),
        (forecast_fee_revenue, "actual_fee_usd"),
    ],
)
def test_post_cutoff_data_does_not_leak_into_predictions(
    spark, tiny_dir, predict, outcome
):
    df = read_transactions(spark, tiny_dir)
    history_only_predictions = predict(
        df.where(col("timestamp") < at("2024-03-01")), CUTOFF
    )
    assert_same_rows(
        collect_tuples(history_only_predictions.drop(outcome)),
        collect_tuples(predict(df, CUTOFF).drop(outcome)),
    )


def test_wallet_features_are_point_in_time_correct(spark, awkward_dir):
    payments = [
        row
        for row in stored_rows(awkward_dir, "chain_transactions")
        if row["timestamp"]
    ]
    expected = []
    for review in stored_rows(awkward_dir, "address_reviews"):
        wallet_payments = (
            row for row in payments if row["from_address"] == review["address"]
        )
        amounts = [
            row["amount_usd"]
            for row in wallet_payments
            if row["timestamp"] < review["reviewed_at"]
        ]
        expected.append(
            (review["review_id"], len(amounts), max(set(amounts) - {None}, default=0))
        )
    reviews = read_table(spark, awkward_dir, "address_reviews")
    features = build_wallet_history_features(
        reviews, read_transactions(spark, awkward_dir)
    )
    assert_same_rows(
        collect_tuples(features, "review_id", "prior_txns", "max_amount_usd"), expected
    )


def test_review_model_beats_max_amount_baseline(spark, large_dir):
    scored = frame(queries.review_priority_model(spark, large_dir))
    labelled = scored.merge(
        pd.read_parquet(f"{large_dir}/address_reviews.parquet"), on="review_id"
    )
    labelled = labelled.query("outcome in ('escalated', 'cleared')")
    is_escalated = labelled.outcome == "escalated"
    assert roc_auc(labelled.escalation_probability, is_escalated) > roc_auc(
        labelled.max_amount_usd, is_escalated
    )


def test_post_cutoff_outcomes_do_not_leak_into_review_model(
    spark, awkward_dir, tmp_path
):
    reviews = read_table(spark, awkward_dir, "address_reviews")
    txns = read_transactions(spark, awkward_dir)
    masked_reviews = reviews.withColumn(
        "outcome", when(col("reviewed_at") < at("2024-03-01"), col("outcome"))
    )
    before, after = (
        collect_tuples(prioritise_reviews(df, txns, CUTOFF, str(tmp_path)))
        for df in (reviews, masked_reviews)
    )
    assert before
    assert_same_rows(after, before)


def test_segments_are_compact_converged_and_ordered_by_volume(spark, data_dir):
    senders = frame(queries.sender_segments(spark, data_dir))
    features = log_volume(senders[["txn_count", "volume_usd", "chains_used"]])
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(senders.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.volume_usd.is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) == senders.segment).mean() >= 0.99
    assert squared_distances.min(axis=1).sum() < 0.3 * (features**2).to_numpy().sum()


@pytest.mark.parametrize("senders", ["", "a", "abc"])
def test_senders_with_identical_features_form_one_segment(spark, senders):
    segmented = cluster_senders(
        transactions(spark, [make_payment(sender) for sender in senders])
    )
    assert collect_tuples(segmented, "segment") == [(0,)] * len(senders)


@pytest.mark.parametrize(
    ("folder", "share_of_baseline_error"), [("data_dir", 0.9), ("large_dir", 0.5)]
)
def test_fee_forecast_beats_baseline(spark, request, folder, share_of_baseline_error):
    forecast = frame(
        queries.fee_revenue_forecast(spark, request.getfixturevalue(folder))
    )
    errors = (
        forecast[["forecast_fee_usd", "baseline_fee_usd"]]
        .sub(forecast.actual_fee_usd, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_fee_usd < share_of_baseline_error * errors.baseline_fee_usd


def test_fee_forecast_covers_every_chain_with_history(spark):
    rows = [
        make_payment(time="2023-06-01", chain="dormant"),
        make_payment(time="2024-02-02", chain="live", gas_fee_usd=56.0),
        make_payment(time="2024-03-02", chain="live", gas_fee_usd=3.0),
        make_payment(time="2024-03-01", chain="too new"),
    ]
    forecast = sorted(
        collect_tuples(forecast_fee_revenue(transactions(spark, rows), CUTOFF, days=2))
    )
    assert [(chain, *fees) for chain, _, *fees in forecast] == [
        ("dormant", 0, 0, 0),
        ("dormant", 0, 0, 0),
        ("live", 0, 2, 2),
        ("live", 3, 2, 2),
    ]


def test_holdout_uplift_is_positive_only_for_targeted_wallets(spark, large_dir):
    holdout = frame(queries.ab_uplift_model(spark, large_dir)).query("held_out")
    rates = holdout.groupby(["target", "arm"]).converted.mean()
    targeted_uplift, untargeted_uplift = (
        rates[target, "treatment"] - rates[target, "control"]
        for target in (True, False)
    )
    assert targeted_uplift > 0.1 > 0 > untargeted_uplift


def test_uplift_is_defined_for_every_member_on_edge_case_data(spark, awkward_dir):
    members = frame(queries.ab_uplift_model(spark, awkward_dir))
    assert len(members) > 20 and members.uplift.between(-1, 1).all()
    assert not members.duplicated(["experiment", "from_address"]).any()


def test_saved_uplift_model_scores_unassigned_wallets(spark, tiny_dir, tmp_path):
    scored = frame(
        queries.ab_uplift_model(spark, tiny_dir, str(tmp_path), holdout_share=0)
    )
    senders = {
        row["from_address"] for row in stored_rows(tiny_dir, "chain_transactions")
    } - {None}
    assert not scored.held_out.any()
    assert all(
        senders <= set(wallets)
        for _, wallets in scored.groupby("experiment").from_address
    )

    assignments = read_table(spark, tiny_dir, "ab_assignments")
    unseen_wallet_txns = transactions(spark, [make_payment("stranger")])
    uplifts = frame(
        score_wallets(
            PipelineModel.load(str(tmp_path)), assignments, unseen_wallet_txns, CUTOFF
        )
    ).uplift
    assert len(uplifts) == scored.experiment.nunique() and uplifts.between(-1, 1).all()


def test_scoring_one_experiment_matches_filtered_full_result(spark, tiny_dir):
    all_scores = queries.ab_uplift_model(spark, tiny_dir)
    experiment = all_scores.agg(F.min("experiment")).first()[0]
    columns = ("experiment", "from_address", "arm", "prior_txns", F.round("uplift", 4))
    experiment_scores = queries.ab_uplift_model(
        spark, tiny_dir, experiments=f"{experiment},unknown"
    )
    assert_same_rows(
        collect_tuples(experiment_scores, *columns),
        collect_tuples(all_scores.where(col("experiment") == experiment), *columns),
    )


def test_model_learns_rarest_category_of_high_cardinality_feature(spark):
    is_rarest = col("id") == 10_000
    category = tags({"category": floor(col("id") / 2)})
    label = when(is_rarest, 0.9).otherwise(0.1)
    examples = spark.range(10_001).withColumns(
        {"tags": category, "label": label, "weight": lit(100.0)}
    )
    scored = fit_logistic_regression(examples, []).transform(examples.where(is_rarest))
    assert scored.select(probability()).first()[0] > 0.8
