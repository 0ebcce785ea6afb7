"""Uplift modeling: estimate per-wallet treatment effects from experiment data."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    ceil,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from ledgermill.functions.columns import alias_columns, coalesce_false
from ledgermill.functions.dates import (
    micros_between,
    timedelta_to_micros,
    utc_date,
    utc_midnight,
)
from ledgermill.functions.rules import has_sender, is_confirmed, is_high_value
from ledgermill.operators.experiments.arms import ARMS
from ledgermill.operators.experiments.wallets import (
    OBSERVATION_PERIOD,
    aggregate_member_payments,
)
from ledgermill.operators.models.fitting import (
    TAGS_COLUMN,
    fit_logistic_regression,
    probability,
    save_and_reload,
    tags,
)
from ledgermill.plans.joins import lookup_join
from ledgermill.plans.staging import stage

_FEATURE_COLUMNS = ("activity", "large")


@dataclass(frozen=True)
class WalletFeatureSpec:
    """Wallet features: the bucketed payment count in the ``history`` window, and whether any payment was high-value.

    Activity buckets double in width: 0 payments, 1, 2-3, and so on. ``top_band`` is the last, open-ended bucket.
    """

    history: timedelta = timedelta(days=28)
    top_band: int = 4

    def profile(self) -> dict[str, Column]:
        activity = least(ceil(log2(col("prior_txns") + 1)), lit(self.top_band))
        return {"activity": activity, "large": col("prior_large_txns") > 0}


DEFAULT_FEATURE_SPEC = WalletFeatureSpec()


def estimate_wallet_uplift(
    assignments: DataFrame,
    transactions: DataFrame,
    model_dir: str,
    min_uplift: float = 0.05,
    holdout_share: float = 0.2,
    as_of: date | None = None,
    feature_spec: WalletFeatureSpec = DEFAULT_FEATURE_SPEC,
    experiments: Sequence[str] | None = None,
) -> DataFrame:
    """Estimate the conversion probability under each arm, and the uplift, for every experiment and wallet.

    A single logistic regression is fitted on member features at exposure, crossed with experiment and arm, and then
    used to score both arms. ``target`` flags the wallets whose uplift is at least ``min_uplift``. ``holdout_share``
    of the members are held out of training to validate the targeting; 0 trains on all of them.

    Senders not enrolled in an experiment (the rollout audience) have no ``arm`` and no outcome. Their features are
    computed at the start of ``as_of``, which defaults to the date of the last exposure. The model is always trained
    on all experiments; pass ``experiments`` to score only the rollout candidates.
    """
    is_pre_exposure = ~col("exposed")
    split_hash = pmod(xxhash64("from_address"), 2**32) / 2**32
    members = stage(
        aggregate_member_payments(
            assignments,
            transactions.filter(is_confirmed()),
            feature_spec.history,
            OBSERVATION_PERIOD,
            prior_txns=is_pre_exposure.cast("int"),
            prior_large_txns=(is_pre_exposure & is_high_value()).cast("int"),
            later_txns=col("exposed").cast("int"),
        ).withColumns(
            {
                "converted": col("later_txns") > 0,
                "held_out": split_hash < holdout_share,
                **feature_spec.profile(),
            }
        ),
        last_day=utc_date(F.max("start")),
    )
    train_df = (
        members.frame.filter(~col("held_out"))
        .groupBy(_categorical_features(col("arm")).alias(TAGS_COLUMN))
        .agg(
            avg(col("converted").cast("double")).alias("label"),
            count("*").alias("weight"),
        )
    )
    model = save_and_reload(fit_logistic_regression(train_df, []), model_dir)

    scoring_df = (
        members.frame
        if experiments is None
        else members.frame.filter(col("experiment").isin(*experiments))
    )
    enrolled = _with_uplift(model, scoring_df).drop(
        "start", "prior_large_txns", "later_txns", *_FEATURE_COLUMNS
    )
    scoring_date = as_of or members.metrics["last_day"] or date.today()
    unenrolled = score_wallets(
        model,
        scoring_df,
        transactions,
        scoring_date,
        feature_spec,
        except_for=scoring_df,
    )
    scored = enrolled.unionByName(
        unenrolled.withColumn("held_out", lit(False)), allowMissingColumns=True
    )
    return scored.withColumn("target", col("uplift") >= min_uplift)


def score_wallets(
    model: PipelineModel,
    experiments: DataFrame,
    transactions: DataFrame,
    as_of: date,
    feature_spec: WalletFeatureSpec = DEFAULT_FEATURE_SPEC,
    except_for: DataFrame | None = None,
) -> DataFrame:
    """Score the uplift of each ``experiment`` for every sender, enrolled or not, at the start of ``as_of``.

    ``except_for`` lists the (``experiment``, ``from_address``) pairs to exclude. Predictions are computed once per
    experiment for each of the few feature combinations. Each wallet stays a single row through all joins, with array
    sizes bounded by the number of experiments, and is exploded only in the task that writes it.
    """
    age_micros = micros_between("timestamp", utc_midnight(as_of))
    is_recent = (
        is_confirmed()
        & (age_micros > 0)
        & (age_micros <= timedelta_to_micros(feature_spec.history))
    )
    counts = {
        "prior_txns": count_if(is_recent),
        "prior_large_txns": count_if(is_recent & is_high_value()),
    }
    wallets = (
        transactions.filter(has_sender())
        .groupBy("from_address")
        .agg(*alias_columns(counts))
    )
    if except_for is None:
        wallets = wallets.withColumn("left_out", lit(None).cast("array<string>"))
    else:
        exclusions = except_for.groupBy("from_address").agg(
            collect_set("experiment").alias("left_out")
        )
        wallets = wallets.join(exclusions, "from_address", "left")

    feature_grid = (
        experiments.select("experiment")
        .distinct()
        .withColumn("activity", explode(sequence(lit(0), lit(feature_spec.top_band))))
        .withColumn("large", explode(lit([False, True])))
    )
    predictions = _with_uplift(model, feature_grid)
    prediction_list = collect_list(
        struct(*predictions.drop(*_FEATURE_COLUMNS).columns)
    ).alias("outlook")
    wallet_features = stage(wallets).frame.withColumns(feature_spec.profile())
    return (
        lookup_join(
            wallet_features,
            predictions.groupBy(*_FEATURE_COLUMNS).agg(prediction_list),
            _FEATURE_COLUMNS,
        )
        .select("from_address", "prior_txns", "left_out", inline("outlook"))
        .filter(~coalesce_false(array_contains("left_out", col("experiment"))))
        .drop("left_out")
    )


def _with_uplift(model: PipelineModel, df: DataFrame) -> DataFrame:
    for arm in ARMS:
        predictions = model.transform(
            df.withColumn(TAGS_COLUMN, _categorical_features(lit(arm)))
        )
        df = predictions.select(*df.columns, probability().alias(f"{arm}_probability"))
    return df.withColumn(
        "uplift", col("treatment_probability") - col("control_probability")
    )


def _categorical_features(arm: Column) -> Column:
    variant = concat_ws("/", "experiment", arm)
    interactions = {
        f"variant_{name}": concat_ws("/", variant, col(name).cast("string"))
        for name in _FEATURE_COLUMNS
    }
    return tags(
        {
            "experiment": "experiment",
            "variant": variant,
            **dict(zip(_FEATURE_COLUMNS, _FEATURE_COLUMNS)),
            **interactions,
        }
    )
