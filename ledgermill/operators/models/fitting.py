"""Regression pipelines shared by the models."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, lit, stack

from ledgermill.functions.columns import ColumnOrName, column
from ledgermill.plans.staging import StagedFrame, stage
from ledgermill.sources.folders import Folder

TAGS_COLUMN = "tags"

# CountVectorizer requires a vocabulary size limit, so use the maximum vector length.
_MAX_TAG_FEATURES = 2**31 - 1
# Weight of a synthetic all-zero example that keeps the fit well defined when the training set is empty.
_NEUTRAL_EXAMPLE_WEIGHT = 1e-3


def tags(categories: Mapping[str, ColumnOrName]) -> Column:
    """Encode categorical features as an array of ``name=value`` strings.

    Null is treated as its own category. Values not seen during training are ignored at scoring time.
    """
    return array(
        *(
            concat_ws("=", lit(name), column(value).cast("string"))
            for name, value in categories.items()
        )
    )


def fit_logistic_regression(
    examples: DataFrame, numeric_cols: Sequence[str]
) -> PipelineModel:
    """Fit a logistic regression of ``label`` on ``numeric_cols`` and, if present, the categorical ``tags`` column.

    Examples may be pre-aggregated, in which case ``weight`` is the row count and ``label`` is the positive rate.
    """
    training_set = _build_training_set(examples, numeric_cols, neutral_label=0.5)
    positive_rate = col("label")
    weight = col("weight")
    weighted_labels = stack(
        lit(2), lit(1.0), positive_rate * weight, lit(0.0), (1 - positive_rate) * weight
    ).alias("label", "weight")
    training_df = training_set.frame.select(
        *training_set.frame.drop("label", "weight").columns, weighted_labels
    ).filter("weight > 0")

    input_cols, encoders = list(numeric_cols), []
    if TAGS_COLUMN in examples.columns:
        input_cols.append("tag_flags")
        encoders.append(
            CountVectorizer(
                inputCol=TAGS_COLUMN,
                outputCol="tag_flags",
                vocabSize=_MAX_TAG_FEATURES,
                binary=True,
            )
        )
    assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
    regression = LogisticRegression(
        weightCol="weight", regParam=_compute_ridge_penalty(training_set), tol=1e-5
    )
    return Pipeline(stages=[*encoders, assembler, regression]).fit(training_df)


def probability() -> Column:
    """Return the positive-class probability for rows scored by a :func:`fit_logistic_regression` model."""
    return vector_to_array(col("probability"))[1]


def fit_linear_regression(
    examples: DataFrame, numeric_cols: Sequence[str]
) -> PipelineModel:
    """Fit a linear regression of ``label`` on ``numeric_cols`` in a single pass."""
    training_set = _build_training_set(examples, numeric_cols, neutral_label=0.0)
    regression = GeneralizedLinearRegression(
        weightCol="weight", regParam=_compute_ridge_penalty(training_set)
    )
    assembler = VectorAssembler(inputCols=list(numeric_cols), outputCol="features")
    return Pipeline(stages=[assembler, regression]).fit(training_set.frame)


def save_and_reload(model: PipelineModel, path: str) -> PipelineModel:
    """Save the model to ``path`` and reload it, so that evaluation uses exactly the persisted model."""
    Folder(SparkSession.active(), path).check_replaceable()
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def _build_training_set(
    examples: DataFrame, numeric_cols: Sequence[str], neutral_label: float
) -> StagedFrame:
    neutral_values = {name: lit(0.0) for name in numeric_cols} | {
        "label": lit(neutral_label),
        "weight": lit(_NEUTRAL_EXAMPLE_WEIGHT),
    }
    if TAGS_COLUMN in examples.columns:
        neutral_values[TAGS_COLUMN] = array(lit("neutral"))
    if "weight" not in examples.columns:
        examples = examples.withColumn("weight", lit(1.0))
    neutral_example = examples.sparkSession.range(0, 1, 1, 1).select(
        *neutral_values.values()
    )
    return stage(
        examples.select(*neutral_values).union(neutral_example), weight=F.sum("weight")
    )


def _compute_ridge_penalty(training_set: StagedFrame) -> float:
    """Return an L2 penalty inversely proportional to the total example weight.

    It is equivalent to a few examples, so it stabilises rare categories and becomes negligible on large datasets.
    """
    return 10 / training_set.metrics["weight"]
