"""Detect and redact credentials. High-recall patterns find candidates and a random forest filters out false positives.

The forest is trained with MLlib and then compiled to SQL, so a scan is one pass over the table with no shuffle and no
Python UDFs. A *finding* is a ``value`` with the text just ``before`` and ``after`` it and the ``path`` of its file.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    make_valid_utf8,
    octet_length,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ledgermill.functions.columns import alias_columns, coalesce_zero
from ledgermill.llm.frames import (
    let,
    running,
    cumulative_sums,
    text_or_empty,
    unique_column_name,
    with_column_computed_once,
)
from ledgermill.llm.secret_candidates import candidates, slice_utf8
from ledgermill.llm.secret_features import DICTIONARY, features
from ledgermill.plans.staging import stage


@dataclass(frozen=True)
class SecretForest:
    """Decision trees as SQL expressions over a ``features`` array, and the dictionary used to train them."""

    trees: tuple[str, ...]
    dictionary: tuple[str, ...]

    @classmethod
    def compiled(
        cls, model: RandomForestClassificationModel, dictionary: Sequence[str]
    ) -> "SecretForest":
        trees = (
            _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))
            for tree in model.trees
        )
        return cls(tuple(trees), tuple(dictionary))

    @property
    def vote_share_sql(self) -> str:
        return f"({' + '.join(self.trees)}) / {len(self.trees)}"


def fit_forest(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    trees: int = 25,
    depth: int = 12,
    max_findings: int = 200_000,
    seed: int = 0,
) -> SecretForest:
    """Train a forest on at most ``max_findings`` findings, sampled by hash and labelled by the boolean ``is_secret``.

    Findings without a value or a label are ignored, and other nulls are treated as empty strings. If there is no
    training data, the forest accepts every candidate.
    """
    labelled_df = findings.filter((col("value") != "") & isnotnull("is_secret"))
    input_columns = [
        text_or_empty(name) for name in ("value", "before", "after", "path")
    ]
    sampled_df = labelled_df.orderBy(xxhash64(*input_columns), "is_secret").limit(
        max_findings
    )
    label = col("is_secret").cast("double").alias("label")
    training_df = stage(
        sampled_df.select(
            array_to_vector(features(*input_columns, dictionary)).alias("features"),
            label,
        )
    ).frame
    if training_df.isEmpty():
        return SecretForest(("1",), tuple(dictionary))
    classifier = RandomForestClassifier(
        numTrees=trees,
        maxDepth=depth,
        minInstancesPerNode=3,
        featureSubsetStrategy="0.5",
        seed=seed,
    )
    return SecretForest.compiled(classifier.fit(training_df), dictionary)


def scan_for_secrets(
    documents: DataFrame,
    forest: SecretForest,
    text: str = "text",
    path: str | None = None,
    threshold: float = 0.5,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Add ``n_candidates``, the detected ``secrets``, and the ``redacted`` text with each secret replaced by ``mask``.

    Each secret has a zero-based ``start`` and a ``length``, both in code points, and a ``score``: the fraction of trees
    that voted for it, which is at least ``threshold``. Overlapping secrets are merged and keep the first one's score.

    Each row is scanned in full and independently, including duplicates. Null text has no candidates and stays null, and
    a null path is treated as empty. Existing columns with the output names are overwritten. Empty input stays empty.
    """
    valid_text_col, candidates_col, features_col, scores_col, spans_col = (
        unique_column_name(documents, name)
        for name in ("_valid", "_found", "_described", "_scores", "_spans")
    )
    file_path = text_or_empty(path) if path else lit("")

    def extract_features(finding: Column) -> Column:
        return features(
            finding["value"],
            finding["before"],
            finding["after"],
            file_path,
            forest.dictionary,
        )

    def apply_threshold(finding: Column, score: Column) -> Column:
        return when(
            score >= threshold,
            finding.dropFields("value", "before", "after").withField("score", score),
        )

    df = with_column_computed_once(
        documents, valid_text_col, make_valid_utf8(text_or_empty(text))
    )
    df = with_column_computed_once(df, candidates_col, candidates(col(valid_text_col)))
    df = with_column_computed_once(
        df, features_col, transform(candidates_col, extract_features)
    )
    df = with_column_computed_once(
        df,
        scores_col,
        expr(f"transform({features_col}, features -> {forest.vote_share_sql})"),
    )
    df = with_column_computed_once(
        df,
        spans_col,
        let(
            array_compact(zip_with(candidates_col, scores_col, apply_threshold)),
            _merged,
        ),
    )
    utf8 = col(valid_text_col).cast("binary")
    masked_text = let(
        utf8,
        lambda text_bytes: concat_ws(
            mask, _text_outside_spans(text_bytes, col(spans_col))
        ),
    )
    output_columns = {
        "n_candidates": size(candidates_col),
        "secrets": let(
            utf8, lambda text_bytes: _to_code_point_spans(text_bytes, col(spans_col))
        ),
        "redacted": when(size(spans_col) > 0, masked_text).otherwise(
            col(text).cast("string")
        ),
    }
    return df.withColumns(output_columns).drop(
        valid_text_col, candidates_col, features_col, scores_col, spans_col
    )


def list_findings(
    documents: DataFrame, text: str = "text", path: str | None = None
) -> DataFrame:
    """Return one finding per candidate with its ``doc_id``, to be labelled by hand and passed to :func:`fit_forest`."""
    file_path = text_or_empty(path) if path else lit("")
    candidate_array = let(make_valid_utf8(text_or_empty(text)), candidates)
    return documents.select(
        "doc_id", inline(candidate_array), file_path.alias("path")
    ).drop("start", "stop")


def _merged(spans: Column) -> Column:
    """Merge overlapping spans. The input must be sorted by ``start``."""

    def merge_spans(max_stops: Column) -> Column:
        def starts_group(i: Column) -> Column:
            return coalesce(get(spans, i)["start"] >= get(max_stops, i - 1), lit(True))

        first_spans = F.filter(spans, lambda _, i: starts_group(i))
        stops = F.filter(max_stops, lambda _, i: starts_group(i + 1))
        return zip_with(
            first_spans, stops, lambda span, stop: span.withField("stop", stop)
        )

    return let(running(spans["stop"], greatest), merge_spans)


def _text_outside_spans(utf8: Column, spans: Column) -> Column:
    """Return the text before each span, followed by the text after the last span."""
    ends = array_append(spans["start"], octet_length(utf8))
    return transform(
        ends, lambda end, i: slice_utf8(utf8, _previous_span_end(spans, i), end)
    )


def _to_code_point_spans(utf8: Column, spans: Column) -> Column:
    def build_secret_struct(span: Column, end: Column) -> Column:
        length = F.length(slice_utf8(utf8, span["start"], span["stop"]))
        return struct(
            *alias_columns(
                {"start": end - length, "length": length, "score": span["score"]}
            )
        )

    end_deltas = transform(
        spans,
        lambda span, i: F.length(
            slice_utf8(utf8, _previous_span_end(spans, i), span["stop"])
        ),
    )
    return zip_with(spans, cumulative_sums(end_deltas), build_secret_struct)


def _previous_span_end(spans: Column, index: Column) -> Column:
    return coalesce_zero(get(spans, index - 1)["stop"])


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert an MLlib tree's debug string (``If``, subtree, ``Else``, subtree; or ``Predict``) to a SQL expression."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return str(round(float(line.removeprefix("Predict:"))))
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left_sql = _tree_to_sql(lines)
    next(lines)
    return f"if(features[{feature_index}] <= {threshold}D, {left_sql}, {_tree_to_sql(lines)})"
