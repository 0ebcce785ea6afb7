from datetime import timedelta

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import rand

from ledgermill.plans.selection import (
    compute_money_quantiles,
    find_nth_earliest,
    sum_top_n,
)
from tests.support import NAN, at, collect_tuples

QUANTILE_LEVELS = {
    "least": 0.0,
    "third": 1 / 3,
    "median": 0.5,
    "p99": 0.99,
    "most": 1.0,
}

cents = st.integers(-(10**9), 10**9) | st.integers(10_000, 10_020)


@hypothesis_settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(cents, min_size=1, max_size=40), min_size=10, max_size=30))
def test_quantiles_match_numpy(spark, groups):
    rows = [
        (index or None, value / 100)
        for index, values in enumerate(groups)
        for value in values
    ]
    quantiles = compute_money_quantiles(
        spark.createDataFrame(rows, "key int, amount double"),
        ["key"],
        "amount",
        QUANTILE_LEVELS,
    )
    assert {key or 0: stats for key, *stats in collect_tuples(quantiles)} == {
        index: pytest.approx(
            [len(values), *np.quantile(values, list(QUANTILE_LEVELS.values())) / 100],
            abs=1e-7,
        )
        for index, values in enumerate(groups)
    }


def test_quantiles_are_null_without_valid_amounts(spark):
    df = spark.createDataFrame([(NAN,), (None,)], "amount double")
    assert collect_tuples(
        compute_money_quantiles(df, [], "amount", {"median": 0.5})
    ) == [(0, None)]


def test_rejects_out_of_range_quantile_level(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        compute_money_quantiles(spark.range(1), [], "id", {"p95": 95})


def test_sum_top_n_handles_ties_at_cutoff(spark):
    df = spark.createDataFrame(
        [(value,) for value in (9e6, 5e6, 5e6, 5e6, 5.000001e6, 0.0, -1e6)],
        "value double",
    )
    assert collect_tuples(
        sum_top_n(df, [], "value", lambda count: count - 3, "top")
    ) == [(24.000001e6,)]


def test_nth_earliest_excludes_groups_with_fewer_than_n_rows(spark):
    start = at("2024-01-01")
    rows = [
        (n, start + timedelta(seconds=7 * (step // 2)))
        for n in (1, 400, 501)
        for step in range(500)
    ]
    df = spark.createDataFrame(rows, "n long, time timestamp").orderBy(rand(0))
    assert dict(collect_tuples(find_nth_earliest(df, ["n"], "time", "n", "nth"))) == {
        1: start,
        400: start + timedelta(seconds=7 * 199),
    }
