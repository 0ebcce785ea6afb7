import math
from statistics import NormalDist

import pytest
from pyspark.sql.functions import col

from ledgermill.functions.statistics import (
    normal_quantile,
    normal_two_sided_tail,
    sample_variance,
    t_critical_95,
    t_two_sided_tail,
)
from tests.support import collect_tuples
from tests.textbook import t_two_sided_p_value


def evaluate(spark, function, cases):
    column_names = [f"argument{index}" for index in range(len(cases[0]))]
    args_df = spark.createDataFrame(
        cases, ", ".join(f"{name} double" for name in column_names)
    )
    return [
        value
        for (value,) in collect_tuples(
            args_df.select(function(*map(col, column_names)))
        )
    ]


def test_normal_tail(spark):
    z_scores = [0.0, -1.0, 1.96, 6.0, 50.0]
    expected = [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores]
    assert evaluate(
        spark, normal_two_sided_tail, [(z,) for z in z_scores]
    ) == pytest.approx(expected, abs=1e-14)


def test_normal_quantile(spark):
    levels = [0.001, 0.5, 0.8, 0.975]
    expected = [NormalDist().inv_cdf(level) for level in levels]
    assert evaluate(
        spark, normal_quantile, [(level,) for level in levels]
    ) == pytest.approx(expected, abs=1e-13)


def test_t_tail(spark):
    cases = [(0.0, 3.0), (2.0, 10.0), (-2.3764, 6.9723), (12.0, 1.0), (1.5, 250000.0)]
    assert evaluate(spark, t_two_sided_tail, cases) == pytest.approx(
        [t_two_sided_p_value(*case) for case in cases], abs=1e-9
    )


def test_t_tail_is_accurate_for_large_degrees_of_freedom(spark):
    assert evaluate(spark, t_two_sided_tail, [(1.0, 1e12)]) == pytest.approx(
        [math.erfc(math.sqrt(0.5))], abs=1e-9
    )


def test_t_critical_values_match_reference_table(spark):
    expected = {
        1.0: 12.706205,
        2.0: 4.302653,
        9.0: 2.262157,
        100.0: 1.983972,
        1e6: 1.959966,
        1e12: 1.959964,
    }
    actual = evaluate(spark, t_critical_95, [(dof,) for dof in expected])
    assert actual == pytest.approx(list(expected.values()), abs=1e-6)


def test_null_or_invalid_input_returns_null(spark):
    assert evaluate(spark, t_critical_95, [(None,), (0.0,), (-1.0,)]) == [
        None,
        None,
        None,
    ]
    assert evaluate(spark, t_two_sided_tail, [(None, 4.0), (None, None)]) == [
        None,
        None,
    ]


def test_constant_column_has_exactly_zero_variance(spark):
    constant_df = spark.range(0, 1000, 1, 7).select(
        (col("id") * 0 + 0.1).alias("value")
    )
    assert collect_tuples(constant_df.agg(sample_variance("value"))) == [(0.0,)]
    assert collect_tuples(constant_df.limit(1).agg(sample_variance("value"))) == [
        (None,)
    ]
