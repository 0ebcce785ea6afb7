from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import lit

from ledgermill.functions.money import (
    growth_pct,
    log_scale,
    money_share_pct,
    share_pct,
    sum_micros_or_null,
    sum_usd_or_zero,
)
from tests.support import NAN, collect_tuples


def make_amounts_df(spark, values):
    return spark.createDataFrame([(value,) for value in values], "amount double")


def test_sum_is_exact_regardless_of_partitioning(spark):
    random = Random(0)
    exact_amounts = [Decimal(random.randrange(10**12)).scaleb(-6) for _ in range(2000)]
    df = make_amounts_df(spark, map(float, exact_amounts))
    for num_partitions in (1, 7):
        assert collect_tuples(
            df.repartition(num_partitions).agg(sum_usd_or_zero("amount"))
        ) == [(float(sum(exact_amounts)),)]


def test_sum_preserves_sub_micro_dollar_amounts(spark):
    assert collect_tuples(
        make_amounts_df(spark, [1e-7] * 30).agg(sum_usd_or_zero("amount"))
    ) == [(pytest.approx(3e-6),)]


def test_large_amounts_do_not_overflow(spark):
    assert collect_tuples(
        make_amounts_df(spark, [1e30, 1e30]).agg(sum_usd_or_zero("amount"))
    ) == [(pytest.approx(2e30),)]


def test_nan_is_treated_as_null(spark):
    assert collect_tuples(
        make_amounts_df(spark, [NAN, None]).agg(
            sum_micros_or_null("amount"), sum_usd_or_zero("amount")
        )
    ) == [(None, 0.0)]


def test_ratios_handle_zero_denominator(spark):
    five, zero = lit(5.0), lit(0.0)
    ratios_df = spark.range(1).select(
        share_pct(five, zero), money_share_pct(lit(5e5), zero), growth_pct(five, zero)
    )
    assert collect_tuples(ratios_df) == [(500.0, 50.0, None)]


def test_log_scale_is_always_finite(spark):
    scaled = collect_tuples(
        make_amounts_df(spark, [NAN, None, -3.0, float("inf")]).select(
            log_scale("amount")
        )
    )
    assert scaled == [(0.0,), (0.0,), (0.0,), (pytest.approx(709.78, abs=0.01),)]
