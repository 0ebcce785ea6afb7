from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, lag, ntile

from ledgermill.plans.sliced_window import (
    RowSample,
    SlicedWindow,
    row_number,
    running_max,
    running_min,
    running_sum,
    prepare_for_slicing,
)
from ledgermill.plans.tiles import AmountTiles
from tests.support import assert_same_rows, collect_tuples

SCHEMA = "key string, place int, value double"


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame with two hot keys (one of them null) and many low-frequency keys."""
    rng = Random(1)
    keys = ["hot"] * 20 + [None] * 10 + [f"k{i}" for i in range(30)]
    values = [None, -1.0, 2.5, 7.0, float("inf")]
    return spark.createDataFrame(
        [(rng.choice(keys), position, rng.choice(values)) for position in range(250)],
        SCHEMA,
    )


@pytest.mark.parametrize("key", ["key", None])
def test_running_aggregates_match_builtin_window(rows, key):
    window = Window.partitionBy(*filter(None, [key])).orderBy("place")
    expected = rows.select(
        "place",
        *(agg.over(window) for agg in (F.count("*"), F.sum("value"), F.min("value"))),
    )
    actual = SlicedWindow(rows, RowSample.of(rows), key, ["place"]).running(
        number=row_number(), total=running_sum("value"), low=running_min("value")
    )
    assert_same_rows(
        collect_tuples(actual, "place", "number", "total", "low"),
        collect_tuples(expected),
    )


def test_previous_values_match_lag_across_multiple_short_slices(rows):
    window = Window.partitionBy("key").orderBy("place")
    expected = rows.select(
        "place", array(*(lag("value", offset).over(window) for offset in range(1, 9)))
    )
    actual = SlicedWindow(rows, RowSample.of(rows), "key", ["place"]).previous(
        value="value", depth=8, name="earlier"
    )
    assert dict(collect_tuples(actual, "place", "earlier")) == dict(
        collect_tuples(expected)
    )


def test_unrepresentative_sample_does_not_affect_results(rows):
    sample = RowSample.of(rows.select("key", (col("place") * 3 - 400).alias("place")))
    actual = SlicedWindow(rows, sample, "key", ["place"]).running(
        high=running_max("value"), number=row_number()
    )
    window = Window.partitionBy("key").orderBy("place")
    expected = rows.select(
        "place", F.max("value").over(window), F.row_number().over(window)
    )
    assert_same_rows(
        collect_tuples(actual, "place", "high", "number"), collect_tuples(expected)
    )


@pytest.mark.parametrize("count", [0, 1, 3, 10, 1001])
@pytest.mark.parametrize("amount", ["id % 50", "if(id % 5 = 0, -id, NULL)"])
def test_tiles_match_builtin_ntile(spark, count, amount):
    df, sample = prepare_for_slicing(
        spark.range(count).selectExpr(f"double({amount}) AS number")
    )
    tiles = AmountTiles(df, "number", 4)
    actual = tiles.assign(
        df,
        SlicedWindow(df.filter(tiles.is_undecided), sample, None, ["number"]),
        "tile",
    )
    expected = df.select("number", ntile(4).over(Window.orderBy("number")))
    assert_same_rows(collect_tuples(actual, "number", "tile"), collect_tuples(expected))


@pytest.mark.parametrize(
    "hot_place", ["id", "0"], ids=["distinct rows", "copies of one row"]
)
def test_hot_key_is_split_into_small_window_partitions(spark, hot_place):
    skewed_df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS key",
        f"if(id % 3 = 0, {hot_place}, id) AS place",
    )
    window = SlicedWindow(*prepare_for_slicing(skewed_df), "key", ["place"])
    numbered_df = window.running(number=row_number()).filter("key = -1")

    partition_columns = window.sort_columns[:2]
    assert (
        numbered_df.groupBy(*partition_columns).count().agg(F.max("count")).first()[0]
        < 3000
    )
    assert collect_tuples(
        numbered_df.agg(count_distinct("number"), F.max("number"))
    ) == [(20_000, 20_000)]


def test_sampling_is_deterministic(spark):
    first, second = (
        sorted(RowSample.of(spark.range(50_000)).table["id"].to_pylist())
        for _ in range(2)
    )
    assert 0 < len(first) < 5000 and first == second
