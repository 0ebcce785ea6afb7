import pytest
from pyspark.sql.functions import col, spark_partition_id

from ledgermill.plans.joins import (
    LookupJoiner,
    get_broadcast_threshold,
    lookup_join,
    full_outer_join_all,
    split_by_bloom_filter,
    sparse_lookup_join,
)
from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    get_physical_plan,
    settings,
    collect_tuples,
)

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(scope="module")
def facts(spark):
    """Return a skewed fact table where a third of the join keys are 0 and a third are null."""
    return spark.range(0, 600, 1, 8).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id"
    )


@pytest.mark.parametrize("limit", ["-1", "10m"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_null_safe_join(spark, facts, how, limit):
    lookup = spark.createDataFrame(
        [(0, "a"), (0, "b"), (None, "c"), (4, "d"), (5, "e")], "key int, label string"
    )
    expected = facts.join(
        lookup.toDF("other", "label"), col("key").eqNullSafe(col("other")), how
    ).drop("other")
    with settings(spark, {BROADCAST_THRESHOLD_KEY: limit}):
        assert_same_rows(
            collect_tuples(lookup_join(facts, lookup, ["key"], how)),
            collect_tuples(expected),
        )


@pytest.mark.parametrize("limit", ["-1", "48", "400", "10m"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_lookup_join_matches_null_safe_join_at_any_broadcast_threshold(
    spark, facts, how, limit
):
    lookup_rows = [(0, "a"), (None, "b"), *((key, "c") for key in range(100))]
    lookup = spark.createDataFrame(lookup_rows, "key int, label string")
    expected = facts.join(
        lookup.toDF("other", "label"), col("key").eqNullSafe(col("other")), how
    ).drop("other")
    with settings(spark, {BROADCAST_THRESHOLD_KEY: limit}):
        assert_same_rows(
            collect_tuples(sparse_lookup_join(facts, lookup, ["key"], how)),
            collect_tuples(expected),
        )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "4k"}):
        candidates, unmatched = split_by_bloom_filter(
            spark.range(50_000), spark.range(1_000), ["id"], 1_000
        )
    assert (
        candidates.filter("id < 1000").count() == 1_000 and candidates.count() < 1_500
    )
    assert sorted(collect_tuples(candidates.union(unmatched))) == [
        (i,) for i in range(50_000)
    ]


def test_lookup_with_few_large_rows_is_not_broadcast(spark, facts):
    def get_join_plan(text_length: int) -> str:
        lookup = spark.range(3).selectExpr(
            "id AS key", f"repeat(string(id), {text_length}) AS text"
        )
        return get_physical_plan(lookup_join(facts, lookup, ["key"], "left"))

    with settings(spark, {BROADCAST_THRESHOLD_KEY: "1k"}):
        assert "Broadcast" in get_join_plan(10)
        assert "Broadcast" not in get_join_plan(1000)


def test_hot_key_is_split_across_tasks(spark, facts):
    with settings(spark, {**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"}):
        joined = lookup_join(facts, spark.range(600).toDF("key"), ["key"]).withColumn(
            "task", spark_partition_id()
        )
        assert (
            len(
                {
                    task
                    for key, task in collect_tuples(joined, "key", "task")
                    if key == 0
                }
            )
            >= 4
        )


@pytest.mark.parametrize("other_column", ["id", "string(id) AS name"])
def test_hot_key_from_single_input_partition_is_split_across_tasks(spark, other_column):
    facts = spark.range(0, 3000, 1, 1).selectExpr("0L AS key", other_column)
    with settings(spark, {**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"}):
        joined = lookup_join(facts, spark.range(5).toDF("key"), ["key"])
        rows_per_task = collect_tuples(
            joined.groupBy(spark_partition_id()).count(), "count"
        )
    assert sum(count for (count,) in rows_per_task) == 3000 and len(rows_per_task) >= 4


def test_hot_key_sampling_is_deterministic(spark):
    uniform_keys = spark.range(0, 50_000, 1, 4).selectExpr("id % 500 AS key")
    assert (
        len({str(LookupJoiner(uniform_keys, ["key"])._is_hot) for _ in range(3)}) == 1
    )


@pytest.mark.parametrize(
    ("setting", "size"),
    [("-1", -1), ("10485760b", 10 * 2**20), ("64MB", 64 * 2**20), ("1g", 2**30)],
)
def test_broadcast_threshold_parses_size_units(spark, setting, size):
    with settings(spark, {BROADCAST_THRESHOLD_KEY: setting}):
        assert get_broadcast_threshold(spark) == size


def test_full_outer_join_preserves_null_and_unmatched_keys(spark):
    left = spark.createDataFrame([("a", 1), (None, 2)], "key string, x int")
    right = spark.createDataFrame([(None, 3), ("b", 4)], "key string, y int")
    assert_same_rows(
        collect_tuples(full_outer_join_all([left, right], ["key"])),
        [("a", 1, None), (None, 2, 3), ("b", None, 4)],
    )
