import pytest
from pyspark.sql.functions import struct

from ledgermill.plans.range_buckets import RangeBuckets
from tests.support import get_physical_plan


@pytest.mark.parametrize("count", [0, 1, 63, 64, 65, 4096, 32_767])
def test_assigns_correct_buckets_with_small_plan_for_any_boundary_count(spark, count):
    df = spark.range(-2, 2 * count + 2).selectExpr(
        "floor(id / 10) AS tens", "string(pmod(id, 10)) AS ones", "id"
    )
    boundaries = [
        {"tens": value // 10, "ones": str(value % 10)}
        for value in range(0, 2 * count, 2)
    ]
    bucketed = RangeBuckets(spark, boundaries, df.drop("id").schema).assign(
        df, struct("tens", "ones"), "bucket"
    )

    assert (
        bucketed.selectExpr(
            f"count_if(bucket = least(floor(id / 2) + 1, {count}))"
        ).first()[0]
        == 2 * count + 4
    )
    assert len(get_physical_plan(bucketed)) < 20_000
