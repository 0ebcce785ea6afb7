from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit

from ledgermill.plans.staging import new_staging_path, get_checkpoint_dir, stage
from tests.support import get_physical_plan, collect_tuples


def test_stage_collects_metrics_and_truncates_lineage(spark):
    staged = stage(spark.range(10).withColumn("text", lit("é" * 50)), top=F.max("id"))
    assert (staged.row_count, staged.metrics) == (10, {"top": 9})
    assert staged.size_bytes() > 10 * 100
    assert "Range" not in get_physical_plan(staged.frame)


def test_staged_dataframe_is_not_recomputed(spark):
    staged_df = stage(spark.range(5).select(current_timestamp())).frame
    assert collect_tuples(staged_df) == collect_tuples(staged_df.select("*"))


def test_stage_handles_empty_dataframe(spark):
    staged = stage(spark.range(10).filter("id < 0").groupBy("id").count())
    assert (staged.row_count, staged.size_bytes()) == (0, 0)


def test_staging_paths_are_unique_and_under_run_dir(spark):
    paths = {new_staging_path(spark, "job") for _ in range(2)}
    assert len(paths) == 2
    run_dir = f"{get_checkpoint_dir(spark)}/run-{spark.sparkContext.applicationId}"
    assert {path.rpartition("/")[0] for path in paths} == {run_dir}


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
