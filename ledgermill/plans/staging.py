"""Materialize intermediate results in the cluster's shared checkpoint directory, where they survive executor loss."""

import math
import tempfile
import uuid
from collections.abc import Mapping, Sequence
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from ledgermill.functions.columns import alias_columns, quoted

# Limits shuffle metadata. Beyond this cap tasks grow and may spill, unless the session sets more shuffle partitions.
MAX_ESTIMATED_TASKS = 32_768

_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)
_FIELD_BYTES = 8


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ledgermill-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory, grouped by application so a retention policy can find it."""
    return f"{get_checkpoint_dir(spark)}/run-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, which determines how finely hot keys are split."""
    setting = spark.conf.get("spark.sql.shuffle.partitions")
    return int(setting) if setting.isdigit() else spark.sparkContext.defaultParallelism


def estimate_task_count(spark: SparkSession, row_count: int, rows_per_task: int) -> int:
    """Estimate the number of tasks needed to use every core, with at most about ``rows_per_task`` rows each.

    Spark sizes tasks by shuffle read bytes, which underestimates the work if rows fan out after the shuffle.
    """
    target_tasks = max(
        math.ceil(row_count / rows_per_task), spark.sparkContext.defaultParallelism
    )
    return min(target_tasks, max(get_shuffle_partitions(spark), MAX_ESTIMATED_TASKS))


class StagedFrame:
    """A materialized DataFrame. Its size and ``metrics`` are computed lazily, in a single pass on first access."""

    def __init__(self, df: DataFrame, aggregates: Mapping[str, Column]):
        self.frame = df
        self._aggregates = aggregates

    @property
    def row_count(self) -> int:
        return self._figures["_rows"]

    def size_bytes(self, columns: Sequence[str] | None = None) -> int:
        """Estimate the in-memory size of the given columns, or of all columns by default."""
        columns = columns or self.frame.columns
        variable_width_bytes = sum(
            self._figures.get(f"_bytes_{name}") or 0 for name in columns
        )
        return variable_width_bytes + self.row_count * _FIELD_BYTES * (len(columns) + 1)

    @property
    def metrics(self) -> dict[str, Any]:
        return {name: self._figures[name] for name in self._aggregates}

    @cached_property
    def _figures(self) -> dict[str, Any]:
        size_aggs = {
            f"_bytes_{field.name}": F.sum(
                octet_length(quoted(field.name).cast("string"))
            )
            for field in self.frame.schema
            if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
        }
        # An Observation would avoid this pass, but it blocks indefinitely if its result is never delivered.
        return (
            self.frame.agg(
                *alias_columns({"_rows": count("*"), **size_aggs, **self._aggregates})
            )
            .first()
            .asDict()
        )


def stage(df: DataFrame, **metrics: Column) -> StagedFrame:
    """Checkpoint ``df`` and truncate its lineage. ``metrics`` are aggregates to compute lazily over the result."""
    get_checkpoint_dir(df.sparkSession)
    return StagedFrame(df.checkpoint(), metrics)


def stage_as_table(df: DataFrame, **metrics: Column) -> StagedFrame:
    """Like :func:`stage`, but write a Parquet table, which Spark's checkpoint cleaner does not remove.

    A table supports column pruning. It also has accurate size statistics, whereas a checkpoint inherits
    the planner's estimate, which every join inflates.
    """
    path = new_staging_path(df.sparkSession, "stage")
    df.write.parquet(path)
    return StagedFrame(df.sparkSession.read.schema(df.schema).parquet(path), metrics)
