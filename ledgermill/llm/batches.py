"""Helpers for running NumPy and Arrow code in Spark tasks, on slices small enough to bound worker memory."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

import ledgermill
from ledgermill.functions.columns import quoted
from ledgermill.plans.staging import StagedFrame, new_staging_path, stage_as_table
from ledgermill.sources.folders import Folder

SLICE_BYTES = 2**20
_ROW_OVERHEAD_BYTES = 64
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_contexts_with_package: WeakSet = WeakSet()
_package_upload_lock = Lock()


def with_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    added_ddl: str,
    compute: Callable[..., Sequence[pa.Array]],
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add the columns declared in ``added_ddl``. ``compute`` receives a slice of each input as an Arrow array.

    The first input, a string or array column, determines the number of rows per slice. Columns in ``drop`` may be
    used as inputs, but are not returned from Python.
    """
    prepare_workers(df.sparkSession)
    added_schema = StructType.fromDDL(added_ddl)
    passthrough_cols = df.drop(*added_schema.names, *drop).columns
    # Use positional column names inside the task to avoid name collisions.
    input_df = df.select(*map(quoted, passthrough_cols), *inputs).toDF(
        *(f"c{i}" for i in range(len(passthrough_cols) + len(inputs)))
    )
    fields = [*input_df.schema.fields[: len(passthrough_cols)], *added_schema.fields]
    schema = StructType(
        [StructField(f"c{i}", field.dataType) for i, field in enumerate(fields)]
    )

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, len(passthrough_cols)):
            columns = batch.columns
            yield pa.record_batch(
                [
                    *columns[: len(passthrough_cols)],
                    *compute(*columns[len(passthrough_cols) :]),
                ],
                names=schema.names,
            )

    return input_df.mapInArrow(append_columns, schema).toDF(
        *passthrough_cols, *added_schema.names
    )


def slices(
    batches: Iterator[pa.RecordBatch], column: int | str
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``SLICE_BYTES`` in ``column``. An oversized row is never split."""
    for batch in batches:
        values = batch.column(column)
        if pa.types.is_list(values.type):
            row_bytes = (
                pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64)
                * 8
            )
        else:
            row_bytes = pc.binary_length(values).fill_null(0).to_numpy()
        split_points = (
            np.flatnonzero(
                np.diff(np.cumsum(row_bytes + _ROW_OVERHEAD_BYTES) // SLICE_BYTES)
            )
            + 1
        )
        yield from (
            batch[start:end]
            for start, end in pairwise([0, *split_points.tolist(), len(batch)])
            if end > start
        )


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def build_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), pa.array(values)
    )


def stage_arrow_results(df: DataFrame, **metrics: Column) -> StagedFrame:
    """Stage the output of Python text processing, limiting Arrow batches to a few slices unless a size is configured.

    The session configuration is restored afterwards.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is not None:
        return stage_as_table(df, **metrics)
    conf.set(_BATCH_BYTES_CONFIG_KEY, 4 * SLICE_BYTES)
    try:
        return stage_as_table(df, **metrics)
    finally:
        conf.unset(_BATCH_BYTES_CONFIG_KEY)


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable in the Python workers, whether or not it is installed on their machines."""
    sc = spark.sparkContext
    package_dir = Path(ledgermill.__file__).parent
    with _package_upload_lock:
        # A package imported from an archive was shipped with ``--py-files`` and is already on the workers.
        if sc in _contexts_with_package or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        staging_path = new_staging_path(spark, "library")
        Folder(spark, staging_path).write_bytes("ledgermill.zip", zip_buffer.getvalue())
        sc.addPyFile(f"{staging_path}/ledgermill.zip")
        _contexts_with_package.add(sc)
