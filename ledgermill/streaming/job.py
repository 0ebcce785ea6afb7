"""Base class for streaming jobs, providing checkpointing, an output table and historical backfill."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgermill.sources.arrivals import ARRIVAL_COLUMNS, split_into_arrival_batches
from ledgermill.sources.batch_table import BatchTable, TableSpec
from ledgermill.sources.folders import Folder
from ledgermill.sources.schemas import TABLE_SCHEMAS
from ledgermill.sources.tables import overwrite_table

MAX_BATCH_BYTES = 64 * 2**30


def read_landing_folder(
    spark: SparkSession, path: str, schema: StructType, max_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files recursively from ``path``, limiting each micro-batch to roughly ``max_bytes``."""
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, maxBytesPerTrigger=max_bytes)
        .parquet(path)
    )


class StreamJob(ABC):
    """A streaming query that stores its output tables and checkpoint under ``output_dir``.

    On restart, Spark replays the last micro-batch with the same batch ID, and ``BatchTable`` writes are idempotent
    per ID. Together these give every job exactly-once semantics.
    """

    inputs: ClassVar[dict[str, tuple[str, ...]]]
    """Mapping of each input table name to the columns read from it."""

    output_mode: ClassVar[str] = "update"

    batch_bytes: int = MAX_BATCH_BYTES
    """Approximate micro-batch size when processing a backlog in a landing directory."""

    state_partitions: int | None = None
    """Shuffle partition override for jobs with few keys, to avoid the overhead of unneeded state store instances."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir
        self.table = BatchTable(spark, f"{output_dir}/table", self.layout())

    @abstractmethod
    def layout(self) -> TableSpec:
        """Return the spec of the output table."""

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming plan from one stream per entry in ``inputs``."""

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(batch_id, batch_df)

    def read(self) -> DataFrame:
        """Return the output as of the last committed micro-batch."""
        return self.table.read()

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, e.g. "1 minute". By default, process available data and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output_dir}/progress")
            .foreachBatch(self.write_batch)
            .trigger(**trigger)
            .start()
        )

    def landing_dir(self, table_name: str) -> str:
        return f"{self.output_dir}/landing/{table_name}"

    def landing_streams(self) -> list[DataFrame]:
        """Return one stream per entry in ``inputs``, read from the job's landing directories."""
        spark = (
            _session_with_partitions(self.spark, self.state_partitions)
            if self.state_partitions
            else self.spark
        )
        schemas = {
            table: StructType([TABLE_SCHEMAS[table][name] for name in columns])
            for table, columns in self.inputs.items()
        }
        return [
            read_landing_folder(
                spark, self.landing_dir(table), schema, self.batch_bytes
            )
            for table, schema in schemas.items()
        ]

    def catch_up(self) -> None:
        """Resume from the checkpoint, process new files in the landing directories, and stop."""
        self.start(*self.landing_streams()).awaitTermination()

    def backfill(self, *history_dfs: DataFrame, batches: int = 3) -> DataFrame:
        """Replay one historical DataFrame per entry in ``inputs`` in arrival order and return the output.

        The query stops after each batch and restarts from its checkpoint for the next. An interrupted backfill
        can be resumed by rerunning it with the same arguments.
        """
        splits = (
            split_into_arrival_batches(df, ARRIVAL_COLUMNS[table], batches)
            for table, df in zip(self.inputs, history_dfs)
        )
        for batch_index, batch_dfs in enumerate(zip(*splits)):
            for table, df in zip(self.inputs, batch_dfs, strict=True):
                self._land_once(
                    df.select(*self.inputs[table]),
                    f"{self.landing_dir(table)}/backfill-{batch_index}",
                )
            self.catch_up()
        return self.read()

    def _land_once(self, df: DataFrame, path: str) -> None:
        if "_SUCCESS" not in Folder(self.spark, path).names():
            overwrite_table(df, path)
        elif self.spark.read.parquet(path).count() != df.count():
            raise ValueError(
                f"{self.output_dir} was backfilled from another history; land new rows and catch up."
            )


def _session_with_partitions(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Clone the session with ``num_partitions`` shuffle partitions, so queries on the shared session are unaffected."""
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | {"spark.sql.shuffle.partitions": num_partitions}
    ).items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    return session
