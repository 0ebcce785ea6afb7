"""Readers for the input tables, and Parquet and JSON writers for results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgermill.sources.folders import Folder
from ledgermill.sources.schemas import TABLE_SCHEMAS

# By default Spark omits null fields and truncates timestamps to milliseconds.
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chain_transactions")


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return the stored table."""
    _write_parquet(df, path, partition_by, "static")
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite only the partitions present in ``df`` and return the full stored table."""
    _write_parquet(df, path, partition_by, "dynamic")
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def overwrite_json(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as JSON Lines and return the stored records."""
    Folder(df.sparkSession, path).check_replaceable()
    df.write.mode("overwrite").options(**_JSON_OPTIONS).json(path)
    return read_json(df.sparkSession, path, df.schema)


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines with ``schema``. Malformed records fail the job instead of being parsed as nulls."""
    return spark.read.schema(schema).options(timeZone="UTC", mode="FAILFAST").json(path)


def _write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str], overwrite_mode: str
) -> None:
    Folder(df.sparkSession, path).check_replaceable()
    if partition_by:
        # Rebalance to avoid small files while still splitting skewed partitions across tasks.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", overwrite_mode)
    writer.partitionBy(*partition_by).parquet(path)
