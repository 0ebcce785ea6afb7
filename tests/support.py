"""Test helpers for building small tables, comparing results and inspecting query plans."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf
from pyspark.sql.pandas.types import to_arrow_schema

from ledgermill.sources.schemas import TABLE_SCHEMAS

NAN = float("nan")
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame from dicts using the named input table's schema. Omitted columns are null."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))


def make_payment(
    sender: str | None = "a",
    amount: float | None = 1.0,
    time: str | None = "2024-01-01",
    **overrides,
) -> dict:
    """Build a confirmed transaction with no ingestion delay, then apply ``overrides``."""
    return {
        "from_address": sender,
        "to_address": "shop",
        "chain": "alpha",
        "amount_usd": amount,
        "gas_fee_usd": 1.0,
        "status": "confirmed",
        "timestamp": time and at(time),
        "ingested_at": at(time or "2024-01-01"),
        **overrides,
    }


def transactions(spark: SparkSession, payments: Iterable[Mapping]) -> DataFrame:
    """Build a transactions DataFrame, defaulting omitted hashes to t001, t002, etc. by row position."""
    rows = (
        {"transaction_hash": f"t{i:03d}", **row}
        for i, row in enumerate(payments, start=1)
    )
    return table(spark, "chain_transactions", rows)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, preserving order, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [
        tuple(record.values())
        for record in collect_dicts(df.select(*columns) if columns else df)
    ]


def only(df: DataFrame) -> dict:
    (record,) = collect_dicts(df)
    return record


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that rows match in any order. Floats are compared with a tolerance, all other values exactly."""
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of running ``sql`` on ``data_dir`` in DuckDB."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _layout(actual) == _layout(expected)
    assert_same_rows(
        *(
            [tuple(row.values()) for row in result.to_pylist()]
            for result in (actual, expected)
        )
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def count_scans(df: DataFrame, job: Callable[[DataFrame], DataFrame]) -> float:
    """Count how many times ``job`` scans ``df``, including actions triggered while building its result."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)
    count_row = udf(lambda: rows_read.add(1) is None, "boolean").asNondeterministic()
    job(df.where(count_row())).write.format("noop").mode("overwrite").save()
    return rows_read.value / df.count()


def count_shuffled_rows(df: DataFrame) -> int:
    """Count the shuffle records written when ``df`` is executed, excluding Spark jobs run while building it."""

    def sum_shuffle_records(node) -> int:
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_records + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()
        return sum_shuffle_records(replanned_df._jdf.queryExecution().executedPlan())


def count_parquet_rows(directory: Path | str) -> int:
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(directory).rglob("part-*.parquet")
    )


def stored_rows(data_dir: str, name: str) -> list[dict]:
    """Read an input table as dicts, replacing NaN with None, for brute-force reference implementations."""
    rows = pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()
    return [
        {key: None if value != value else value for key, value in row.items()}
        for row in rows
    ]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration within a ``with`` block."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def _layout(arrow_table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "instant" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in arrow_table.schema
    ]


def _sort_key(row: tuple) -> tuple:
    """Return a nulls-first sort key, rounding floats so that floating-point error does not affect the order."""
    return tuple(
        (
            value is not None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )
        for value in row
    )


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, (float, int)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
