import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgermill.sources.batch_table import BatchTable, TableSpec
from ledgermill.sources.folders import Folder
from tests.support import assert_same_rows, count_parquet_rows, collect_tuples

SCHEMA = "key string, shelf int, total long"


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda resolve=None: BatchTable(
        spark, str(tmp_path), TableSpec(SCHEMA, ["key"], col("shelf"), resolve)
    )


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA)


def add_up(rows):
    return rows.groupBy("key").agg(
        F.max("shelf").alias("shelf"), F.sum("total").alias("total")
    )


def test_new_table_is_empty_with_declared_schema(open_table):
    empty_df = open_table().read()
    assert (empty_df.dtypes, empty_df.count()) == (
        [("key", "string"), ("shelf", "int"), ("total", "bigint")],
        0,
    )


def test_merge_rewrites_only_affected_partitions(open_table, rows):
    table = open_table()
    table.merge(0, rows(("a", 1, 1), ("b", 2, 1), ("c", 2, 1), (None, None, 1)))
    folders_before = table.folders()
    table.merge(1, rows(("b", 2, 5), (None, None, 5)), add_up)
    assert_same_rows(
        collect_tuples(table.read()),
        [("a", 1, 1), ("b", 2, 6), ("c", 2, 1), (None, None, 6)],
    )
    assert [
        partition
        for partition, folders in table.folders().items()
        if folders == folders_before[partition]
    ] == ["1"]
    assert len(table.unused_folders()) == 2


def test_read_resolves_row_versions_across_partitions(open_table, rows):
    table = open_table(add_up)
    table.append(0, rows(("a", 1, 1)))
    table.append(1, rows(("a", 2, 7)))
    assert (collect_tuples(table.read()), table.stored().count()) == ([("a", 2, 8)], 2)


def test_compaction_merges_small_folders_and_skips_large_folder(
    open_table, rows, tmp_path
):
    table = open_table(add_up)
    table.max_folders = 3
    table.append("large", rows(*((str(key), 1, 1) for key in range(5000))))
    for batch_id in range(5):
        table.append(batch_id, rows(("0", 1, 1)))
    assert collect_tuples(table.read().filter("key = '0'")) == [("0", 1, 6)]
    assert len(table.folders()["1"]) <= 3 and count_parquet_rows(tmp_path) < 5010


def test_batch_replay_is_idempotent_even_after_later_batches(open_table, rows):
    for batch_id in (1, 11, 1, "daily/2024-01-01T06:00", "daily/2024-01-01T06:00"):
        open_table().merge(batch_id, rows(("a", 1, 1)), add_up)
    assert collect_tuples(open_table().read()) == [("a", 1, 3)]


def test_appends_respect_max_folders(open_table, rows):
    table = open_table()
    table.max_folders = 2
    for batch_id in range(5):
        table.append(batch_id, rows(("a", 1, batch_id)))
        assert len(table.folders()["1"]) <= 2
    assert sorted(collect_tuples(table.read(), "total")) == [
        (0,),
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_uncommitted_batch_is_not_visible_and_can_be_retried(
    open_table, rows, monkeypatch
):
    open_table().merge(0, rows(("a", 1, 1)), add_up)

    def fail_commit(*_):
        raise OSError("power lost")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power lost"):
        patch.setattr(Folder, "write_text", fail_commit)
        open_table().merge(1, rows(("a", 1, 10)), add_up)
    assert collect_tuples(open_table().read()) == [("a", 1, 1)]

    open_table().merge(1, rows(("a", 1, 10)), add_up)
    assert collect_tuples(open_table().read()) == [("a", 1, 11)]


def test_read_snapshot_is_isolated_from_later_merges(open_table, rows):
    table = open_table()
    table.merge(0, rows(("a", 1, 1)))
    snapshot_df = table.read()
    table.merge(1, rows(("a", 1, 2)))
    assert collect_tuples(snapshot_df) == [("a", 1, 1)]
