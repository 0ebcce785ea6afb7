from collections import Counter
from math import log
from zlib import crc32

import pytest
from pyspark.sql.functions import col, when
from xxhash import xxh64_intdigest

from ledgermill.llm.queries import shard_manifest
from ledgermill.llm.sharding import (
    assign_shards,
    equal_weights,
    find_moved_records,
    shard_for_key,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.support import assert_same_rows, settings, collect_tuples

NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def keys(spark):
    return spark.range(20_000).toDF("doc_id")


def assert_contiguous_slots(assignments):
    sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]


def reference_rendezvous_hash(key, weights):
    key_hash = xxh64_intdigest(
        xxh64_intdigest(str(key).encode(), 42).to_bytes(8, "little"), 42
    )

    def score_shard(shard):
        return weights[shard] / -log(
            ((xxh64_intdigest(shard.to_bytes(4, "little"), key_hash) >> 12) + 0.5)
            / 2**52
        )

    return max(weights, key=score_shard)


def test_shard_for_key_matches_reference_rendezvous_hash(keys):
    weights = {0: 1, 5: 2.5, 9: 0.5, 70: 1}
    actual = dict(
        collect_tuples(
            keys.filter("doc_id < 2000").select(
                "doc_id", shard_for_key(col("doc_id"), weights)
            )
        )
    )
    assert actual == {
        key: reference_rendezvous_hash(key, weights) for key in range(2000)
    }


def test_manifest_reports_size_and_checksum_of_edge_case_texts(
    spark, odd_documents, tmp_path
):
    odd_documents.write.parquet(f"{tmp_path}/documents.parquet")
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS]
    expected = [(doc_id, len(utf8) + 1, crc32(utf8)) for doc_id, utf8 in encoded]
    assert_same_rows(
        collect_tuples(
            shard_manifest(spark, str(tmp_path)), "doc_id", "size", "text_crc32"
        ),
        expected,
    )


def test_shard_sizes_are_proportional_to_weights(keys):
    sizes = dict(
        collect_tuples(
            keys.groupBy(shard_for_key(col("doc_id"), {0: 1, 5: 2, 9: 5})).count()
        )
    )
    assert sizes == pytest.approx({0: 2500, 5: 5000, 9: 12_500}, rel=0.06)


def test_changing_one_shard_only_moves_rows_into_or_out_of_it(keys):
    base_weights = equal_weights(16)
    moved_counts = Counter(
        collect_tuples(
            find_moved_records(keys, base_weights, equal_weights(17)), "to_shard"
        )
    )
    assert moved_counts == pytest.approx({(16,): 20_000 / 17}, rel=0.1)
    assert set(
        collect_tuples(
            find_moved_records(keys, base_weights, base_weights | {3: 2.0}), "to_shard"
        )
    ) == {(3,)}
    remaining_weights = {
        shard: weight for shard, weight in base_weights.items() if shard != 7
    }
    assert set(
        collect_tuples(
            find_moved_records(keys, base_weights, remaining_weights), "from_shard"
        )
    ) == {(7,)}


def test_slots_are_contiguous_and_independent_of_partitioning_with_hot_key(spark, keys):
    skewed_df = keys.select(when(col("doc_id") % 3 > 0, col("doc_id")).alias("doc_id"))
    single_task_rows = collect_tuples(assign_shards(skewed_df, equal_weights(3)))
    with settings(spark, NO_PARTITION_COALESCING):
        assert_same_rows(
            collect_tuples(assign_shards(skewed_df.repartition(7), equal_weights(3))),
            single_task_rows,
        )
    assert_contiguous_slots([row[1:] for row in single_task_rows])


def test_edge_case_rows_round_trip_through_shard_files(spark, odd_documents, tmp_path):
    write_shards(assign_shards(odd_documents, equal_weights(4)), str(tmp_path))
    stored_df = spark.read.parquet(str(tmp_path))
    assert_same_rows(
        collect_tuples(stored_df, "doc_id", "text", "_place"),
        [(*row, "extra") for row in EDGE_CASE_ROWS],
    )
    assert_contiguous_slots(collect_tuples(stored_df, "shard", "slot"))


def test_manifest_reports_assignments_after_adding_a_shard(spark, tiny_dir):
    manifest_df = shard_manifest(spark, tiny_dir)
    assert_contiguous_slots(collect_tuples(manifest_df, "shard", "slot"))
    assert all(
        new_shard in (shard, 16)
        for shard, new_shard in collect_tuples(manifest_df, "shard", "grown_shard")
    )


def test_handles_empty_input_and_rejects_non_positive_weights(no_documents):
    assert assign_shards(no_documents, equal_weights(2)).count() == 0
    with pytest.raises(ValueError, match="positive"):
        shard_for_key(col("doc_id"), {0: 0.0})
