"""Count the segments that are unique to each shingle set in a corpus.

This is a group-by on signatures. There is about one signature for every two words, so each task packs them into a few
large rows (*parcels*) for the shuffle. Map-side aggregation reduces each signature to one entry, which prevents common
passages from skewing a reducer. With very many reducers the parcels would be nearly empty, so the shuffle is then split
into several hops with bounded fan-out.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from ledgermill.functions.columns import coalesce_zero
from ledgermill.llm.batches import slices, stage_arrow_results
from ledgermill.llm.shingle_segments import SizeBands, ShingleSets

TEXT_BYTES_PER_BUCKET = 20_000_000
MAX_FAN_OUT = 2048

_ENTRIES_PER_FLUSH = 500_000
_MULTIPLE_OWNERS = 0
_SET_FIELDS = ("digest", "digest_rest", "size", "own_slack", "lower_slack")


class SegmentStats(NamedTuple):
    """Shingle set metadata and unique segment counts.

    ``rows`` maps each ``row`` to its set's two digests, its size, and its slack in its own band and the lower band.
    ``private`` counts the unique segments in those bands per ``owner``, the first digest with its lowest bit cleared.
    """

    rows: DataFrame
    private: DataFrame


class Routes(NamedTuple):
    """Multi-hop shuffle routing. A bucket ID has ``hops`` digits in base ``fan_out``, and each hop sets one digit."""

    fan_out: int
    hops: int

    @classmethod
    def to(cls, num_buckets: int) -> "Routes":
        hops = max(ceil(log(num_buckets, MAX_FAN_OUT)), 1)
        return cls(ceil(num_buckets ** (1 / hops)), hops)

    def next_stop(self, hashes: np.ndarray, source_bucket: int, hop: int) -> np.ndarray:
        """Return each entry's target bucket for ``hop``. Digits not yet set are copied from ``source_bucket``."""
        stride = self.fan_out ** (self.hops - hop)
        return (
            hashes >> 32
        ) // stride % self.fan_out**hop * stride + source_bucket % stride


def compute_segment_stats(
    texts: DataFrame, words_per_shingle: int, bands: SizeBands
) -> SegmentStats:
    """Compute segment statistics, shingling each ``row``'s ``text`` only once.

    Signatures are truncated within a bucket. The resulting collisions can only lower a count.
    """
    routes = Routes.to(
        texts.agg(coalesce_zero(F.sum(octet_length("text") + 64))).first()[0]
        // TEXT_BYTES_PER_BUCKET
        + 1
    )
    metadata_field = StructType(
        [texts.schema["row"], *(StructField(name, LongType()) for name in _SET_FIELDS)]
    )
    metadata_field = StructField("described", metadata_field.toNullable())
    shuffle_schema = StructType(
        [
            *StructType.fromDDL("bucket long, owners binary, values binary"),
            metadata_field,
        ]
    )

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners = []
        signatures = []
        partition_id = TaskContext.get().partitionId()
        for batch in slices(batches, "text"):
            sets = ShingleSets.of_texts(batch["text"], words_per_shingle)
            digest, digest_rest = sets.digests().T
            slacks = (bands.slack(sets.sizes, lower) for lower in (False, True))
            field_arrays = map(pa.array, (digest, digest_rest, sets.sizes, *slacks))
            metadata = pa.StructArray.from_arrays(
                [batch["row"], *field_arrays], metadata_field.dataType.names
            )
            # Pass the metadata through the shuffle to avoid reading the texts again. Its bucket is arbitrary.
            yield _build_padded_batch(
                shuffle_schema,
                bucket=(digest // 2 + partition_id) % routes.fan_out**routes.hops,
                described=metadata,
            )
            for lower in (False, True):
                segments = bands.segments(sets, bands.band(sets.sizes, lower))
                signatures.append(segments.signature[~segments.is_empty])
                owners.append(digest[segments.row[~segments.is_empty]] & ~1 | lower)
            if sum(map(len, owners)) >= _ENTRIES_PER_FLUSH:
                yield route_signatures(
                    np.concatenate(owners), np.concatenate(signatures), partition_id, 1
                )
                owners, signatures = [], []
        if owners:
            yield route_signatures(
                np.concatenate(owners), np.concatenate(signatures), partition_id, 1
            )

    def route_signatures(
        owners: np.ndarray, signatures: np.ndarray, source_bucket: int, hop: int
    ) -> pa.RecordBatch:
        signatures, owners = _find_unique_owners(signatures, owners)
        if hop > routes.hops:
            return route_counts(
                *np.unique(owners[owners != _MULTIPLE_OWNERS], return_counts=True),
                source_bucket,
                1,
            )
        values = signatures.astype(np.int32) if hop == routes.hops else signatures
        return _build_padded_batch(
            shuffle_schema,
            **_pack_by_bucket(
                routes.next_stop(signatures, source_bucket, hop), owners, values
            ),
        )

    def route_counts(
        owners: np.ndarray, counts: np.ndarray, source_bucket: int, hop: int
    ) -> pa.RecordBatch:
        return _build_padded_batch(
            shuffle_schema,
            **_pack_by_bucket(
                routes.next_stop(owners, source_bucket, hop),
                owners,
                counts.astype(np.int32),
            ),
        )

    def shuffle_hop(
        parcels: DataFrame, route_fn: Callable[..., pa.RecordBatch], hop: int
    ) -> DataFrame:
        def route_bucket(bucket: pa.Table) -> pa.Table:
            source_bucket = bucket["bucket"][0].as_py()
            metadata = bucket["described"].combine_chunks().drop_null()
            metadata_batch = _build_padded_batch(
                shuffle_schema,
                bucket=np.full(len(metadata), source_bucket),
                described=metadata,
            )
            return pa.Table.from_batches(
                [route_fn(*_unpack_buckets(bucket), source_bucket, hop), metadata_batch]
            )

        return parcels.groupBy("bucket").applyInArrow(route_bucket, shuffle_schema)

    parcels = texts.mapInArrow(scatter, shuffle_schema)
    for hop in range(2, routes.hops + 2):
        parcels = shuffle_hop(parcels, route_signatures, hop)
    staged_df = stage_arrow_results(parcels).frame
    counts = staged_df.where(isnotnull("owners"))
    for hop in range(2, routes.hops + 1):
        counts = shuffle_hop(counts, route_counts, hop)
    return SegmentStats(
        staged_df.where(isnotnull("described.size")).select("described.*"),
        counts.drop("described")
        .groupBy("bucket")
        .applyInArrow(_sum_counts_by_owner, "owner long, own long, lower long"),
    )


def _build_padded_batch(
    schema: StructType, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    """Build a record batch with ``schema``, filling missing columns with nulls."""
    arrow_schema = to_arrow_schema(schema)
    num_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        [
            columns.get(field.name, pa.nulls(num_rows, field.type))
            for field in arrow_schema
        ],
        schema=arrow_schema,
    )


def _find_unique_owners(
    signatures: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(signatures)
    signatures = signatures[order]
    owners = owners[order]
    starts = _find_run_starts(signatures)
    min_owner = np.minimum.reduceat(owners, starts)
    max_owner = np.maximum.reduceat(owners, starts)
    return signatures[starts], np.where(
        min_owner == max_owner, min_owner, _MULTIPLE_OWNERS
    )


def _pack_by_bucket(
    bucket: np.ndarray, owners: np.ndarray, values: np.ndarray
) -> dict[str, pa.Array | np.ndarray]:
    """Pack ``owners`` and their ``values`` (32- or 64-bit signatures or counts) into one row per bucket."""
    # Sort by owner within each bucket, since runs of the same owner compress well.
    order = np.argsort(owners)
    order = order[
        np.argsort(
            bucket[order].astype(np.min_scalar_type(bucket.max(initial=0))),
            kind="stable",
        )
    ]
    bucket, owners, values = bucket[order], owners[order], values[order]
    starts = _find_run_starts(bucket)
    runs = list(pairwise([*starts, len(bucket)]))
    packed = (
        pa.array([array[start:end].tobytes() for start, end in runs], pa.binary())
        for array in (owners, values)
    )
    return dict(zip(("bucket", "owners", "values"), (bucket[starts], *packed)))


def _unpack_buckets(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    owners, values = (
        b"".join(parcels[name].drop_null().to_pylist()) for name in ("owners", "values")
    )
    return np.frombuffer(owners, np.int64), np.frombuffer(
        values, np.int64 if len(values) == len(owners) else np.int32
    )


def _sum_counts_by_owner(parcels: pa.Table) -> pa.Table:
    owners, counts = _unpack_buckets(parcels)
    distinct_owners, owner_indices = np.unique(owners & ~1, return_inverse=True)
    totals = np.bincount(
        2 * owner_indices + (owners & 1), counts, minlength=2 * len(distinct_owners)
    ).astype(np.int64)
    return pa.table(
        {"owner": distinct_owners, "own": totals[0::2], "lower": totals[1::2]}
    )


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )
