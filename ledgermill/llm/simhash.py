"""Near-duplicate detection with SimHash (Charikar, STOC 2002; Manku, Jain and Das Sarma, WWW 2007).

A text's 64-bit fingerprint is the bitwise majority of its shingle hashes, so texts that share most shingles have
fingerprints within a small Hamming distance. Only fingerprints and IDs are shuffled, and fingerprints are deduplicated
before :mod:`hamming_join` finds the matching pairs.
"""

from dataclasses import dataclass
from functools import cached_property, partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lower, lpad
from xxhash import xxh64_intdigest

from ledgermill.functions.columns import alias_columns
from ledgermill.llm.batches import stage_arrow_results, with_arrow_columns
from ledgermill.llm.frames import text_or_empty
from ledgermill.llm.hamming_join import find_pairs_within_radius
from ledgermill.llm.leaders import keep_representatives, row_key
from ledgermill.plans.components import connected_components
from ledgermill.plans.joins import lookup_join
from ledgermill.plans.staging import stage_as_table

# Matches the seed of Spark's built-in ``xxhash64``, so shingle hashes can be reproduced in SQL.
HASH_SEED = 42

_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def with_fingerprints(
    documents: DataFrame,
    words_per_shingle: int = 3,
    text_col: str = "text",
    *,
    keep_text: bool = True,
) -> DataFrame:
    """Add ``fingerprint``, a long in which each bit is set if it is set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A-Z are lowercased. Shingles are space-joined words, counted once per
    occurrence. A text shorter than one shingle yields one shingle of all its words, and null or blank text has
    fingerprint 0. An existing ``fingerprint`` column is overwritten. A worker needs about 15 bytes of memory per byte
    of the longest text.
    """
    if words_per_shingle < 1:
        raise ValueError("A shingle needs at least one word")
    text_bytes = text_or_empty(text_col).cast("binary")
    fingerprint_fn = partial(_compute_fingerprints, words_per_shingle=words_per_shingle)
    return with_arrow_columns(
        documents,
        [text_bytes],
        "fingerprint long",
        fingerprint_fn,
        drop=[] if keep_text else [text_col],
    )


def as_hex(fingerprint: Column) -> Column:
    return lower(lpad(F.hex(fingerprint), 16, "0"))


@dataclass(frozen=True)
class SimHashJoin:
    """Self-join of ``documents`` (``doc_id``, ``text``) on fingerprints that differ in at most ``max_distance`` bits.

    Null and blank texts share fingerprint 0, which is matched like any other. Every row is treated as a document, even
    if its ID is null or duplicated. Other columns are ignored, and empty input returns empty results. The join is
    computed lazily on first use.
    """

    documents: DataFrame
    words_per_shingle: int = 3
    max_distance: int = 2

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``copy_of`` for every row.

        ``component_id`` is the smallest ID in the connected component, and ``copy_of`` is the smallest ID with the same
        fingerprint. Both consider the row's own ID, and are null only if all candidate IDs are null.
        """
        id_cols = {"component_id": col("leader.doc_id"), "copy_of": col("first.doc_id")}
        return self._classified.select(
            "row.doc_id", "fingerprint", *alias_columns(id_cols)
        )

    def pairs(self) -> DataFrame:
        """Return ``left_id``, ``right_id`` and ``distance`` for each matching fingerprint pair, using ``copy_of`` IDs."""
        edges_df = self._links
        for side in ("a", "b"):
            edges_df = edges_df.join(
                self._distinct.select("fingerprint", "first.doc_id").toDF(
                    side, f"{side}_id"
                ),
                side,
            )
        id_cols = {
            "left_id": least("a_id", "b_id"),
            "right_id": greatest("a_id", "b_id"),
        }
        return edges_df.select(*alias_columns(id_cols), "distance")

    def deduplicated(self) -> DataFrame:
        """Return the input row with the smallest ID in each component, keeping only one if that row is duplicated."""
        return keep_representatives(self.documents, self._classified)

    @cached_property
    def _rows(self) -> DataFrame:
        keyed_df = self.documents.select(row_key().alias("row"), "text")
        return stage_arrow_results(
            with_fingerprints(keyed_df, self.words_per_shingle, keep_text=False)
        ).frame

    @cached_property
    def _distinct(self) -> DataFrame:
        distinct_df = self._rows.groupBy("fingerprint").agg(
            F.min("row").alias("first"), count("*").alias("copies")
        )
        return stage_as_table(distinct_df).frame

    @cached_property
    def _links(self) -> DataFrame:
        return find_pairs_within_radius(
            self._distinct.select(col("fingerprint").alias("code")), self.max_distance
        )

    @cached_property
    def _classified(self) -> DataFrame:
        """Each ``row`` with the representative row of its fingerprint (``first``) and of its component (``leader``)."""
        components_df = connected_components(self._links, "a", "b").toDF(
            "fingerprint", "component"
        )
        duplicates_df = self._distinct.join(
            components_df, "fingerprint", "left"
        ).filter("copies > 1 OR component IS NOT NULL")
        duplicates_df = stage_as_table(
            duplicates_df.withColumn("component", coalesce("component", "fingerprint"))
        ).frame
        representatives_df = lookup_join(
            duplicates_df,
            duplicates_df.groupBy("component").agg(F.min("first").alias("leader")),
            ["component"],
        )
        joined_df = lookup_join(
            self._rows,
            representatives_df.select("fingerprint", "first", "leader"),
            ["fingerprint"],
            "left",
        )
        return joined_df.withColumns(
            {name: coalesce(name, "row") for name in ("first", "leader")}
        )


def _compute_fingerprints(texts: pa.Array, words_per_shingle: int) -> list[pa.Array]:
    """Compute fingerprints one byte at a time, deriving the eight bit counts from a histogram of the byte's values."""
    hashes = [
        _hash_shingles(text.lower().split(), words_per_shingle)
        for text in texts.to_pylist()
    ]
    shingle_counts = np.fromiter(map(len, hashes), np.int64)
    histogram_offsets = np.repeat(256 * np.arange(len(texts)), shingle_counts)
    fingerprint_bytes = []
    for byte_values in np.concatenate(hashes).view(np.uint8).reshape(-1, 8).T:
        bit_counts = (
            np.bincount(
                histogram_offsets + byte_values, minlength=256 * len(texts)
            ).reshape(-1, 256)
            @ _BYTE_TO_BITS
        )
        fingerprint_bytes.append(
            np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1)
        )
    return [pa.array(np.hstack(fingerprint_bytes).view(np.int64).ravel())]


def _hash_shingles(words: list[bytes], words_per_shingle: int) -> np.ndarray:
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(words_per_shingle, len(words)))
        )
    )
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64
    )
