"""Bitmap filter that prunes pairs of shingle sets before the sets are shuffled (Sandes, Teodoro and Melo, 2020).

Each shingle toggles one bit. Shared shingles cancel out, so the Hamming distance between two bitmaps is a lower bound
on the sets' symmetric difference and there are no false negatives. A bitmap's width in words is a power of two that
grows with the set's size. To compare different widths, the wider bitmap is XOR-folded, which gives the bitmap its set
would have had at the narrower width.

A *member* is a set's ``node``, ``group``, ``budget``, shingle count (``held``) and ``bitmap``. Two members may differ
by at most the sum of their budgets, where each differing shingle costs ``unit``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    concat,
    greatest,
    least,
    lit,
    sequence,
    size,
)

from ledgermill.llm.batches import (
    build_list_array,
    sizes_to_offsets,
    with_arrow_columns,
)
from ledgermill.llm.frames import let
from ledgermill.llm.shingle_segments import ShingleSets

MEMBER_COLUMNS = ("node", "group", "budget", "held", "bitmap")

# Bits per allowed difference, chosen so that few differences between dissimilar sets collide and cancel out.
_BITS_PER_DIFFERENCE = 6
_BITMAP_COLUMNS = "held long, bitmap array<long>"


def with_bitmaps(sets: DataFrame, threshold_percent: int) -> DataFrame:
    """Replace ``shingles`` with their count (``held``) and a ``bitmap`` whose width depends on the set's ``size``."""

    def build_bitmaps(shingle_lists: pa.Array, sizes: pa.Array) -> list[pa.Array]:
        shingle_sets = ShingleSets.of_lists(shingle_lists)
        slack = (
            2 * sizes.to_numpy() * (100 - threshold_percent) / (100 + threshold_percent)
        )
        num_words = 2 ** np.ceil(
            np.log2(np.maximum(_BITS_PER_DIFFERENCE * slack / 64, 1))
        ).astype(np.int64)
        bit_indices = (shingle_sets.shingles >> 1).view(np.int64) % np.repeat(
            64 * num_words, shingle_sets.sizes
        )
        bit_indices += np.repeat(
            64 * sizes_to_offsets(num_words)[:-1], shingle_sets.sizes
        )
        bitmaps = np.packbits(
            np.bincount(bit_indices, minlength=64 * num_words.sum()) & 1
        ).view(np.int64)
        return [pa.array(shingle_sets.sizes), build_list_array(bitmaps, num_words)]

    return with_arrow_columns(
        sets,
        [col("shingles"), col("size")],
        _BITMAP_COLUMNS,
        build_bitmaps,
        drop=["shingles"],
    )


def is_candidate_pair(a: Column, b: Column, unit: int) -> Column:
    """Return false if the sizes or bitmaps of two members prove that their distance exceeds their combined budget."""
    num_words = least(size(a["bitmap"]), size(b["bitmap"]))

    def hamming_distance(concatenated: Column) -> Column:
        def xor_fold(word_index: Column) -> Column:
            indices = sequence(word_index, size(concatenated) - 1, num_words)
            return aggregate(
                indices,
                lit(0).cast("long"),
                lambda acc, i: acc.bitwiseXOR(concatenated[i]),
            )

        return aggregate(
            sequence(lit(0), num_words - 1),
            lit(0),
            lambda acc, i: acc + bit_count(xor_fold(i)),
        )

    min_distance = greatest(
        F.abs(a["held"] - b["held"]),
        let(concat(a["bitmap"], b["bitmap"]), hamming_distance),
    )
    return unit * min_distance <= a["budget"] + b["budget"]


def find_candidate_pairs(block_pairs: DataFrame, unit: int) -> DataFrame:
    """Compare blocks of members and return cross-group node pairs ``a`` < ``b`` that pass :func:`is_candidate_pair`.

    ``block_pairs`` has the member arrays ``left`` and ``right``, which must be identical or disjoint. All bitmaps
    within an array must have the same width.
    """

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"]):
                yield _compare_blocks(left.values, right.values, unit)

    return block_pairs.select("left", "right").mapInArrow(
        compare_batches, "a long, b long"
    )


def _compare_blocks(
    left: pa.StructArray, right: pa.StructArray, unit: int
) -> pa.RecordBatch:
    def get_field_arrays(name: str) -> list[np.ndarray]:
        return [side.field(name).to_numpy() for side in (left, right)]

    bitmap_columns = (side.field("bitmap") for side in (left, right))
    bitmaps = [
        column.flatten().to_numpy().view(np.uint64).reshape(len(column), -1)
        for column in bitmap_columns
    ]
    num_words = min(matrix.shape[1] for matrix in bitmaps)
    hamming_distances = np.zeros((len(left), len(right)), np.int32)
    for left_words, right_words in zip(
        *(
            np.bitwise_xor.reduce(matrix.reshape(len(matrix), -1, num_words), axis=1).T
            for matrix in bitmaps
        )
    ):
        hamming_distances += np.bitwise_count(left_words[:, None] ^ right_words)

    min_distances = np.maximum(
        hamming_distances, np.abs(np.subtract.outer(*get_field_arrays("held")))
    )
    is_candidate = (
        unit * min_distances <= np.add.outer(*get_field_arrays("budget"))
    ) & np.not_equal.outer(*get_field_arrays("group"))
    nodes = get_field_arrays("node")
    pair_indices = np.nonzero(
        np.triu(is_candidate) if nodes[0][0] == nodes[1][0] else is_candidate
    )
    a, b = (side[indices] for side, indices in zip(nodes, pair_indices))
    return pa.record_batch({"a": np.minimum(a, b), "b": np.maximum(a, b)})
