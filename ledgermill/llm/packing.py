"""Bin-pack document pieces into as few training sequences as possible, without splitting them further.

Packing patterns are chosen from the length histogram, which has at most ``capacity`` entries regardless of corpus
size. Spark then numbers the pieces of each length, and a piece's row number determines its sequence.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ledgermill.llm.batches import stage_arrow_results
from ledgermill.llm.frames import with_row_number_by_key, unique_column_name
from ledgermill.llm.length_patterns import PackingPattern, choose_patterns

_PLACEMENT_FIELDS = (
    "length",
    "first_number",
    "pieces",
    "per_sequence",
    "first_sequence",
    "offset",
)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``.

    Sequence ids start at 0, and each sequence's pieces are contiguous from offset 0. Pieces of equal length are placed
    in a deterministic pseudo-random order. Every row gets its own position, including duplicates and rows with a null
    id. Existing columns with the output names are overwritten, and empty input gives empty output.
    """
    staged = stage_arrow_results(pieces).frame
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(staged.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    row_number_col = unique_column_name(pieces, "_number")
    placement_col = unique_column_name(pieces, "_seat")
    order = [xxhash64("doc_id", "piece"), col("doc_id"), col("piece")]
    placement_type = pa.struct([(name, pa.int64()) for name in _PLACEMENT_FIELDS])
    # Only a few rows per length, since nearly every pattern exhausts the pieces of one length.
    placements = pa.table(
        {
            placement_col: pa.array(
                _iter_placements(choose_patterns(histogram, capacity)), placement_type
            )
        }
    )
    length, first_number, count, per_sequence, first_sequence, offset = (
        col(placement_col)[name] for name in _PLACEMENT_FIELDS
    )
    index_in_range = col(row_number_col) - first_number
    placed = with_row_number_by_key(staged, "length", order, row_number_col).join(
        broadcast(pieces.sparkSession.createDataFrame(placements)),
        (col("length") == length) & index_in_range.between(0, count - 1),
    )
    position_columns = {
        "sequence_id": first_sequence
        + call_function("div", index_in_range, per_sequence),
        "offset": offset + index_in_range % per_sequence * length,
    }
    return placed.withColumns(position_columns).drop(row_number_col, placement_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with ``length``, packed ``ids``, and piece ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    columns = {
        "ids": ids,
        "doc_ids": col("parts.doc_id"),
        "offsets": col("parts.offset"),
    }
    return sequences.withColumns(columns).drop("parts")


def _iter_placements(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield, for each length in each pattern, its range of piece numbers and their starting sequence and offset."""
    placed_counts: Counter[int] = Counter()
    sequence_id = 0
    for lengths, repeats in patterns:
        offset = 0
        for length, per_sequence in sorted(lengths.items(), reverse=True):
            yield length, placed_counts[
                length
            ], per_sequence * repeats, per_sequence, sequence_id, offset
            placed_counts[length] += per_sequence * repeats
            offset += per_sequence * length
        sequence_id += repeats
