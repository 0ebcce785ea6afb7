"""SentencePiece BPE encoding with seeded merge dropout (Provilkov et al., ACL 2020), and decoding.

A priority queue holds the candidate merges of adjacent symbols, best score first and leftmost on ties. A popped merge
is skipped if a hash of the seed, the record's key, its position and its pieces falls below the dropout rate. A word's
segmentation therefore varies by position and seed, but is deterministic across reruns and partitionings.
"""

import heapq
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from ledgermill.llm.batches import (
    build_list_array,
    sizes_to_offsets,
    with_arrow_columns,
)
from ledgermill.llm.frames import text_or_empty
from ledgermill.llm.hashing import GOLDEN_GAMMA, mix64
from ledgermill.llm.piece_vocabulary import (
    PieceVocabulary,
    code_points,
    load_vocabulary,
)

# Merging needs about 80 bytes per character, so texts are processed in chunks of about this many characters.
RUN_CHARS = 2**19

_DELETED = -1
_POSITION_BITS = 6
# Words are bucketed by length for vectorised merging. Words longer than the last bucket each use their own heap.
_WORD_WIDTHS = (1, 4, 8, 12, 20, 2**_POSITION_BITS - 1)


def encode(
    documents: DataFrame,
    model_path: str,
    dropout: float = 0.1,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add each text's piece ``ids``, and ``round_trips``: whether decoding them reproduces the text.

    Without dropout the ids match SentencePiece's, except that a literal ``▁`` uses byte fallback so that it does
    not decode to a space. Null and empty text both encode to an empty list. Rows with the same key and text get the
    same ids, and a null key is treated like any other. Existing columns with the output names are replaced, and empty
    input gives an empty result. Apart from a few copies of a text and its ids, worker memory depends on ``RUN_CHARS``,
    or on the longest span in which every pair of adjacent characters occurs in some piece.
    """
    if not 0 <= dropout <= 1:
        raise ValueError(f"The dropout rate must lie between 0 and 1, not {dropout}")
    model = _broadcast_model(documents, model_path)

    def encode_batch(texts: pa.Array, keys: pa.Array) -> list[pa.Array]:
        vocabulary = load_vocabulary(model.value)
        originals = texts.to_pylist()
        ids = segment(vocabulary, originals, keys.to_numpy().view(np.uint64), dropout)
        return [
            ids,
            pa.array(
                [
                    decoded == original
                    for decoded, original in zip(
                        _decode_ids(vocabulary, ids), originals
                    )
                ]
            ),
        ]

    inputs = [text_or_empty(text), xxhash64(lit(seed), col(key).cast("string"))]
    return with_arrow_columns(
        documents, inputs, "ids array<int>, round_trips boolean", encode_batch
    )


def decode(encoded_df: DataFrame, model_path: str, ids: str = "ids") -> DataFrame:
    """Add a ``decoded`` column with the text decoded from the ids.

    A null list decodes to an empty string. Null, out-of-range and control ids are skipped, and invalid UTF-8 bytes
    become U+FFFD.
    """
    model = _broadcast_model(encoded_df, model_path)

    def decode_batch(id_lists: pa.Array) -> list[pa.Array]:
        return [
            pa.array(_decode_ids(load_vocabulary(model.value), id_lists), pa.string())
        ]

    return with_arrow_columns(encoded_df, [col(ids)], "decoded string", decode_batch)


def segment(
    vocabulary: PieceVocabulary, texts: list[str], keys: np.ndarray, dropout: float
) -> pa.ListArray:
    """Return the piece ids of each text. Chunk keys derive from text offsets, so chunking does not affect the ids."""
    chunk_records = [
        (row, *chunk)
        for row, text in enumerate(texts)
        for chunk in _split_into_chunks(vocabulary, text and f" {text}")
    ]
    row_indices, starts, chunks = map(list, zip(*chunk_records))
    chunk_keys = keys[row_indices] + np.array(starts, np.uint64) * GOLDEN_GAMMA
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(list(map(len, chunks))) // RUN_CHARS)) + 1
    )
    batches = (slice(*bounds) for bounds in pairwise([0, *split_points, len(chunks)]))
    ids = pa.concat_arrays(
        [
            _Segmentation(vocabulary, chunks[batch], chunk_keys[batch], dropout).ids()
            for batch in batches
        ]
    )
    return build_list_array(
        ids.flatten(),
        np.bincount(row_indices, pc.list_value_length(ids).to_numpy()).astype(np.int64),
    )


def _split_into_chunks(
    vocabulary: PieceVocabulary, text: str
) -> Iterator[tuple[int, str]]:
    """Yield consecutive ``(start, chunk)`` pairs, splitting the text only at boundaries that no piece can span."""
    start = 0
    for offset in range(RUN_CHARS, len(text), RUN_CHARS):
        for boundary in vocabulary.seams(
            code_points(text[offset : offset + RUN_CHARS])
        )[:1].tolist():
            yield start, text[start : offset + boundary]
            start = offset + boundary
    yield start, text[start:]


def _broadcast_model(df: DataFrame, model_path: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())


def _decode_ids(vocabulary: PieceVocabulary, id_lists: pa.ListArray) -> list[str]:
    ids = id_lists.flatten().fill_null(vocabulary.unknown).to_numpy()
    surfaces = vocabulary.surfaces.take(
        np.where((ids >= 0) & (ids < vocabulary.size), ids, vocabulary.unknown)
    )
    joined = pc.binary_join(
        build_list_array(
            surfaces, pc.list_value_length(id_lists).fill_null(0).to_numpy()
        ),
        b"",
    )
    return [
        text_bytes.removeprefix(b" ").decode(errors="replace")
        for text_bytes in joined.to_pylist()
    ]


class _Segmentation:
    """Text chunks stored as one doubly linked list of symbols, with an unmergeable separator around each chunk."""

    def __init__(
        self,
        vocabulary: PieceVocabulary,
        chunks: list[str],
        keys: np.ndarray,
        dropout: float,
    ):
        self._vocabulary = vocabulary
        self._skip_below = round(dropout * 2**32)
        parts = [*(f"\0{chunk}" for chunk in chunks), "\0"]
        self._joined = "".join(parts)
        sizes = list(map(len, parts))
        self._separators = sizes_to_offsets(sizes)[:-1]

        characters = code_points(self._joined)
        self._symbols = vocabulary.of_character[characters].astype(np.int64)
        self._symbols[self._separators] = vocabulary.unknown
        self._previous = np.arange(-1, len(characters) - 1)
        self._next = np.arange(1, len(characters) + 1)
        self._proposals = vocabulary.merged(self._symbols[:-1], self._symbols[1:])
        base_keys = (
            np.append(keys, np.uint64(0))
            - self._separators.view(np.uint64) * GOLDEN_GAMMA
        )
        self._keys = (
            np.repeat(base_keys, sizes)
            + np.arange(len(characters), dtype=np.uint64) * GOLDEN_GAMMA
        )

        # No piece spans a word start, an unknown character or a boundary from seams(), so each word between these can
        # have its own merge queue. The seams() boundaries keep words short even in scripts without spaces.
        is_space = characters == ord(" ")
        is_unknown = self._symbols == vocabulary.unknown
        is_word_end = is_space[1:] & ~is_space[:-1] | is_unknown[1:] | is_unknown[:-1]
        is_word_end[vocabulary.seams(characters) - 1] = True
        boundaries = np.flatnonzero(is_word_end) + 1
        starts = boundaries[:-1]
        widths = np.diff(boundaries)
        for previous_max_width, max_width in pairwise(_WORD_WIDTHS):
            words = np.flatnonzero(
                (widths > previous_max_width) & (widths <= max_width)
            )
            self._merge_in_step(starts[words], widths[words])
        for word in np.flatnonzero(widths > _WORD_WIDTHS[-1]):
            self._merge_long_word(starts[word], starts[word] + widths[word])

    def ids(self) -> pa.ListArray:
        """Return the piece ids of each chunk, using byte fallback for unknown characters."""
        self._symbols[self._separators] = _DELETED
        utf8 = np.frombuffer(self._joined.encode(), np.uint8)
        is_lead_byte = utf8 & 0xC0 != 0x80
        symbols = self._symbols[np.cumsum(is_lead_byte) - 1]
        token_offsets = np.flatnonzero(
            is_lead_byte & (symbols != _DELETED) | (symbols == self._vocabulary.unknown)
        )
        ids = symbols[token_offsets].astype(np.int32)
        fallback_indices = np.flatnonzero(ids == self._vocabulary.unknown)
        ids[fallback_indices] = self._vocabulary.of_byte[
            utf8[token_offsets[fallback_indices]]
        ]
        return build_list_array(
            ids,
            np.diff(
                np.searchsorted(
                    token_offsets, np.flatnonzero(is_lead_byte)[self._separators]
                )
            ),
        )

    def _merge_in_step(self, starts: np.ndarray, widths: np.ndarray) -> None:
        """Apply merges to many words at once, using column w of a matrix as the priority queue of word w.

        Each entry packs a merge's rank and its 1-based offset in the word. Row 0 receives the entries of the symbol
        before the word, which never merges with it.
        """
        priority = (self._vocabulary.rank << _POSITION_BITS).astype(np.int32)
        sentinel = priority[self._vocabulary.unknown]
        num_words = len(starts)
        offsets = np.arange(widths.max(initial=0) + 1)[:, None]
        bases = starts - 1
        queues = priority[
            self._proposals[bases + np.minimum(offsets, widths)]
        ] | offsets.astype(np.int32)
        entries = queues.reshape(-1)
        while len(words := np.flatnonzero((best := queues.min(axis=0)) < sentinel)):
            offset = (best[words] & (2**_POSITION_BITS - 1)).astype(np.int64)
            entries[offset * num_words + words] = sentinel
            pos = bases[words] + offset
            accepted = np.flatnonzero(~self._is_skipped(pos))
            words, pos = words[accepted], pos[accepted]
            base = bases[words]
            entries[(self._next[pos] - base) * num_words + words] = sentinel
            for left, right in self._merge(pos):
                self._proposals[left] = pieces = self._vocabulary.merged(
                    self._symbols[left], self._symbols[right]
                )
                offset = np.maximum(left - base, 0)
                entries[offset * num_words + words] = priority[pieces] | offset

    def _merge_long_word(self, start: int, end: int) -> None:
        vocabulary = self._vocabulary
        candidates = zip(range(start, end), self._proposals[start:end].tolist())
        heap = sorted(
            (vocabulary.rank.item(piece), pos, piece) for pos, piece in candidates
        )
        with np.errstate(over="ignore"):
            while heap and heap[0][2] != vocabulary.unknown:
                _, pos, piece = heapq.heappop(heap)
                if (
                    self._symbols[pos] == _DELETED
                    or self._proposals[pos] != piece
                    or self._is_skipped(pos)
                ):
                    continue
                for left, right in self._merge(pos):
                    piece = vocabulary.merged_one(
                        self._symbols.item(left), self._symbols.item(right)
                    )
                    self._proposals[left] = piece
                    heapq.heappush(
                        heap, (vocabulary.rank.item(piece), int(left), piece)
                    )

    def _is_skipped(self, pos: np.ndarray | int) -> np.ndarray:
        candidate = self._proposals[pos] << 32 | self._symbols[pos]
        return (
            mix64(self._keys[pos] ^ candidate.view(np.uint64)) >> 32 < self._skip_below
        )

    def _merge(self, pos: np.ndarray | int) -> tuple[tuple, tuple]:
        """Merge the symbols at ``pos`` with their right neighbours, and return the two new adjacent pairs."""
        right = self._next[pos]
        successor = self._next[right]
        self._symbols[pos], self._symbols[right] = self._proposals[pos], _DELETED
        self._next[pos], self._previous[successor] = successor, pos
        return (self._previous[pos], pos), (pos, successor)
