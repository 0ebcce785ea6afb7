"""Tokenize documents with a ``tokenizers`` vocabulary and split them into pieces that fit a training sequence."""

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from ledgermill.llm.batches import prepare_workers, slices
from ledgermill.llm.frames import text_or_empty

ID_BYTES = 4
CACHE_BYTES = 160 * 2**20
_ENTRY_OVERHEAD_BYTES = 130
_WORDS_PER_CALL = 256
_WORD_DELIMITER = b" \x01 "
_TOKENIZER_TEST_TEXT = "It's  a\tsmall\nprobe, (No. 42) \r\nCafé!".encode()


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document and split it into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (packed little-endian unsigned 32-bit integers).

    ``end_id`` is appended to every document, so null or empty text yields one token. Only documents longer than
    ``capacity`` are split, into full pieces and a remainder. Each row is treated as a separate document, regardless of
    its ID. Other columns are ignored, and empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError(f"The capacity must be positive, not {capacity}")
    spark = documents.sparkSession
    prepare_workers(spark)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    end_id_bytes = end_id.to_bytes(ID_BYTES, "little")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _load_encoder(definition.value)
        for batch in slices(batches, "text"):
            pieces = []
            for row_index, ids in enumerate(encoder.encode(batch["text"])):
                ids += end_id_bytes
                for piece_index, start in enumerate(
                    range(0, len(ids) // ID_BYTES, capacity)
                ):
                    piece_ids = ids[start * ID_BYTES : (start + capacity) * ID_BYTES]
                    pieces.append(
                        (
                            row_index,
                            piece_index,
                            start,
                            len(piece_ids) // ID_BYTES,
                            piece_ids,
                        )
                    )
            row_index, *columns = map(
                pa.array,
                zip(*pieces),
                (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()),
            )
            yield pa.record_batch(
                [batch["doc_id"].take(row_index), *columns], names=schema.names
            )

    texts = documents.select("doc_id", text_or_empty("text").alias("text"))
    schema = StructType(
        [
            texts.schema[0],
            *StructType.fromDDL("piece int, start long, length long, ids binary"),
        ]
    )
    return texts.mapInArrow(tokenize_batches, schema)


class _CachingEncoder:
    """Tokenizer wrapper that caches token IDs per word.

    If the tokenizer discards whitespace, a text's IDs are the concatenation of its words' IDs, and most words repeat.
    The cache fills up to ``CACHE_BYTES`` with no eviction, which is sufficient because frequent words appear early.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._goes_by_word = self._ids(_TOKENIZER_TEST_TEXT) == b"".join(
            map(self._ids, _TOKENIZER_TEST_TEXT.split())
        )
        self._divider_ids = np.frombuffer(self._ids(_WORD_DELIMITER), np.uint32)
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self._goes_by_word:
            return list(map(self._ids, texts.cast(pa.binary()).to_pylist()))
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().cast(pa.binary()).dictionary_encode()
        ids = pa.array(
            self._look_up(words.dictionary.to_numpy(zero_copy_only=False).tolist()),
            pa.binary(),
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids.take(words.indices)), b""
        ).to_pylist()

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        word_ids = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(word_ids) if ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            batch_indices = cache_misses[start : start + _WORDS_PER_CALL]
            for index, ids in zip(
                batch_indices,
                self._ids_of_each([words[index] for index in batch_indices]),
            ):
                word_ids[index] = ids
                if self._known_bytes < CACHE_BYTES:
                    self._known[words[index]] = ids
                    self._known_bytes += (
                        len(words[index]) + len(ids) + _ENTRY_OVERHEAD_BYTES
                    )
        return word_ids

    def _ids_of_each(self, words: list[bytes]) -> list[bytes]:
        """Encode all words in one call for speed, falling back to per-word calls if any contains the delimiter ID."""
        joined_ids = self._ids(_WORD_DELIMITER.join(words) + _WORD_DELIMITER)
        end_offsets = (
            np.flatnonzero(
                np.isin(np.frombuffer(joined_ids, np.uint32), self._divider_ids)
            )
            * ID_BYTES
        )
        if len(end_offsets) != len(words):
            return list(map(self._ids, words))
        return [
            joined_ids[prev_end + ID_BYTES : end]
            for prev_end, end in pairwise([-ID_BYTES, *end_offsets.tolist()])
        ]

    def _ids(self, text: bytes) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return array("I", encoding.ids).tobytes()


@lru_cache(maxsize=1)
def _load_encoder(definition: str) -> _CachingEncoder:
    return _CachingEncoder(definition)
