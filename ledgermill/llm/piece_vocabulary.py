"""An array-backed SentencePiece BPE model for vectorised symbol and pair lookups."""

import re
import sys
from functools import lru_cache

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

SPACE_MARK = "▁"
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D
_NEIGHBOUR_BITS = 20
_NORMALIZATION_TEST_TEXT = " Ａ  ﬁ\t① "


class PieceVocabulary:
    """BPE lookup tables. ``unknown`` marks both an out-of-vocabulary character and a pair with no merge.

    ``rank`` orders the pieces by descending score, which is the merge priority; ``unknown`` ranks last.
    """

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        self.size = processor.vocab_size()
        self.unknown = processor.unk_id()
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        piece_ids = {
            processor.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in range(self.size)
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        self.of_byte = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        surfaces = {piece_id: text.encode() for text, piece_id in piece_ids.items()}
        surfaces |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self.of_byte.tolist())
        }
        self.surfaces = pa.array(
            [surfaces.get(piece_id, b"") for piece_id in range(self.size)], pa.binary()
        )

        decoded = b"".join(
            surfaces.get(piece_id, b"")
            for piece_id in processor.encode(_NORMALIZATION_TEST_TEXT)
        )
        if (
            self.unknown in self.of_byte
            or decoded != f" {_NORMALIZATION_TEST_TEXT}".encode()
        ):
            raise ValueError(
                "Lossless coding needs a model with byte fallback, a leading space and no normalisation"
            )
        if any(re.search("[^ ] ", text) for text in piece_ids):
            raise ValueError("The model's pieces must not span words")

        self.of_character = np.full(sys.maxunicode + 1, self.unknown, np.int32)
        merges = {}
        for text, piece_id in piece_ids.items():
            if len(text) == 1:
                self.of_character[ord(text)] = piece_id
            for split in range(1, len(text)):
                if text[:split] in piece_ids and text[split:] in piece_ids:
                    merges[
                        piece_ids[text[:split]] * self.size + piece_ids[text[split:]]
                    ] = piece_id
        self._merges = merges
        self._build_pair_table()
        self._neighbours = np.zeros(2**_NEIGHBOUR_BITS, bool)
        bigrams = "".join(
            {text[i : i + 2] for text in piece_ids for i in range(len(text) - 1)}
        )
        self._neighbours[_hash_adjacent_pairs(code_points(bigrams))[::2]] = True
        self.rank = np.unique(
            [-processor.get_score(piece_id) for piece_id in range(self.size)],
            return_inverse=True,
        )[1]
        self.rank[self.unknown] = self.size

    def seams(self, characters: np.ndarray) -> np.ndarray:
        """Return the boundaries that no merge can cross, because no piece contains the character bigram there.

        Bigrams are looked up by hash, so collisions cause a few boundaries to be missed.
        """
        return np.flatnonzero(~self._neighbours[_hash_adjacent_pairs(characters)]) + 1

    def merged_one(self, left: int, right: int) -> int:
        return self._merges.get(left * self.size + right, self.unknown)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each pair of piece ids, or ``unknown`` if the pair has no merge."""
        pair_keys = left * self.size + right
        slots = self._home(pair_keys)
        stored_keys = self._pairs[slots]
        pending = np.flatnonzero((stored_keys != pair_keys) & (stored_keys >= 0))
        while len(pending):
            slots[pending] += 1
            stored_keys = self._pairs[slots[pending]]
            pending = pending[(stored_keys != pair_keys[pending]) & (stored_keys >= 0)]
        return self._pieces[slots]

    def _build_pair_table(self) -> None:
        """Build a linear-probing hash table with a low load factor, so nearly every lookup takes one probe."""
        self._mask = 2 ** (len(self._merges).bit_length() + 4) - 1
        self._pairs = np.full(self._mask + len(self._merges) + 2, -1)
        self._pieces = np.full(len(self._pairs), self.unknown)
        initial_slots = self._home(np.fromiter(self._merges, np.int64)).tolist()
        for slot, (pair_key, piece_id) in zip(initial_slots, self._merges.items()):
            while self._pairs[slot] >= 0:
                slot += 1
            self._pairs[slot], self._pieces[slot] = pair_key, piece_id

    def _home(self, pair_keys: np.ndarray) -> np.ndarray:
        return (pair_keys * _HASH_MULTIPLIER >> 36) & self._mask


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _hash_adjacent_pairs(characters: np.ndarray) -> np.ndarray:
    pairs = characters[:-1].astype(np.uint64) << 32 | characters[1:]
    return pairs * _HASH_MULTIPLIER >> 64 - _NEIGHBOUR_BITS


@lru_cache(maxsize=2)
def load_vocabulary(model: bytes) -> PieceVocabulary:
    """Return the model's vocabulary, cached per worker process."""
    return PieceVocabulary(model)
