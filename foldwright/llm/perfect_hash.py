"""Minimal perfect hashing with cascading bit arrays, using about four bits per key (Limasset et al., 2017)."""

import numpy as np

from foldwright.hashing import mix
from foldwright.llm.arrays import lengths_to_offsets

_BITS_PER_KEY = 2


class PerfectHash:
    """Maps ``n`` distinct 64-bit keys one-to-one onto ``0 .. n - 1``, with expected constant-time lookup.

    Each level sets the bits that exactly one key hashes to and passes colliding keys to the next level.
    A key's slot is the rank of its bit: the number of set bits before it. Unknown keys map to -1 or an
    arbitrary slot, so callers must store a key or fingerprint in each slot to verify the match.
    """

    def __init__(self, level_sizes: np.ndarray, words: np.ndarray) -> None:
        self._level_sizes = level_sizes
        self._words = words
        self._marks_before = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        if len(np.unique(keys)) != len(keys):
            raise ValueError("A perfect hash needs distinct keys")
        levels = []
        while len(keys):
            num_bits = 64 * (_BITS_PER_KEY * len(keys) // 64 + 1)
            positions = _hash_to_slots(keys, len(levels), num_bits)
            is_unique = np.bincount(positions, minlength=num_bits) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[positions]]
        return cls(
            np.array(list(map(len, levels)), "<u8"),
            np.concatenate([np.zeros(0, "<u8"), *levels]),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "PerfectHash":
        values = np.frombuffer(data, "<u8")
        return cls(*np.split(values[1:], [int(values[0])]))

    def to_bytes(self) -> bytes:
        return (
            len(self._level_sizes).to_bytes(8, "little")
            + self._level_sizes.tobytes()
            + self._words.tobytes()
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        word_offset = 0
        for level, size in enumerate(self._level_sizes.tolist()):
            if not len(pending):
                break
            positions = _hash_to_slots(keys[pending], level, 64 * size)
            word_indices = word_offset + (positions >> 6)
            masks = np.uint64(1) << (positions & 63).astype(np.uint64)
            words = self._words[word_indices]
            is_set = (words & masks) != 0
            ranks = self._marks_before[word_indices] + np.bitwise_count(
                words & (masks - np.uint64(1))
            )
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
            word_offset = word_offset + size
        return slots


def _hash_to_slots(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    return (mix(keys, level + 1) % np.uint64(num_bits)).astype(np.int64)
