"""Tokenise batches of text into words, terms and shingles, represented as 64-bit hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldwright.hashing import GOLDEN_RATIO, mix
from foldwright.llm.arrays import Ragged, hash_spans, lengths_to_offsets, concat_ranges

_SPACE = ord(" ")
_LOWERCASE_TABLE = bytes(range(256)).lower()
_WHITESPACE_TO_SPACE = bytes(
    _SPACE if 0x09 <= byte <= 0x0D else byte for byte in _LOWERCASE_TABLE
)
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else _SPACE for byte in _LOWERCASE_TABLE
)

# UTF-8 ranges for spaces, punctuation, symbols and emoji: (lead byte, min second byte, max second byte, length).
_SYMBOL_BLOCKS = (
    (0xC2, 0x80, 0xBF, 2),
    (0xE2, 0x80, 0xAF, 3),
    (0xE3, 0x80, 0x80, 3),
    (0xF0, 0x9F, 0x9F, 4),
)


class Words(NamedTuple):
    """Tokens stored as byte spans of ``data``; ``offsets`` delimits the tokens of each text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self, prefix_bytes: int | None = None) -> Ragged:
        lengths = (
            self.lengths
            if prefix_bytes is None
            else np.minimum(self.lengths, prefix_bytes)
        )
        return Ragged(hash_spans(self.data, self.starts, lengths), self.offsets)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, lowercasing ASCII letters only."""
    return _split_on_spaces(_translate_bytes(texts, _WHITESPACE_TO_SPACE))


def split_terms(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric tokens in any script."""
    text = _translate_bytes(pc.utf8_lower(texts), _PUNCTUATION_TO_SPACE)
    for lead_byte, low, high, length in _SYMBOL_BLOCKS:
        positions = np.flatnonzero(text.values == lead_byte)
        second_bytes = text.values[positions + 1]
        text.values[
            positions[(low <= second_bytes) & (second_bytes <= high), None]
            + np.arange(length)
        ] = _SPACE
    return _split_on_spaces(text)


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> Ragged:
    """Return the sorted, distinct hashes of each text's shingles (n-grams of ``shingle_size`` words).

    A text with fewer words produces a single shingle, and a text with no words produces none.
    """
    word_hashes = split_words(texts).hashes()
    starts = word_hashes.offsets[:-1] + shingle_size * np.arange(word_hashes.row_count)
    padded_hashes = np.zeros(
        len(word_hashes.values) + shingle_size * (word_hashes.row_count + 1), np.uint64
    )
    padded_hashes[concat_ranges(starts, word_hashes.lengths)] = word_hashes.values
    rolling_hashes = np.zeros(len(padded_hashes) - shingle_size, np.uint64)
    for shift in range(shingle_size):
        rolling_hashes *= GOLDEN_RATIO
        rolling_hashes += padded_hashes[shift : shift + len(rolling_hashes)]
    counts = np.maximum(word_hashes.lengths - shingle_size + 1, word_hashes.lengths > 0)
    return Ragged(
        mix(rolling_hashes[concat_ranges(starts, counts)]), lengths_to_offsets(counts)
    ).distinct()[0]


def _translate_bytes(texts: pa.Array, table: bytes) -> Ragged:
    terminated = Ragged.of_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    return Ragged(
        np.frombuffer(bytearray(terminated.values).translate(table), np.uint8),
        terminated.offsets,
    )


def _split_on_spaces(text: Ragged) -> Words:
    boundaries = np.flatnonzero(np.diff(text.values != _SPACE, prepend=False))
    starts = boundaries[0::2].copy()
    return Words(
        text.values,
        starts,
        boundaries[1::2] - starts,
        np.searchsorted(starts, text.offsets),
    )
