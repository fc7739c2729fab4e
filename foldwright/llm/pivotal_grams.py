"""Pivotal prefix filter (Deng, Li and Feng, 2014) for bigrams and an edit distance of one.

Bigrams are ordered by ascending frequency, and a word's three rarest form its *prefix*. Two non-overlapping
prefix grams are its *pivots*. A single edit changes at most one pivot, so for two words one edit apart, the
word whose prefix ends earlier in the ordering has a pivot in the other's prefix, at most one position away.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldwright.hashing import mix
from foldwright.llm.arrays import Ragged, lengths_to_offsets, concat_ranges

# Number of hash classes for counting bigrams, regardless of alphabet. Collisions cause no false negatives.
GRAM_CLASSES = 2**16
GRAM_LENGTH = 2
PIVOTS = 2
PREFIX_GRAMS = 3
MIN_WORD_LENGTH = PREFIX_GRAMS + GRAM_LENGTH - 1

_CODE_POINT_BITS = 21
_POSITION_BITS = 31


class Prefixes(NamedTuple):
    """Each word's prefix gram positions, their pivot flags, and the sort key of its last prefix gram."""

    positions: Ragged
    is_pivot: np.ndarray
    ends: np.ndarray


def gram_classes(words: pa.Array) -> Ragged:
    """Return the hash class of every bigram in each word, in order. Words must not be empty."""
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
    code_points = np.frombuffer(
        "".join(words.to_pylist()).encode("utf-32-le"), "<u4"
    ).astype(np.int64)
    starts = concat_ranges(lengths_to_offsets(lengths)[:-1], lengths - 1)
    classes = mix(
        code_points[starts] << _CODE_POINT_BITS | code_points[starts + 1]
    ) % np.uint64(GRAM_CLASSES)
    return Ragged(classes.astype(np.int64), lengths_to_offsets(lengths - 1))


class GramOrder:
    """Global ordering of bigrams by frequency, then hash class, then position."""

    def __init__(self, counts: np.ndarray) -> None:
        self._counts = counts
        self._ranks = np.argsort(np.argsort(counts, kind="stable"))

    def prefixes(self, words: pa.Array) -> Prefixes:
        grams = gram_classes(words)
        starts = grams.offsets[:-1, None]
        keys = self._ranks[grams.values] << _POSITION_BITS | concat_ranges(
            np.zeros_like(grams.lengths), grams.lengths
        )
        leading_indices = starts + np.minimum(
            np.arange(PREFIX_GRAMS + 1), grams.lengths[:, None] - 1
        )
        rarest_keys = keys[np.lexsort((keys, grams.owners()))[leading_indices]]
        positions = rarest_keys % 2**_POSITION_BITS
        positions[:, :-1].sort()
        is_pivot = choose_pivots(
            positions[:, :-1], self._counts[grams.values[starts + positions[:, :-1]]]
        )

        # In a run like "aaa", an insertion can shift the last prefix gram by one, so include that position too.
        mask = np.ones(positions.shape, bool)
        mask[:, -1] = rarest_keys[:, -1] == rarest_keys[:, -2] + 1
        is_pivot = np.pad(is_pivot, [(0, 0), (0, 1)])
        return Prefixes(
            Ragged(positions[mask], lengths_to_offsets(mask.sum(axis=1))),
            is_pivot[mask],
            rarest_keys[:, -2],
        )


def choose_pivots(positions: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return a mask of the ``PIVOTS`` disjoint grams with the minimum total weight in each row.

    Positions must be ascending within each row. In the dynamic programming table, ``min_weight[k, n]``
    is the minimum weight of ``k`` disjoint grams among a row's first ``n``.
    """
    rows = np.arange(len(positions))
    num_grams = positions.shape[1]
    disjoint_before = (
        positions[:, None, :] + GRAM_LENGTH <= positions[:, :, None]
    ).sum(axis=2)
    min_weight = np.full((PIVOTS + 1, num_grams + 1, len(rows)), np.inf)
    min_weight[0] = 0
    for count in range(1, PIVOTS + 1):
        for gram in range(num_grams):
            weight_with_gram = (
                weights[:, gram] + min_weight[count - 1, disjoint_before[:, gram], rows]
            )
            min_weight[count, gram + 1] = np.minimum(
                min_weight[count, gram], weight_with_gram
            )

    is_pivot = np.zeros(positions.shape, bool)
    num_candidates = np.full(len(rows), num_grams)
    for count in range(PIVOTS, 0, -1):
        last_pivot = (
            min_weight[count] == min_weight[count, num_candidates, rows]
        ).argmax(axis=0) - 1
        is_pivot[rows, last_pivot] = True
        num_candidates = disjoint_before[rows, last_pivot]
    return is_pivot
