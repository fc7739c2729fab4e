"""Early stopping for boosting, based on a 10% validation split."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np

from foldwright.hashing import mix
from foldwright.models.fitted_rows import SubsetReader, drop_features
from foldwright.models.training import LabelSummary, TrainingSet
from foldwright.operators.blocks import Block, Summaries
from foldwright.operators.folds import DEFAULT_SEED

ROWS_PER_VALIDATION_ROW = 10

_RADIX_BITS = 12
_HASH_BITS = 5 * _RADIX_BITS


@dataclass(frozen=True)
class EarlyStopping:
    """Stop when none of the last ``patience`` rounds improves validation loss by more than ``tolerance``.

    Improvement is measured against the round just before that window. Applies only to training sets
    with more than ``above_rows`` rows.
    """

    above_rows: int = 10_000
    patience: int = 10
    tolerance: float = 1e-7

    def is_due(self, validation_losses: Sequence[float | None]) -> bool:
        baseline, *recent_losses = validation_losses[-1 - self.patience :]
        return (
            len(recent_losses) == self.patience
            and baseline is not None
            and min(recent_losses) >= baseline - self.tolerance
        )


class ValidationSplit(NamedTuple):
    """A split that holds out the rows whose key hash is below the limit for their class."""

    limits: np.ndarray
    fitted_labels: LabelSummary

    def holds(self, block: Block) -> np.ndarray:
        return _is_validation_row(block, self.limits)


def choose_validation(sets: Sequence[TrainingSet]) -> list[ValidationSplit]:
    """Hold out exactly 10% (rounded down) of each class, or of all rows for regression.

    Uses radix selection to avoid a sort: each scan builds a histogram of the next hash digit, which
    determines that digit of the limits. The selected rows do not depend on partitioning.
    """
    if not sets:
        return []
    readers = [training_set.reader for training_set in sets]
    holdout_sizes = np.array(
        [
            training_set.labels.class_sizes or [training_set.labels.row_count]
            for training_set in sets
        ]
    )
    holdout_sizes //= ROWS_PER_VALIDATION_ROW
    remaining = holdout_sizes.copy()
    limits = np.zeros_like(holdout_sizes)
    shift = _HASH_BITS
    while remaining.any() and (shift := shift - _RADIX_BITS) >= 0:
        count_digits = partial(_count_radix_digits, readers, limits, shift)
        # Passing `finish` reduces on the executors, so the driver receives the counts once instead of per task.
        for key, counts in (
            sets[0]
            .blocks.summarise(count_digits, finish=lambda key, total: total)
            .items()
        ):
            selected_bins = (counts.cumsum(axis=1) <= remaining[key, :, None]) & (
                remaining[key, :, None] > 0
            )
            remaining[key] -= (counts * selected_bins).sum(axis=1)
            limits[key] += selected_bins.sum(axis=1) << shift
    if sets[0].labels.class_count:
        train_sizes = (
            [training_set.labels.class_sizes for training_set in sets] - holdout_sizes
        ).tolist()
        return [
            ValidationSplit(split_limits, LabelSummary(sum(sizes), sizes))
            for split_limits, sizes in zip(limits, train_sizes)
        ]
    label_sums = sets[0].blocks.summarise(
        partial(_sum_training_labels, readers, limits)
    )
    moments = (label_sums[key].tolist() for key in range(len(sets)))
    return [
        ValidationSplit(split_limits, LabelSummary(int(size), [], total / size))
        for split_limits, (size, total) in zip(limits, moments)
    ]


def _sum_training_labels(
    readers: list[SubsetReader], limits: np.ndarray, blocks: Iterator[Block]
) -> Summaries:
    for key, block in _iter_label_blocks(readers, blocks):
        train_labels = block["labels"][~_is_validation_row(block, limits[key])]
        yield key, np.array([len(train_labels), train_labels.sum()])


def _count_radix_digits(
    readers: list[SubsetReader], limits: np.ndarray, shift: int, blocks: Iterator[Block]
) -> Summaries:
    counts = np.zeros((*limits.shape, 2**_RADIX_BITS), np.int64)
    for key, block in _iter_label_blocks(readers, blocks):
        strata = _get_strata(block, limits.shape[1])
        digits = (_draws(block) - limits[key, strata]) >> shift
        in_range = (digits >= 0) & (digits < 2**_RADIX_BITS)
        np.add.at(counts[key], (strata[in_range], digits[in_range]), 1)
    return enumerate(counts)


def _iter_label_blocks(
    readers: list[SubsetReader], blocks: Iterator[Block]
) -> Iterator[tuple[int, Block]]:
    for block in map(drop_features, blocks):
        yield from (
            (key, subset_block)
            for key, reader in enumerate(readers)
            for subset_block in reader.own([block])
        )


def _is_validation_row(block: Block, limits: np.ndarray) -> np.ndarray:
    return _draws(block) < limits[_get_strata(block, len(limits))]


def _draws(block: Block) -> np.ndarray:
    return (mix(block["keys"], DEFAULT_SEED) >> np.uint64(64 - _HASH_BITS)).astype(
        np.int64
    )


def _get_strata(block: Block, stratum_count: int) -> np.ndarray:
    return (
        block["labels"].astype(int)
        if stratum_count > 1
        else np.zeros(len(block["labels"]), int)
    )
