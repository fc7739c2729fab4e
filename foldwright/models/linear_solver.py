"""Train multiple L2-regularised linear models using shared data scans.

Each scan aggregates the loss and gradient of every unfinished model, regardless of its fold, penalty
or sample weights, so a full cross-validation needs only as many Spark jobs as its slowest fit.

Derived numeric features and frequent categories are strongly correlated, so plain gradient descent
would need thousands of scans. A few scans therefore also aggregate second derivatives for a
preconditioner: the full Hessian for a bounded set of features (the *head*), and only the diagonal
for the long *tail* of rarer categories.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from foldwright.hashing import mix
from foldwright.models.fitted_rows import SubsetReader
from foldwright.models.losses import compute_derivatives, compute_losses
from foldwright.models.quasi_newton import EvaluationResult, dot, minimise
from foldwright.models.training import LabelSummary
from foldwright.models.vectors import Design, Packer, as_lists
from foldwright.operators.blocks import BLOCK_BYTES, Block, Merge, Summaries, joined

HEAD_SLOTS = 384
MAX_HEAD_NUMERIC_FEATURES = 1024
# Approximate limit on the total number of entries in a model's head Hessians (one per output).
HEAD_CELLS = 2**22
# Driver memory budget for the weights and L-BFGS history of the models that share scans.
# A model that exceeds the budget on its own uses a shorter history.
SOLVER_BYTES = 2**30
LBFGS_HISTORY_SIZE = 24

# Schema of a solution: one row per slot that is active in the training data, with a weight per output.
WEIGHTS_SCHEMA = "slot bigint, row_count bigint, weights array<double>"

# Damp the tail updates: a row has several active tail slots, and each would otherwise correct its full error.
_TAIL_DAMPING = 2
_MIN_CURVATURE = 1e-9
_MIN_HISTORY_SIZE = 3
_WORKING_VECTORS = 8
# One scatter-add costs about as much as this many multiply-adds in a dense matrix product.
_DENSE_SPEEDUP = 80
# Use larger blocks for Hessian scans, since every block fills and adds full matrices regardless of its row count.
_HESSIAN_BLOCK_BYTES = 2 * BLOCK_BYTES

# Scans all rows to compute each request's aggregates, then finalises them like ``Blocks.summarise``.
ScanFunction = Callable[[dict[int, "Request"], Merge, Callable | None], dict]
# Takes the objectives and each subset's slot counts and checksums, and provides a faster scan function if available.
ScanFactory = Callable[
    [Sequence["Objective"], dict[int, np.ndarray]],
    AbstractContextManager[ScanFunction | None],
]


@dataclass(frozen=True)
class Objective:
    """The total class-weighted loss plus an L2 penalty of half the sum of squared coefficients.

    The intercept is not penalised. A regression target has a single class weight.
    """

    reader: SubsetReader
    labels: LabelSummary
    class_weights: Sequence[float]
    tolerance: float
    max_iterations: int

    @property
    def size(self) -> int:
        """The number of coefficients, including intercepts."""
        return (self.reader.packer.width + 1) * self.labels.output_count

    @property
    def outputs(self) -> np.ndarray:
        """The indices of the outputs to fit, excluding classes with no rows."""
        return (
            np.flatnonzero(self.labels.class_sizes)
            if self.labels.class_count > 2
            else np.zeros(1, int)
        )


class Solution(NamedTuple):
    """A fitted model. ``weights`` has one row per output: each slot's coefficient, then the intercept.

    ``row_counts`` holds the number of training rows in which each slot is active. Numeric features
    and the intercept count as active in every row.
    """

    weights: np.ndarray
    row_counts: np.ndarray
    iterations: int
    converged: bool

    def table(self, spark: SparkSession) -> DataFrame:
        used = np.flatnonzero(self.row_counts)
        columns = {
            "slot": used,
            "row_count": self.row_counts[used],
            "weights": as_lists(self.weights.T[used]),
        }
        return spark.createDataFrame(pa.table(columns), WEIGHTS_SCHEMA)


def solve(
    summarise: Callable[..., dict],
    objectives: Sequence[Objective],
    scan_factory: ScanFactory | None = None,
) -> list[Solution]:
    """Minimise each objective over its training subset. ``summarise`` scans the blocks like ``Blocks.summarise``."""
    max_size = max(objective.size for objective in objectives)
    batch_size = max(
        1, SOLVER_BYTES // (8 * max_size * (2 * LBFGS_HISTORY_SIZE + _WORKING_VECTORS))
    )
    return [
        solution
        for batch in batched(objectives, batch_size)
        for solution in _solve_batch(summarise, batch, scan_factory)
    ]


def head_capacity(output_count: int) -> int:
    """Return the head's size limit, which applies separately to numeric features and indicators."""
    return math.isqrt(HEAD_CELLS // output_count) // 2


def invert_head_hessians(matrices: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """Invert the head Hessians after adding the penalties to the diagonal. Index 0 is not part of the head."""
    inverses = np.linalg.inv(matrices + np.diag(penalties + _MIN_CURVATURE))
    inverses[:, 0, 0] = 0
    return inverses


def tail_factors(curvatures: np.ndarray) -> np.ndarray:
    """Return the damped diagonal preconditioner that scales tail gradients into steps."""
    return 1 / (_TAIL_DAMPING * curvatures + 1)


def centre_across_classes(values: np.ndarray) -> np.ndarray:
    """Subtract the mean across classes, since shifting all class margins equally does not change predictions."""
    return values - values.mean(axis=0) if len(values) > 1 else values


def _solve_batch(
    summarise: Callable,
    objectives: Sequence[Objective],
    scan_factory: ScanFactory | None,
) -> list[Solution]:
    slot_stats = _count_slots(
        summarise,
        {objective.reader.number: objective.reader for objective in objectives},
    )
    runs = [
        _TrainingRun(objective, *slot_stats[objective.reader.number])
        for objective in objectives
    ]
    with (
        scan_factory(objectives, slot_stats) if scan_factory else nullcontext()
    ) as fast_scan:
        while requests := {
            key: run.request() for key, run in enumerate(runs) if run.solution is None
        }:
            scan, result_bytes = _Scan(requests), sum(
                request.answer_bytes for request in requests.values()
            )
            finalise = (
                scan.invert
                if any(request.head is not None for request in requests.values())
                else None
            )
            results = (
                fast_scan(requests, _add_elementwise, finalise)
                if fast_scan
                else summarise(scan.measure, _add_elementwise, result_bytes, finalise)
            )
            for key, sums in results.items():
                runs[key].advance(*sums)
    return [run.solution for run in runs]


def _count_slots(
    summarise: Callable[..., dict], readers: dict[int, SubsetReader]
) -> dict[int, np.ndarray]:
    """For each subset, count the rows in which each indicator is active and compute a checksum of their keys."""

    def count(blocks: Iterator[Block]) -> Summaries:
        sums = {
            subset: np.zeros((2, reader.packer.width), np.int64)
            for subset, reader in readers.items()
        }
        for block in blocks:
            for subset, reader in readers.items():
                for subset_block in reader.own([block]):
                    slots = reader.design(subset_block).slots
                    np.add.at(sums[subset][0], slots.ravel(), 1)
                    np.add.at(
                        sums[subset][1],
                        slots.ravel(),
                        mix(subset_block["keys"]).view(np.int64).repeat(slots.shape[1]),
                    )
        return sums.items()

    return summarise(
        count, task_bytes=sum(16 * reader.packer.width for reader in readers.values())
    )


class Request(NamedTuple):
    """The inputs a task needs to evaluate one model. ``head`` is set only when second derivatives are required."""

    reader: SubsetReader
    class_count: int
    class_weights: np.ndarray
    weights: np.ndarray
    head: np.ndarray | None

    @classmethod
    def of(
        cls, objective: Objective, weights: np.ndarray, head: np.ndarray | None
    ) -> "Request":
        # Column-major order keeps each slot's weights contiguous, so one lookup fetches them for all outputs.
        by_slot = np.asfortranarray(weights)
        return cls(
            objective.reader,
            objective.labels.class_count,
            np.array(objective.class_weights),
            by_slot,
            head,
        )

    @property
    def shapes(self) -> list[tuple]:
        """The shapes of the aggregates: loss, gradient and, if requested, the Hessian diagonal and head Hessians."""
        if self.head is None:
            return [(), self.weights.shape]
        size = self.head.max() + 1
        return [
            (),
            self.weights.shape,
            self.weights.shape,
            (len(self.weights), size, size),
        ]

    @property
    def answer_bytes(self) -> int:
        return 8 * sum(map(math.prod, self.shapes))

    def row_weights(self, labels: np.ndarray) -> np.ndarray:
        return (
            self.class_weights[labels.astype(int)]
            if self.class_count
            else self.class_weights
        )

    def add(self, design: Design, labels: np.ndarray, sums: list[np.ndarray]) -> None:
        margins = (
            self.weights[:, : design.numbers.shape[1]] @ design.numbers.T
            + self.weights[:, -1:]
        )
        margins += self.weights.T.take(design.slots.T, axis=0).sum(axis=0).T
        row_weights = self.row_weights(labels)
        gradients, curvatures = (
            row_weights * deriv
            for deriv in compute_derivatives(margins, labels, self.class_count)
        )
        sums[0] += np.sum(
            row_weights * compute_losses(margins, labels, self.class_count)
        )
        _scatter_add(gradients, design.numbers, design.slots, sums[1])
        if self.head is not None:
            _scatter_add(curvatures, design.numbers**2, design.slots, sums[2])
            indicator_count = design.slots.shape[1]
            input_count = design.numbers.shape[1] + design.slots.shape[1]
            is_sparse = _DENSE_SPEEDUP * indicator_count * input_count < sums[3][0].size
            (_accumulate_sparse_hessian if is_sparse else _add_dense_products)(
                design, self.head, curvatures, sums[3]
            )


@dataclass(frozen=True)
class _Scan:
    requests: dict[int, Request]

    def measure(self, blocks: Iterator[Block]) -> Summaries:
        sums = {
            key: list(map(np.zeros, request.shapes))
            for key, request in self.requests.items()
        }
        keys_by_subset = [
            list(keys)
            for _, keys in groupby(
                self.requests, lambda key: self.requests[key].reader.number
            )
        ]
        if any(request.head is not None for request in self.requests.values()):
            blocks = joined(blocks, _HESSIAN_BLOCK_BYTES)
        for block in blocks:
            for keys in keys_by_subset:
                reader = self.requests[keys[0]].reader
                for subset_block in reader.own([block]):
                    design = reader.design(subset_block)
                    for key in keys:
                        self.requests[key].add(
                            design, subset_block["labels"], sums[key]
                        )
        return sums.items()

    def invert(self, key: int, sums: list[np.ndarray]) -> list[np.ndarray]:
        """Replace the head Hessians with their regularised inverses."""
        if (head := self.requests[key].head) is None:
            return sums
        return [
            *sums[:3],
            invert_head_hessians(
                sums[3], np.bincount(head[:-1], minlength=head.max() + 1)
            ),
        ]


def _add_elementwise(
    first: list[np.ndarray], second: list[np.ndarray]
) -> list[np.ndarray]:
    return list(map(np.add, first, second))


def _scatter_add(
    amounts: np.ndarray, numbers: np.ndarray, slots: np.ndarray, sums: np.ndarray
) -> None:
    """Add each row's feature values, weighted by ``amounts``, to the per-feature ``sums`` in place."""
    sums[:, : numbers.shape[1]] += amounts @ numbers
    sums[:, -1] += amounts.sum(axis=1)
    # Unpickled arrays propagate a copy of their dtype, which sends ``add.at`` down a much slower path.
    # The view restores the built-in dtype.
    for output_sums, output_amounts in zip(sums, amounts.view(np.float64)):
        np.add.at(output_sums, slots.ravel(), output_amounts.repeat(slots.shape[1]))


def _accumulate_sparse_hessian(
    design: Design, head: np.ndarray, curvatures: np.ndarray, matrices: np.ndarray
) -> None:
    """Accumulate the head Hessians using only each row's active features."""
    size = matrices.shape[1]
    numeric_indices = np.append(head[: design.numbers.shape[1]], head[-1])
    numeric_values = np.vstack([design.numbers.T, np.ones(len(design.numbers))])[
        numeric_indices > 0
    ]
    numeric_indices = numeric_indices[numeric_indices > 0]
    indicator_indices = head.take(design.slots.T).astype(np.intp)
    for hessian, curvature in zip(matrices, curvatures):
        weighted = numeric_values * curvature
        cross_terms = np.zeros((size, size))
        hessian[np.ix_(numeric_indices, numeric_indices)] += weighted @ numeric_values.T
        for column, column_indices in enumerate(indicator_indices):
            cross_terms[np.diag_indices(size)] += (
                np.bincount(column_indices, curvature, size) / 2
            )
            for numeric_index, weighted_values in zip(numeric_indices, weighted):
                cross_terms[numeric_index] += np.bincount(
                    column_indices, weighted_values, size
                )
            for previous_indices in indicator_indices[:column]:
                np.add.at(
                    cross_terms.ravel(),
                    previous_indices * size + column_indices,
                    curvature.view(np.float64),
                )
        hessian += cross_terms + cross_terms.T


def _add_dense_products(
    design: Design, head: np.ndarray, curvatures: np.ndarray, matrices: np.ndarray
) -> None:
    features = _gather_head_features(design, head, matrices.shape[1])
    for hessian, curvature in zip(matrices, curvatures):
        weighted = features * np.sqrt(curvature)[:, None]
        hessian += weighted.T @ weighted


def _gather_head_features(design: Design, head: np.ndarray, size: int) -> np.ndarray:
    features = np.zeros((len(design.numbers), size))
    numeric_indices = head[: design.numbers.shape[1]]
    features[:, numeric_indices[numeric_indices > 0]] = design.numbers[
        :, numeric_indices > 0
    ]
    features[:, head[-1]] = 1
    np.add.at(
        features.ravel(),
        (head[design.slots] + size * np.arange(len(features))[:, None]).ravel(),
        1.0,
    )
    return features


def _choose_head(
    packer: Packer, row_counts: np.ndarray, twins: np.ndarray, output_count: int
) -> np.ndarray:
    """Map each weight to a 1-based head index. Unused slots and numeric features over capacity map to 0.

    ``twins`` maps each slot to the first slot that is active in exactly the same rows. These duplicate
    features get equal weights, so they share an index. The rarer slots of a column also share one:
    increasing all of a column's weights while decreasing the intercept leaves predictions unchanged,
    and the shared index lets the head Hessian capture the low curvature in that direction.
    """
    capacity = head_capacity(output_count)
    numeric_slots = np.arange(
        min(packer.number_count, MAX_HEAD_NUMERIC_FEATURES, capacity)
    )
    frequencies = np.bincount(twins, row_counts, packer.width)
    top_slots = np.argsort(-frequencies, kind="stable")[
        : min(HEAD_SLOTS, capacity, np.count_nonzero(frequencies))
    ]
    column_ids = np.repeat(
        np.arange(1 + len(packer.slot_counts)),
        [packer.number_count, *packer.slot_counts],
    )[twins]
    feature_ids = 1 + len(packer.slot_counts) + np.append(twins, packer.width)
    groups = np.where(
        np.isin(twins, np.append(numeric_slots, top_slots)),
        feature_ids[:-1],
        column_ids * (row_counts > 0),
    )
    return np.unique(np.append(groups, [feature_ids[-1], 0]), return_inverse=True)[1][
        :-1
    ].astype(np.int32)


class _TrainingRun:
    """The optimisation state of a single model."""

    def __init__(
        self, objective: Objective, slot_row_counts: np.ndarray, checksums: np.ndarray
    ) -> None:
        self.solution: Solution | None = None
        packer = objective.reader.packer
        labels = objective.labels
        self._objective = objective
        self._row_counts = np.append(slot_row_counts, labels.row_count)
        self._row_counts[: packer.number_count] = labels.row_count
        distinct = np.unique_all(
            np.where(slot_row_counts > 0, checksums, np.arange(packer.width))
        )
        self._twin_counts = np.append(distinct.counts[distinct.inverse_indices], 1)
        self._head = _choose_head(
            packer,
            slot_row_counts,
            distinct.indices[distinct.inverse_indices],
            labels.output_count,
        )
        lacks_dedicated_index = (self._head == 0) | (
            np.bincount(self._head)[self._head] > self._twin_counts
        )
        self._in_tail = lacks_dedicated_index & (self._row_counts > 0)
        self._penalty = np.append(np.ones(packer.width), 0)
        initial_weights = np.column_stack(
            [np.zeros((labels.output_count, packer.width)), labels.base_margins]
        )
        is_exact = labels.output_count == 1 and not self._in_tail.any()
        history_size = min(
            max(
                (SOLVER_BYTES // initial_weights.nbytes - _WORKING_VECTORS) // 2,
                _MIN_HISTORY_SIZE,
            ),
            LBFGS_HISTORY_SIZE,
        )
        self._descent = minimise(
            initial_weights,
            objective.tolerance,
            objective.max_iterations,
            history_size,
            is_exact,
        )
        self._probe = next(self._descent)

    def request(self) -> Request:
        return Request.of(
            self._objective,
            self._probe.point,
            self._head if self._probe.wants_curvature else None,
        )

    def advance(
        self, loss: np.ndarray, gradient: np.ndarray, *curvature: np.ndarray
    ) -> None:
        penalised = self._penalty * self._probe.point
        if not np.isfinite(loss):
            raise ArithmeticError("the loss overflows")
        precondition = self._preconditioner(*curvature) if curvature else None
        try:
            evaluation = EvaluationResult(
                loss + dot(penalised, penalised) / 2, gradient + penalised, precondition
            )
            self._probe = self._descent.send(evaluation)
        except StopIteration as stop:
            self.solution = Solution(
                stop.value.point,
                self._row_counts,
                stop.value.iterations,
                stop.value.converged,
            )

    def _preconditioner(
        self, own: np.ndarray, inverses: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        head = self._head
        outputs = self._objective.outputs
        inverses, factors = inverses[outputs], self._in_tail * tail_factors(
            self._twin_counts * own[outputs]
        )

        def precondition(gradient: np.ndarray) -> np.ndarray:
            centred_gradient = centre_across_classes(gradient[outputs])
            result = np.zeros_like(gradient)
            head_step = np.einsum(
                "oij,oj->oi",
                inverses,
                [np.bincount(head, row) for row in centred_gradient],
            )
            result[outputs] = centre_across_classes(
                head_step.take(head, axis=1) + factors * centred_gradient
            )
            return result

        return precondition
