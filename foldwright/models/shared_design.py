"""Compute the aggregates for every fold's linear models from one compact copy of the rows.

A solver scans the same rows around a hundred times, so they are preprocessed once. Imputation and
scaling are linear, so they are applied to a fold's weights and aggregates instead of its rows.
Identical columns are deduplicated, categorical columns with low joint cardinality share one code,
and slots that are active in exactly the same rows are sent as a single weight.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from foldwright.models.fitted_rows import SubsetReader
from foldwright.models.linear_solver import (
    ScanFunction,
    Objective,
    Request,
    head_capacity,
)
from foldwright.models.losses import compute_derivatives, compute_losses
from foldwright.models.vectors import Packer
from foldwright.operators.blocks import Block, Blocks, Merge, Summaries, joined

# Below this many cells, job startup overhead dominates the scan time.
LEAST_CELLS = 2**22

# Folds share centres only if every mean is within this many standard deviations, which bounds cancellation error.
_MAX_CENTRE_OFFSET = 100
_BLOCK_ROWS = 2**14
_BLOCK_BYTES = 2**25
# Looking up one slot's weight costs about as much as reading the codes of this many rows.
_ROWS_PER_LINK = 3
_STORAGE_DTYPES = "int8", "int32", "float64"


@contextmanager
def prepare_compact_scans(
    blocks: Blocks, objectives: Sequence[Objective], counted: dict[int, np.ndarray]
) -> Iterator[ScanFunction | None]:
    """Yield a scan function over a cached, compact copy of the rows.

    Yields None if the dataset is too small, the numeric features exceed the capacity of the
    preconditioner head, or the folds' scaling differs too much.
    """
    design = SharedDesign(
        {objective.reader.number: objective.reader for objective in objectives}
    )
    cell_count = design.column_count * max(
        objective.labels.row_count for objective in objectives
    )
    fits_head = all(
        obj.reader.packer.number_count <= head_capacity(obj.labels.output_count)
        for obj in objectives
    )
    if cell_count < LEAST_CELLS or not fits_head or not design.is_sound:
        yield None
        return
    slot_groups = {
        subset: _Twins.of(reader.packer, *counted[subset])
        for subset, reader in design.readers.items()
    }
    compact_blocks = Blocks.derive(
        [
            (
                blocks,
                partial(
                    design.pack,
                    {subset: groups.places for subset, groups in slot_groups.items()},
                ),
            )
        ]
    )

    def scan(
        requests: dict[int, Request], merge: Merge, finalise: Callable | None
    ) -> dict:
        deduplicated = {
            key: slot_groups[request.reader.number].shortened(request)
            for key, request in requests.items()
        }
        result_bytes = sum(request.answer_bytes for request in deduplicated.values())
        results = compact_blocks.summarise(
            partial(design.measure, deduplicated), merge, result_bytes, finalise
        )
        return {
            key: slot_groups[requests[key].reader.number].restored(sums)
            for key, sums in results.items()
        }

    with compact_blocks.cached():
        yield scan


class _Twins(NamedTuple):
    """Groups of duplicate slots that share a weight: each group's first slot, each slot's group, and the group sizes."""

    firsts: np.ndarray
    places: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(
        cls, packer: Packer, row_counts: np.ndarray, checksums: np.ndarray
    ) -> "_Twins":
        canonical_slots = np.arange(packer.width + 1)
        used_slots = np.flatnonzero(row_counts)
        unique = np.unique_all(checksums[used_slots])
        canonical_slots[used_slots] = used_slots[unique.indices[unique.inverse_indices]]
        unused_slots = packer.number_count + np.flatnonzero(
            row_counts[packer.number_count :] == 0
        )
        canonical_slots[unused_slots] = unused_slots[:1]
        return cls(*np.unique(canonical_slots, return_inverse=True, return_counts=True))

    def shortened(self, request: Request) -> Request:
        head = None if request.head is None else request.head.take(self.firsts)
        return request._replace(
            weights=request.weights.take(self.firsts, axis=1), head=head
        )

    def restored(self, sums: list[np.ndarray]) -> list[np.ndarray]:
        return [
            sums[0],
            *(
                (group_sums / self.sizes).take(self.places, axis=1)
                for group_sums in sums[1:3]
            ),
            *sums[3:],
        ]


@dataclass(frozen=True)
class SharedDesign:
    """Packs and aggregates rows shared by several training subsets. ``readers`` is keyed by subset number.

    Each numeric feature has two *terms*: its centred value, which is 0 when missing, and a missing-value indicator.
    A block stores the deduplicated terms in one matrix per dtype, and ``terms`` holds the index of each.
    ``codes`` has one row per group of categorical columns, and ``groups`` holds each group's column and code counts.
    ``links`` holds the code of each (column, code) pair, and ``slots`` holds that pair's slot in each subset.
    """

    readers: dict[int, SubsetReader]

    @property
    def column_count(self) -> int:
        return len(self._first.fill) + len(self._first.slot_counts)

    @property
    def is_sound(self) -> bool:
        def is_compatible(packer: Packer) -> bool:
            with np.errstate(all="ignore"):
                mean_offsets = (
                    np.abs(packer.mean - np.nan_to_num(self._first.mean))
                    / packer.deviation
                )
            is_close = np.isfinite(packer.deviation) & (
                mean_offsets <= _MAX_CENTRE_OFFSET
            )
            has_same_columns = np.array_equal(
                packer.slot_counts > 0, self._first.slot_counts > 0
            )
            return has_same_columns and is_close[~np.isnan(packer.fill)].all()

        return all(is_compatible(reader.packer) for reader in self.readers.values())

    def pack(
        self, places: dict[int, np.ndarray], blocks: Iterator[Block]
    ) -> Iterator[Block]:
        """Encode blocks in the compact format. For each subset, ``places`` maps slots to request weight indices."""
        for block in joined(
            blocks, min(8 * _BLOCK_ROWS * (3 + self.column_count), _BLOCK_BYTES)
        ):
            slots = np.array(
                [
                    places[subset].take(reader.slots(block).T)
                    for subset, reader in self.readers.items()
                ]
            )
            numeric = _pack_numeric_features(
                block["numbers"], np.nan_to_num(self._first.mean)
            )
            yield {
                "labels": block["labels"],
                "fitted_in": block["fitted_in"],
            } | numeric | _pack_categorical_features(slots)

    def measure(
        self, requests: dict[int, Request], blocks: Iterator[Block]
    ) -> Summaries:
        """Compute the sums for each request with rows in these blocks, in the layout used by ``Request.add``."""
        accumulators = [
            _ModelAccumulator(request, list(self.readers).index(request.reader.number))
            for request in requests.values()
        ]
        splits = np.cumsum([len(request.weights) for request in requests.values()])[:-1]
        for block in blocks:
            matrices = [
                block[dtype].astype(float, copy=False) for dtype in _STORAGE_DTYPES
            ]
            bounds = np.cumsum(list(map(len, matrices)))
            block = block | {
                name: block[name].astype(np.intp)
                for name in ("codes", "links", "slots")
            }
            weights = np.vstack(
                [acc.term_weights(block, bounds[-1]) for acc in accumulators]
            )
            with np.errstate(all="ignore"):
                margins = sum(map(np.matmul, np.hsplit(weights, bounds[:-1]), matrices))
            gradients = np.vstack(
                [
                    acc.add_rows(block, part)
                    for acc, part in zip(accumulators, np.split(margins, splits))
                ]
            )
            term_gradients = np.vstack(
                [*(matrix @ gradients.T for matrix in matrices), gradients.sum(axis=1)]
            ).T
            for acc, part in zip(accumulators, np.split(term_gradients, splits)):
                acc.add_slopes(block, part)
        return [
            (key, acc.sums) for key, acc in zip(requests, accumulators) if acc.has_rows
        ]

    @property
    def _first(self) -> Packer:
        return next(iter(self.readers.values())).packer


class _ModelAccumulator:
    """Accumulates one request's sums within a task. ``place`` is its subset's index in each block's ``slots``."""

    def __init__(self, request: Request, place: int) -> None:
        self.sums = list(map(np.zeros, request.shapes))
        self.has_rows = False
        self._request = request
        self._place = place
        self._weights = np.ascontiguousarray(request.weights)
        packer = request.reader.packer
        self._kept = np.flatnonzero(~np.isnan(packer.fill))
        self._fill, self._mean, self._deviation = np.array(
            [packer.fill, packer.mean, packer.deviation]
        )[:, self._kept]
        self._unscaled = self._weights[:, : len(self._kept)] / self._deviation
        self._dense_slots = np.append(np.arange(len(self._kept)), -1)

    def term_weights(self, block: Block, term_count: int) -> np.ndarray:
        terms = block["terms"][:, self._kept].ravel()
        centred_fill = self._fill - block["centres"][self._kept]
        return np.array(
            [
                np.bincount(terms, np.append(w, w * centred_fill), term_count)
                for w in self._unscaled
            ],
            float,
        )

    def add_rows(self, block: Block, margins: np.ndarray) -> np.ndarray:
        """Accumulate a block's sums given the margins of its numeric terms, and return per-row gradients.

        The gradients of the numeric features and the intercept are accumulated by ``add_slopes``.
        """
        request, codes, links, slots = (
            self._request,
            block["codes"],
            block["links"],
            block["slots"][self._place],
        )
        rows = np.flatnonzero(block["fitted_in"] >> request.reader.number & 1)
        gradients = np.zeros_like(margins)
        if not len(rows):
            return gradients
        self.has_rows, codes, labels = (
            True,
            codes.take(rows, axis=1),
            block["labels"].take(rows),
        )
        intercepts = (
            self._unscaled @ (block["centres"][self._kept] - self._mean)
            + self._weights[:, -1]
        )
        margins = margins.take(rows, axis=1) + intercepts[:, None]
        for margin, weights in zip(margins, self._weights):
            margin += np.bincount(links, weights.take(slots)).take(codes).sum(axis=0)

        def scatter_add(amounts: np.ndarray, sums: np.ndarray) -> None:
            for output_sums, row_values in zip(sums, amounts):
                code_sums = np.bincount(
                    codes.ravel(),
                    np.tile(row_values, len(codes)),
                    block["groups"][:, 1].sum(),
                )
                np.add.at(output_sums, slots, code_sums.take(links))

        row_weights = request.row_weights(labels)
        subset_gradients, curvatures = (
            row_weights * part
            for part in compute_derivatives(margins, labels, request.class_count)
        )
        self.sums[0] += np.sum(
            row_weights * compute_losses(margins, labels, request.class_count)
        )
        scatter_add(subset_gradients, self.sums[1])
        if request.head is not None:
            scatter_add(curvatures, self.sums[2])
            self._add_products(
                block,
                rows,
                _HeadPlaces(request.head.take(slots), block["groups"], codes),
                curvatures,
            )
        gradients[:, rows] = subset_gradients
        return gradients

    def add_slopes(self, block: Block, term_gradients: np.ndarray) -> None:
        self.sums[1][:, self._dense_slots] += self._by_number(block, term_gradients)

    def _add_products(
        self,
        block: Block,
        rows: np.ndarray,
        indicators: "_HeadPlaces",
        curvatures: np.ndarray,
    ) -> None:
        terms = np.vstack(
            [
                *(block[dtype].take(rows, axis=1) for dtype in _STORAGE_DTYPES),
                np.ones(len(rows)),
            ]
        )
        head_indices = self._request.head[self._dense_slots]
        for diagonal, hessian, curvature in zip(self.sums[2], self.sums[3], curvatures):
            weighted = terms * np.sqrt(curvature)
            numeric_hessian = self._by_number(
                block, self._by_number(block, weighted @ weighted.T).T
            )
            diagonal[self._dense_slots] += numeric_hessian.diagonal()
            hessian[np.ix_(head_indices, head_indices)] += numeric_hessian
            cross_terms = indicators.half_of_pairs(curvature, len(hessian))
            term_sums = np.array(
                [indicators.sums(term * curvature, len(hessian)) for term in terms]
            )
            cross_terms[:, head_indices] += self._by_number(block, term_sums.T)
            hessian += cross_terms + cross_terms.T
            hessian[0] = hessian[:, 0] = 0

    def _by_number(self, block: Block, term_sums: np.ndarray) -> np.ndarray:
        """Convert per-term sums (constant term last) to sums for each standardised feature and the intercept."""
        centres, (value_terms, missing_terms) = (
            block["centres"][self._kept],
            block["terms"][:, self._kept],
        )
        totals = term_sums[:, -1:]
        unscaled = (
            term_sums[:, value_terms]
            + term_sums[:, missing_terms] * (self._fill - centres)
            + totals * (centres - self._mean)
        )
        return np.hstack([unscaled / self._deviation, totals])


class _HeadPlaces:
    """The preconditioner head indices active in a set of rows. Rare slots share an index, so few codes are needed."""

    def __init__(
        self, link_head_indices: np.ndarray, groups: np.ndarray, codes: np.ndarray
    ) -> None:
        self._codes = []
        links = [np.zeros(0, int)]
        head_indices = [np.zeros(0, int)]
        column_counts = Counter()
        code_offset = merged_offset = 0
        for group_indices, shape, group_codes in zip(
            np.split(link_head_indices, groups.prod(axis=1).cumsum()), groups, codes
        ):
            code_to_head = group_indices.reshape(shape).astype(np.intp)
            merged_codes = reduce(_factorize_pairs, code_to_head, 0)
            merged_to_head = code_to_head.take(
                _representative_indices(merged_codes), axis=1
            )
            row_codes, cardinality = (
                merged_codes.take(group_codes - code_offset),
                merged_to_head.shape[1],
            )
            self._codes.append((row_codes, cardinality))
            links += [merged_offset + np.arange(cardinality)] * len(merged_to_head)
            head_indices.append(merged_to_head.ravel())
            column_counts.update(
                column.take(row_codes).tobytes() for column in merged_to_head
            )
            code_offset = code_offset + len(merged_codes)
            merged_offset = merged_offset + cardinality
        self._links = np.concatenate(links)
        self._places = np.concatenate(head_indices)
        self._columns = [
            (np.frombuffer(column, np.intp), copies)
            for column, copies in column_counts.items()
        ]

    def sums(self, amounts: np.ndarray, size: int) -> np.ndarray:
        code_sums = np.concatenate(
            [
                [],
                *(
                    np.bincount(codes, amounts, cardinality)
                    for codes, cardinality in self._codes
                ),
            ]
        )
        return np.bincount(self._places, code_sums.take(self._links), size)

    def half_of_pairs(self, amounts: np.ndarray, size: int) -> np.ndarray:
        """Return ``H`` such that ``H + H.T`` is the co-occurrence matrix of head indices, weighted by ``amounts``."""
        half = np.zeros((size, size))
        for i, (column, copies) in enumerate(self._columns):
            half[np.diag_indices(size)] += (
                np.bincount(column, amounts, size) * copies**2 / 2
            )
            row_offsets = column * size
            for other_column, other_copies in self._columns[:i]:
                np.add.at(
                    half.ravel(),
                    row_offsets + other_column,
                    (copies * other_copies * amounts).view(np.float64),
                )
        return half


def _pack_numeric_features(numbers: np.ndarray, means: np.ndarray) -> Block:
    """Centre, downcast and deduplicate numeric columns. Integer columns get an integer centre to fit a narrow dtype."""
    columns = np.ascontiguousarray(numbers.T)
    is_integer = ((columns == np.rint(columns)) | np.isnan(columns)).all(axis=1)
    centres = np.where(is_integer, np.rint(means), means)
    with np.errstate(all="ignore"):
        centred = columns - centres[:, None]
    is_missing = ~np.isfinite(centred)
    centred[is_missing] = 0
    max_abs = np.where(is_integer, np.abs(centred).max(axis=1), np.inf)
    dtype_ids = np.append(
        np.searchsorted(
            [np.iinfo(dtype).max for dtype in _STORAGE_DTYPES[:-1]], max_abs
        ),
        np.zeros(len(is_missing), int),
    )

    distinct = [{} for _ in _STORAGE_DTYPES]
    indices = []
    for dtype_id, term in zip(dtype_ids, [*centred, *is_missing]):
        indices.append(
            distinct[dtype_id].setdefault(
                term.astype(_STORAGE_DTYPES[dtype_id]).tobytes(),
                len(distinct[dtype_id]),
            )
        )
    terms = np.cumsum([0, *map(len, distinct)])[dtype_ids] + np.array(indices, int)
    matrices = {
        dtype: np.frombuffer(b"".join(buffers), dtype).reshape(-1, len(numbers))
        for dtype, buffers in zip(_STORAGE_DTYPES, distinct)
    }
    return matrices | {"centres": centres, "terms": terms.reshape(2, -1)}


def _pack_categorical_features(slots: np.ndarray) -> Block:
    """Group and dictionary-encode categorical columns. ``slots`` has shape (subsets, columns, rows)."""
    subset_count, _, row_count = slots.shape
    codes = []
    groups = []
    links = [np.zeros(0, int)]
    link_slots = [np.zeros((subset_count, 0), int)]
    offset = 0
    for columns, group_codes in _group_columns(
        [reduce(_factorize_pairs, column + 1, 0) for column in slots.swapaxes(0, 1)]
    ):
        representatives = _representative_indices(group_codes)
        codes.append(offset + group_codes)
        groups.append((len(columns), len(representatives)))
        links += [offset + np.arange(len(representatives))] * len(columns)
        link_slots += [
            slots[:, column].take(representatives, axis=1) for column in columns
        ]
        offset += len(representatives)
    arrays = (
        np.array(codes, int).reshape(-1, row_count),
        np.concatenate(links),
        np.hstack(link_slots),
    )
    downcast = (
        array.astype(np.min_scalar_type(-1 - array.max(initial=0))) for array in arrays
    )
    return dict(
        zip(("codes", "links", "slots"), downcast),
        groups=np.array(groups, int).reshape(-1, 2),
    )


def _group_columns(codes: Sequence[np.ndarray]) -> list[tuple[list[int], np.ndarray]]:
    """Greedily group columns and return each group's column indices and joint codes.

    A column joins a group if the reads saved outweigh the cost of the extra links.
    """
    cardinalities = [column_codes.max() + 1 for column_codes in codes]
    groups = []
    for column in np.argsort(cardinalities, kind="stable"):
        for i, (members, group_codes) in reversed(list(enumerate(groups))[-2:]):
            joint_codes = _factorize_pairs(group_codes, codes[column])
            extra_links = (
                (joint_codes.max() + 1) * (len(members) + 1)
                - (group_codes.max() + 1) * len(members)
                - cardinalities[column]
            )
            if extra_links * _ROWS_PER_LINK < len(group_codes):
                groups[i] = [*members, column], joint_codes
                break
        else:
            groups.append(([column], codes[column]))
    return groups


def _factorize_pairs(first: np.ndarray | int, second: np.ndarray) -> np.ndarray:
    """Assign a zero-based code to each distinct pair of non-negative integers."""
    return (
        pa.array(first * (second.max() + 1) + second)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )


def _representative_indices(codes: np.ndarray) -> np.ndarray:
    """Return the index of one occurrence of each code."""
    indices = np.empty(codes.max() + 1, np.intp)
    indices[codes] = np.arange(len(codes))
    return indices
