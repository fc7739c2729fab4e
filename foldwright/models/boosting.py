"""Distributed gradient boosting that trains any number of folds, configurations and classes together.

MLlib's boosting has no multiclass support, leaf limit or leaf regularisation, and it scans the data
once per tree level for each model. Here, rows are binned to one byte per feature and stay on the
executors. One scan aggregates the histograms for *all* unfinished trees, so a full cross-validation
takes only as many scans as its deepest model. A training set that fits in one partition needs no
histogram merge, so it completes a whole round per scan and produces the same trees. For other sets,
the executors merge the histograms, find splits and keep the state. Only the trees reach the driver.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import batched, groupby
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from foldwright.models.binning import Binning, merge_sketches, build_sketches
from foldwright.models.early_stopping import (
    EarlyStopping,
    ValidationSplit,
    choose_validation,
)
from foldwright.models.fitted_rows import SubsetReader
from foldwright.models.losses import (
    compute_derivatives,
    margins_to_predictions,
    compute_losses,
)
from foldwright.models.training import ModelSizes, TrainingSet
from foldwright.models.trees import Sapling, Tree, TreeParams
from foldwright.models.vectors import NUMBERS, ORDINALS, Packer, output_type, to_output
from foldwright.operators.blocks import (
    BLOCK_BYTES,
    Block,
    Blocks,
    StateStore,
    Summaries,
    joined,
)
from foldwright.operators.frames import create_local_table

# Tasks recompute margins from the latest trees; after this many rounds the margins are checkpointed with the rows.
ROUNDS_PER_CHECKPOINT = 12
# Approximate limit on the total size of the histograms requested in one scan.
HISTOGRAM_BYTES = 64 * 2**20

# Binning shrinks rows, so several input blocks are combined into one.
_CHUNK_BYTES = 4 * BLOCK_BYTES
# Each scan builds and merges all histograms once per block, so binned blocks are combined up to about this many rows.
_BINNED_BLOCK_ROWS = 2**15
_LOSSES_KEY = -1
_NODES_SCHEMA = """tree_no int, node_path string, split_no int, slot int, threshold double, gain double,
            row_count bigint, node_value double"""

# The trees of one boosting round: one for binary classification or regression, otherwise one per class.
Round = list[Tree]
# The fields of a partially built tree, and the nodes that need histograms next.
_Progress = tuple[dict, list[int]]


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted tree settings. Uses log loss, or squared error for regression. ``bins`` is at most 256."""

    name: str
    rate: float
    rounds: int
    shape: TreeParams
    bins: int = 255
    stopping: EarlyStopping | None = None

    def within(self, sizes: ModelSizes) -> "Boosting":
        tree_params = replace(
            self.shape, max_depth=min(self.shape.max_depth, sizes.boost_depth)
        )
        return replace(self, rounds=min(self.rounds, sizes.rounds), shape=tree_params)

    def stops_early_on(self, training_set: TrainingSet) -> bool:
        return (
            self.stopping is not None
            and training_set.labels.row_count > self.stopping.above_rows
        )


@dataclass(frozen=True)
class LearningCurve:
    """Mean losses before the first round and after each round. Validation losses are None for an empty split."""

    fitted_rows: int
    validation_rows: int
    fitted_losses: list[float] = field(default_factory=list)
    validation_losses: list[float | None] = field(default_factory=list)


@dataclass(frozen=True)
class BoostedModel:
    """A fitted gradient boosting model. ``curve`` is set only if a validation split was used for early stopping."""

    class_count: int
    base: list[float]
    rounds: list[Round]
    curve: LearningCurve | None = None

    def inputs(self, packer: Packer, output: str) -> dict[str, Column]:
        class_count = self.class_count
        base = self.base
        rounds = self.rounds

        def predict(numbers: pa.Array, ordinals: pa.Array) -> pa.Array:
            columns = np.ascontiguousarray(packer.ordinal_matrix(numbers, ordinals).T)
            margins = _add_rounds(_start(base, columns.shape[1]), rounds, columns)
            return to_output(
                margins_to_predictions(margins, class_count).T, class_count
            )

        return {output: arrow_udf(predict, output_type(class_count))(NUMBERS, ORDINALS)}

    def score(self, rows: DataFrame, output: str) -> DataFrame:
        return rows

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Return one row per node (see ``Tree.nodes``). Multiclass trees are numbered by round, then by class."""
        trees = (tree for round_trees in self.rounds for tree in round_trees)
        return create_local_table(
            spark,
            [
                (tree_no, *node)
                for tree_no, tree in enumerate(trees)
                for node in tree.nodes()
            ],
            _NODES_SCHEMA,
        )


def fit_boosting(
    sets: Sequence[TrainingSet], learners: Sequence[Boosting]
) -> list[list[BoostedModel]]:
    """Fit every learner on every training set. All learners use the largest bin count requested by any of them."""
    binnings = _fit_binnings(sets, max(learner.bins for learner in learners))
    early_stopping_indices = [
        i
        for i, training_set in enumerate(sets)
        if any(learner.stops_early_on(training_set) for learner in learners)
    ]
    validation_splits = dict(
        zip(
            early_stopping_indices,
            choose_validation([sets[i] for i in early_stopping_indices]),
        )
    )
    runs, transforms = [], []
    for set_no, (training_set, binning) in enumerate(zip(sets, binnings)):
        validation = validation_splits.get(set_no)
        runs.append(
            [
                _TrainingRun(learner, i, set_no, training_set, binning, validation)
                for i, learner in enumerate(learners)
            ]
        )
        base_margins = [margin for run in runs[-1] for margin in run.base]
        bin_partition = partial(
            _bin_blocks, set_no, training_set.reader, binning, validation, base_margins
        )
        transforms.append(
            (training_set.blocks.coalesce(training_set.partitions), bin_partition)
        )

    blocks = Blocks.derive(transforms)
    active_runs = [run for set_runs in runs for run in set_runs]
    state_store = StateStore(_advance_tree, _ScanRequest, Sapling, Tree, TreeParams)
    while active_runs := _grow_until_checkpoint(blocks, state_store, active_runs):
        blocks = _store_margins(blocks, active_runs)
    return [[run.model() for run in set_runs] for set_runs in runs]


class _ScanRequest(NamedTuple):
    """One model's inputs to a scan: the state needed to compute its margins, and what to aggregate per output."""

    set_no: int
    outputs: slice
    class_count: int
    unstored_rounds: list[Round]
    sets_rows_aside: bool
    wants_losses: bool
    saplings: dict[int, Sapling]
    holds_all_rows: bool

    def margins(self, block: Block) -> np.ndarray:
        return _add_rounds(
            block["margins"][self.outputs], self.unstored_rounds, block["bins"]
        )

    def answer(self, blocks: Sequence[Block]) -> Summaries:
        """Yield any requested losses, then each output's histograms, or its finished tree if no merge is needed."""
        block_derivatives = []
        for block in map(self._needed, blocks):
            margins, validation_mask = (
                self.margins(block),
                block["set_aside"] & self.sets_rows_aside,
            )
            block_derivatives.append(
                (
                    block,
                    validation_mask,
                    *compute_derivatives(margins, block["labels"], self.class_count),
                )
            )
            if self.wants_losses:
                yield _LOSSES_KEY, np.bincount(
                    validation_mask,
                    compute_losses(margins, block["labels"], self.class_count),
                    2,
                )

        def sum_histograms(builder: Sapling, output: int) -> np.ndarray:
            return sum(
                builder.measure(
                    block["bins"],
                    validation_mask,
                    gradients[output],
                    hessians[output],
                    block.get("twins"),
                )
                for block, validation_mask, gradients, hessians in block_derivatives
            )

        for output, builder in self.saplings.items():
            while self.holds_all_rows and builder.nodes:
                builder.grow(sum_histograms(builder, output))
            yield output, (
                sum_histograms(builder, output)
                if builder.nodes
                else _get_progress(builder)
            )

    def _needed(self, block: Block) -> Block:
        """Filter the block to the rows this request needs, where possible.

        Below the root, a single tree builds histograms from at most half of all rows, so margins
        only need to be recomputed for those.
        """
        if self.holds_all_rows or self.wants_losses or len(self.saplings) != 1:
            return block
        (builder,) = self.saplings.values()
        if not builder.tree.splits:
            return block
        row_indices = builder.asked_rows(block["bins"])
        return block | {
            name: block[name].take(row_indices, axis=-1)
            for name in ("labels", "set_aside", "bins", "margins")
        }


class _TrainingRun:
    """Training state for one learner on one training set."""

    def __init__(
        self,
        learner: Boosting,
        place: int,
        set_no: int,
        training_set: TrainingSet,
        binning: Binning,
        validation: ValidationSplit | None,
    ) -> None:
        self._learner = learner
        self._binning = binning
        self._set_no = set_no
        # Identifies the model in the state store, and stays stable as other runs finish.
        self.key = set_no, place
        self._labels = training_set.labels
        self._curve = None
        self._is_in_one_partition = training_set.partitions == 1
        if learner.stops_early_on(training_set):
            self._labels = validation.fitted_labels
            self._curve = LearningCurve(
                self._labels.row_count,
                training_set.labels.row_count - self._labels.row_count,
            )
        self.base = self._labels.base_margins
        self._outputs = slice(place * len(self.base), (place + 1) * len(self.base))
        self._rounds: list[Round] = []
        self.unstored_rounds: list[Round] = []
        self.saplings = self._plant()

    @property
    def is_finished(self) -> bool:
        return not (self.saplings or self._wants_losses)

    @property
    def _wants_losses(self) -> bool:
        """Whether losses are pending. They are summed in the scan that builds the next round's root histograms."""
        return self._curve is not None and len(self._curve.fitted_losses) == len(
            self._rounds
        )

    def _plant(self) -> list[Sapling]:
        if len(self._rounds) >= self._learner.rounds:
            return []
        return [
            Sapling(self._learner.shape, self._learner.rate, self._binning.bin_counts)
            for _ in self.base
        ]

    def request(self) -> _ScanRequest:
        model_state = (
            self._set_no,
            self._outputs,
            self._labels.class_count,
            self.unstored_rounds,
        )
        return _ScanRequest(
            *model_state,
            self._curve is not None,
            self._wants_losses,
            {},
            self._is_in_one_partition,
        )

    def advance(self, results: dict[int, np.ndarray | _Progress]) -> None:
        if _LOSSES_KEY in results:
            curve, (training_loss_sum, validation_loss_sum) = (
                self._curve,
                results.pop(_LOSSES_KEY).tolist(),
            )
            curve.fitted_losses.append(training_loss_sum / curve.fitted_rows)
            curve.validation_losses.append(
                validation_loss_sum / curve.validation_rows
                if curve.validation_rows
                else None
            )
            if (
                self._learner.stopping.is_due(curve.validation_losses)
                or not self.saplings
            ):
                self.saplings = []
                return
        for output, (tree_fields, nodes) in results.items():
            self.saplings[output].tree, self.saplings[output].nodes = (
                Tree(**tree_fields),
                nodes,
            )
        if not any(builder.nodes for builder in self.saplings):
            self._rounds.append([builder.tree for builder in self.saplings])
            self.unstored_rounds.append(self._rounds[-1])
            self.saplings = self._plant()

    def model(self) -> BoostedModel:
        rounds = [
            [tree.unbinned(self._binning) for tree in trees] for trees in self._rounds
        ]
        return BoostedModel(self._labels.class_count, self.base, rounds, self._curve)


def _fit_binnings(sets: Sequence[TrainingSet], bins: int) -> list[Binning]:
    readers = [training_set.reader for training_set in sets]

    def sketch_partition(blocks: Iterator[Block]) -> Summaries:
        for chunk in joined(blocks, _CHUNK_BYTES):
            for set_no, reader in enumerate(readers):
                yield from (
                    (set_no, build_sketches(reader.ordinal_matrix(subset).T))
                    for subset in reader.own([chunk])
                )

    # Per-task sketches are much larger than the bin edges, so merge them and compute the edges on the executors.
    binning_fields = sets[0].blocks.summarise(
        sketch_partition,
        merge_sketches,
        finish=lambda _, merged: vars(Binning.of(merged, bins)),
    )
    return [Binning(**binning_fields[set_no]) for set_no in range(len(sets))]


def _bin_blocks(
    set_no: int,
    reader: SubsetReader,
    binning: Binning,
    validation: ValidationSplit | None,
    base: list[float],
    blocks: Iterator[Block],
) -> Iterator[Block]:
    """Yield binned blocks, where ``bins`` has one row per feature and ``margins`` one per learner and output."""

    def bin_rows(block: Block) -> Block:
        return {
            "labels": block["labels"],
            "set_aside": (
                validation.holds(block)
                if validation
                else np.zeros(len(block["labels"]), bool)
            ),
            "bins": binning.apply(reader.ordinal_matrix(block).T).T,
        }

    binned_chunks = map(bin_rows, joined(reader.own(blocks), _CHUNK_BYTES))
    for chunk in joined(
        binned_chunks, min(_BINNED_BLOCK_ROWS * len(binning.inputs), _CHUNK_BYTES)
    ):
        bins = np.ascontiguousarray(chunk["bins"].T)
        margins = _start(base, len(chunk["labels"]))
        yield chunk | {
            "set_no": np.array(set_no),
            "bins": bins,
            "twins": binning.twins(bins),
            "margins": margins,
        }


def _grow_until_checkpoint(
    blocks: Blocks, ledger: StateStore, runs: list[_TrainingRun]
) -> list[_TrainingRun]:
    """Train until a checkpoint is due or all runs finish, and return the unfinished runs."""
    with blocks.cached():
        while runs := [run for run in runs if not run.is_finished]:
            if any(len(run.unstored_rounds) >= ROUNDS_PER_CHECKPOINT for run in runs):
                break
            _scan(blocks, ledger, runs)
    return runs


def _store_margins(blocks: Blocks, runs: Sequence[_TrainingRun]) -> Blocks:
    requests = [run.request() for run in runs]

    def update_margins(partition_blocks: Iterator[Block]) -> Iterator[Block]:
        for block in partition_blocks:
            for request in requests:
                if request.set_no == block["set_no"]:
                    block["margins"][request.outputs] = request.margins(block)
            yield block

    checkpointed = Blocks.derive([(blocks, update_margins)])
    for run in runs:
        run.unstored_rounds = []
    return checkpointed


def _scan(blocks: Blocks, ledger: StateStore, runs: Sequence[_TrainingRun]) -> None:
    requested_bytes = 0
    requests = {run.key: run.request() for run in runs}
    for run, request in zip(runs, requests.values()):
        for output, builder in enumerate(run.saplings):
            if builder.nodes and requested_bytes < HISTOGRAM_BYTES:
                requested_bytes += builder.histogram_bytes
                request.saplings[output] = builder.without_histograms()

    def scan_partition(partition_blocks: Iterator[Block]) -> Summaries:
        for set_no, set_blocks in groupby(
            partition_blocks, lambda block: int(block["set_no"])
        ):
            set_requests = {
                key: request
                for key, request in requests.items()
                if request.set_no == set_no
            }
            is_single_partition = any(
                request.holds_all_rows for request in set_requests.values()
            )
            for batch in (
                [list(set_blocks)] if is_single_partition else batched(set_blocks, 1)
            ):
                for key, request in set_requests.items():
                    if request.saplings or request.wants_losses:
                        yield from (
                            ((key, output), result)
                            for output, result in request.answer(batch)
                        )

    distributed_builders = {
        key: request.saplings
        for key, request in requests.items()
        if not request.holds_all_rows
    }
    results = (
        ledger.update(
            blocks, scan_partition, partial(_advance_tree, distributed_builders)
        )
        if distributed_builders
        else blocks.summarise(scan_partition)
    )
    results_by_run: dict[tuple, dict] = {}
    for (key, output), result in results.items():
        results_by_run.setdefault(key, {})[output] = result
    for run in runs:
        if run.key in results_by_run:
            run.advance(results_by_run[run.key])


def _advance_tree(
    spread: dict[tuple, dict[int, Sapling]],
    tree: tuple,
    state: tuple | None,
    found: Any,
) -> tuple:
    """Grow a tree from its merged histograms and return its new state and progress. Other results pass through."""
    key, output = tree
    if (builder := spread.get(key, {}).get(output)) is None:
        return None, found
    if state is not None:
        builder.restore(*state)
    builder.grow(found)
    return builder.state() if builder.nodes else None, _get_progress(builder)


def _get_progress(builder: Sapling) -> _Progress:
    return vars(builder.tree), builder.nodes


def _start(base: list[float], row_count: int) -> np.ndarray:
    return np.repeat(np.array(base)[:, None], row_count, axis=1)


def _add_rounds(
    start: np.ndarray, rounds: Sequence[Round], columns: np.ndarray
) -> np.ndarray:
    margins = start.copy()
    for trees in rounds:
        for margin, tree in zip(margins, trees):
            margin += tree.predict(columns)
    return margins
