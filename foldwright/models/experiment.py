"""Preprocess a dataset once and reuse it for all cross-validation runs and refits."""

import math
from collections.abc import Callable, Mapping, Sequence
from copy import copy
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame

from foldwright.concurrency import map_concurrently, run_concurrently
from foldwright.errors import ModellingError, summarise
from foldwright.functions.sql import array, quote, struct
from foldwright.models.catalog import Learner
from foldwright.models.coefficient_tables import CoefficientTables
from foldwright.models.fitted_rows import pack_fitted_rows
from foldwright.models.fitting import FitResult, FittedModel, fit_all, score_rows
from foldwright.models.forests import ForestModel
from foldwright.models.linear import Logistic
from foldwright.models.preprocessing import Gathered, Inputs, Preprocessor
from foldwright.models.training import LabelSummary, TrainingSet, partition_count
from foldwright.operators.folds import DEFAULT_SEED, assign_folds
from foldwright.operators.frames import aggregate, project, with_columns
from foldwright.operators.metrics import predict_class
from foldwright.schema import FOLD, LABEL, ROW, SPLIT, TRAIN, row_key
from foldwright.workspace import materialize

# Sentinel for the fit on all training rows, used where fits are keyed by their held-out fold.
NO_FOLD = -1


@dataclass(frozen=True)
class _TrainingSubset:
    """The training rows with one of ``fold_count`` folds held out, or all of them if ``fold_count`` is 0.

    ``_fold`` is a mixed-radix number with one slice digit per seed; ``place_value`` selects the digit.
    """

    fold_count: int = 0
    held_out: int = 0
    place_value: int = 1

    @property
    def fold(self) -> str:
        return (
            f"int({FOLD} DIV {self.place_value} % {self.fold_count})"
            if self.fold_count
            else FOLD
        )

    @property
    def fitted(self) -> str:
        return (
            f"{self.fold} != {self.held_out}"
            if self.fold_count
            else f"{FOLD} IS NOT NULL"
        )

    @property
    def scored(self) -> str:
        return (
            f"{self.fold} = {self.held_out}" if self.fold_count else f"{FOLD} IS NULL"
        )


@dataclass(frozen=True)
class Scores:
    """Materialized scores with ``_split``, ``_row``, ``_label``, ``_fold`` and one column per learner.

    A failed fit leaves nulls in its column and records the reason in ``errors``. A fit that did not converge
    is still used, but is listed in ``warnings``. ``steps`` holds each fit's iteration or round count.
    """

    table: DataFrame
    seconds: dict[str, float]
    errors: dict[str, str]
    warnings: dict[str, str]
    steps: dict[str, list[int | None]]


@dataclass(frozen=True)
class Predictor:
    """Named models, their preprocessor and the SQL that combines them. Supports streaming and can be saved."""

    preprocessor: Preprocessor
    models: dict[str, FittedModel]
    combined: str

    @property
    def regroups_rows(self) -> bool:
        """Whether scoring regroups rows, in which case a stream can only be scored per micro-batch."""
        return any(
            isinstance(model, ForestModel) and model.is_large
            for model in self.models.values()
        )

    def transform(
        self, rows: DataFrame, output: str, *passthrough_columns: str
    ) -> DataFrame:
        """Return the row key, the passthrough columns and the models' combined output."""
        encoded_df = self.preprocessor.transform(rows, *passthrough_columns)
        scored_df = score_rows(encoded_df, self.preprocessor.packer(), self.models)
        return project(
            scored_df, [*row_key(rows), *passthrough_columns], {output: self.combined}
        )


def prediction(output: str, class_count: int) -> str:
    """Return SQL for the regression estimate or the most probable class, with ties going to the first class."""
    if class_count > 2:
        return f"int(array_position({output}, array_max({output})) - 1)"
    return predict_class(output) if class_count else output


class Experiment:
    """A dataset with labelled ``train`` rows for fitting and all other splits for prediction.

    ``fold_counts`` lists the cross-validations to prepare. Rows are randomly assigned to
    ``lcm(*fold_counts)`` slices, so all runs share one shuffle and one set of preprocessing scans,
    while each fold's statistics still come only from its own training rows. An existing ``_fold``
    column is preserved. ``class_count`` is 0 for regression.

    ``other_seeds`` maps additional seeds to their fold counts. Their cross-validations are available
    through ``with_seed`` and share the scans, the vocabulary and the stored rows.

    Rows are checkpointed unless a ``store`` is given. A store that preserves the input bucketing avoids
    shuffling them at all. Set ``refit_with_folds`` when the final model is known in advance, so that
    cross-validation also fits on all training rows in the same scans.
    """

    def __init__(
        self,
        dataset: Gathered,
        class_count: int,
        fold_counts: Sequence[int] = (),
        seed: int = DEFAULT_SEED,
        *,
        for_new_rows: bool = False,
        other_seeds: Mapping[int, Sequence[int]] | None = None,
        store: Callable[[DataFrame], DataFrame] | None = None,
        refit_with_folds: bool = False,
    ) -> None:
        if other_seeds and FOLD in dataset.rows.columns:
            raise ValueError(
                "A table that brings its own folds cannot be dealt by further seeds"
            )
        self.class_count = class_count
        self._spark = dataset.rows.sparkSession
        self._cores = self._spark.sparkContext.defaultParallelism
        self._refit_with_folds = refit_with_folds
        self._seed = seed
        self._folds: dict[tuple[int, int], list[_TrainingSubset]] = {}
        slice_counts: dict[int, int] = {}
        for fold_seed, counts in {**(other_seeds or {}), seed: fold_counts}.items():
            place_value = math.prod(slice_counts.values())
            for count in sorted(counts):
                self._folds[fold_seed, count] = [
                    _TrainingSubset(count, fold, place_value) for fold in range(count)
                ]
            if counts:
                slice_counts[fold_seed] = math.lcm(*counts)
        self._subsets = [
            _TrainingSubset(),
            *(subset for folds in self._folds.values() for subset in folds),
        ]
        self._out_of_fold: dict[tuple[int, int], Scores] = {}
        self._refits: dict[Learner, FitResult] = {}

        dataset = replace(
            dataset,
            rows=(store or materialize)(self._with_slices(dataset.rows, slice_counts)),
        )
        conditions = [subset.fitted for subset in self._subsets]
        self._preprocessor, self._labels, row_count = run_concurrently(
            self._spark,
            lambda: Preprocessor.fit(
                dataset, conditions, known_gaps_only=not for_new_rows
            ),
            lambda: summarise_labels(dataset.rows, class_count, conditions),
            dataset.rows.count,
        )
        rows = self._preprocessor.look_up(dataset)
        if store is None:
            # A deterministic row order makes floating-point sums bitwise reproducible.
            repartitioned_df = rows.repartition(
                partition_count(row_count, dataset.inputs.width, self._cores),
                SPLIT,
                ROW,
            )
            self._rows = materialize(repartitioned_df.sortWithinPartitions(SPLIT, ROW))
        else:
            self._rows = store(rows)
        num_partitions = partition_count(
            self.labelled_rows, dataset.inputs.width, self._cores
        )
        self._blocks = pack_fitted_rows(
            self._rows.where(f"{SPLIT} = '{TRAIN}'").coalesce(num_partitions),
            conditions,
        )

    @property
    def inputs(self) -> Inputs:
        return self._preprocessor.inputs

    @property
    def labelled_rows(self) -> int:
        return self._labels[0].row_count

    def with_seed(self, seed: int) -> "Experiment":
        """Return a shallow copy that uses the folds of another configured seed. Triggers no computation."""
        experiment = copy(self)
        experiment._seed = seed
        return experiment

    def out_of_fold(self, learners: Sequence[Learner], fold_count: int) -> Scores:
        """Score every training row with models fitted on the other folds, reusing cached scores if available."""
        key = self._seed, fold_count
        cached_scores = self._out_of_fold.get(key)
        if cached_scores is None or any(
            learner.name not in cached_scores.seconds for learner in learners
        ):
            fits = self._fit(
                learners,
                self._folds[key] + [_TrainingSubset()] * self._refit_with_folds,
            )
            if self._refit_with_folds:
                self._refits |= {
                    learner: fits[-1][learner.name] for learner in learners
                }
            self._out_of_fold[key] = self._score_all(
                self._folds[key], fits[:fold_count]
            )
        return self._out_of_fold[key]

    def refit(self, learners: Sequence[Learner]) -> Scores:
        """Score the prediction rows with models fitted on all training rows."""
        return self._score_all([_TrainingSubset()], [self._refitted(learners)])

    def predictor(self, *learners: Learner) -> Predictor:
        """Return a reusable predictor fitted on all training rows, with the first successful model as its output.

        Raises ``ModellingError`` only if every fit fails. The experiment must be created with ``for_new_rows``.
        """
        fits = self._refitted(learners)
        models = {
            learner.name: fits[learner.name].model
            for learner in learners
            if fits[learner.name].model
        }
        if not models:
            raise ModellingError(
                f"refitting failed: {summarise({name: fit.error for name, fit in fits.items()})}"
            )
        return Predictor(self._preprocessor, models, quote(next(iter(models))))

    def coefficients(
        self, learners: Sequence[Logistic], fold_count: int = 0
    ) -> tuple[CoefficientTables, dict[int, dict[str, FitResult]]]:
        """Fit binary models on all training rows and per fold, if any. Return coefficient tables and fit results."""
        subsets = {NO_FOLD: _TrainingSubset()} | dict(
            enumerate(self._folds[self._seed, fold_count] if fold_count else ())
        )
        fits = dict(zip(subsets, self._fit(learners, list(subsets.values()))))
        fold_by_subset = {
            self._subsets.index(subset): fold for fold, subset in subsets.items()
        }
        solutions = {
            (name, index): fit.solution
            for index in fold_by_subset
            for name, fit in fits[fold_by_subset[index]].items()
            if fit.model
        }
        return CoefficientTables.of(self._preprocessor, fold_by_subset, solutions), fits

    def _with_slices(
        self, rows: DataFrame, slice_counts: Mapping[int, int]
    ) -> DataFrame:
        """Assign ``_fold`` using only keys and labels, so wide rows are shuffled at most once across all seeds."""
        usable_df = rows.where(f"{SPLIT} != '{TRAIN}' OR {LABEL} IS NOT NULL")
        if FOLD in usable_df.columns or not slice_counts:
            return with_columns(
                usable_df,
                {
                    FOLD: f"if({SPLIT} = '{TRAIN}', {FOLD if FOLD in usable_df.columns else 0}, NULL)"
                },
            )
        keys_df = project(
            usable_df.where(f"{SPLIT} = '{TRAIN}'"),
            [SPLIT, ROW, LABEL],
            {"_digits": "0"},
        )
        for seed, count in reversed(slice_counts.items()):
            assigned_df, _ = assign_folds(
                keys_df, count, seed=seed, stratified=self.class_count > 0
            )
            keys_df = project(
                assigned_df,
                [SPLIT, ROW, LABEL],
                {"_digits": f"_digits * {count} + {FOLD}"},
            )
        return usable_df.join(
            project(keys_df, [SPLIT, ROW], {FOLD: "_digits"}), [SPLIT, ROW], "left"
        )

    def _fit(
        self, learners: Sequence[Learner], subsets: Sequence[_TrainingSubset]
    ) -> list[dict[str, FitResult]]:
        subset_indices = map(self._subsets.index, subsets)
        cores = max(self._cores // len(subsets), 1)
        training_sets = [
            TrainingSet(
                self._blocks,
                self._preprocessor.reader(index),
                self._labels[index],
                cores,
            )
            for index in subset_indices
        ]
        return fit_all(training_sets, learners)

    def _refitted(self, learners: Sequence[Learner]) -> dict[str, FitResult]:
        if all(learner in self._refits for learner in learners):
            return {learner.name: self._refits[learner] for learner in learners}
        return self._fit(learners, [_TrainingSubset()])[0]

    def _score_all(
        self,
        subsets: Sequence[_TrainingSubset],
        fits: Sequence[Mapping[str, FitResult]],
    ) -> Scores:
        scored_dfs = map_concurrently(
            self._spark, lambda pair: self._score(*pair), zip(subsets, fits)
        )
        seconds = {
            name: max(fold_fits[name].seconds for fold_fits in fits) for name in fits[0]
        }
        steps = {
            name: [fold_fits[name].steps for fold_fits in fits] for name in fits[0]
        }
        errors = {
            name: fit.error
            for fold_fits in fits
            for name, fit in fold_fits.items()
            if fit.error
        }
        warnings = {
            name: fit.warning
            for fold_fits in fits
            for name, fit in fold_fits.items()
            if fit.warning
        }
        return Scores(
            reduce(DataFrame.unionByName, scored_dfs), seconds, errors, warnings, steps
        )

    def _score(
        self, subset: _TrainingSubset, fits: Mapping[str, FitResult]
    ) -> DataFrame:
        subset_index = self._subsets.index(subset)
        models = {name: fit.model for name, fit in fits.items() if fit.model}
        encoded_df = self._preprocessor.encode(
            self._rows.where(subset.scored), subset_index
        )
        null_expr = (
            f"CAST(NULL AS {'ARRAY<DOUBLE>' if self.class_count > 2 else 'DOUBLE'})"
        )
        output_exprs = {
            name: quote(name) if name in models else null_expr for name in fits
        }
        scored_df = score_rows(
            encoded_df, self._preprocessor.packer(subset_index), models
        )
        return materialize(
            project(scored_df, [SPLIT, ROW, LABEL], {FOLD: subset.fold} | output_exprs)
        )


def summarise_labels(
    rows: DataFrame, class_count: int, subsets: Sequence[str]
) -> list[LabelSummary]:
    """Compute the label summary for each subset in a single scan."""
    if class_count:
        counts_df = aggregate(
            rows, [LABEL], {"sizes": array(f"count_if({subset})" for subset in subsets)}
        )
        counts_by_class = dict(counts_df.collect())
        sizes_by_subset = zip(
            *(
                counts_by_class.get(label, [0] * len(subsets))
                for label in range(class_count)
            )
        )
        return [
            LabelSummary(sum(class_sizes), list(class_sizes))
            for class_sizes in sizes_by_subset
        ]
    stat_exprs = [
        struct(
            {
                name: f"{name}({LABEL}) FILTER (WHERE {subset})"
                for name in ("count", "avg", "stddev_pop")
            }
        )
        for subset in subsets
    ]
    return [
        LabelSummary(size, [], mean, stddev)
        for size, mean, stddev in rows.selectExpr(*stat_exprs).first()
    ]
