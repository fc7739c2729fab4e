"""Stacking with a logistic regression meta-model over the predicted probabilities of ensemble members."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame

from foldwright.errors import ModellingError
from foldwright.functions.numbers import finite_or_null
from foldwright.functions.sql import array, literal, quote, total
from foldwright.models.experiment import summarise_labels
from foldwright.models.fitted_rows import SubsetReader, pack_fitted_rows
from foldwright.models.fitting import fit_all
from foldwright.models.linear import Logistic
from foldwright.models.scaling import NumericScale
from foldwright.models.training import TrainingSet
from foldwright.models.vectors import NUMBERS, Packer
from foldwright.operators.folds import assign_folds
from foldwright.operators.frames import project, with_columns
from foldwright.operators.metrics import accuracy, predict_class
from foldwright.schema import FOLD, LABEL, ROW
from foldwright.workspace import materialize

C_CHOICES = (0.5, 1.0, 2.0)
FOLD_COUNT = 4
FOLD_SEED = 43


@dataclass(frozen=True)
class StackingModel:
    c: float
    intercept: float
    coefficients: dict[str, float]

    @property
    def probability(self) -> str:
        """SQL expression for the probability of label 1. Null if any member's prediction is not finite."""
        terms = [
            f"{literal(weight)} * {finite_or_null(quote(member))}"
            for member, weight in self.coefficients.items()
        ]
        return f"(1 / (1 + exp(-{total([literal(self.intercept), *terms])})))"


def fit_stack(complete_df: DataFrame, members: Sequence[str]) -> StackingModel:
    """Fit the meta-model on all complete rows, selecting ``c`` by cross-validated accuracy. All fits share scans."""
    folds_df, _ = assign_folds(
        project(complete_df, [ROW, LABEL, *members]),
        FOLD_COUNT,
        seed=FOLD_SEED,
        stratified=True,
    )
    train_df = materialize(folds_df)
    subset_filters = ["true", *(f"{FOLD} != {fold}" for fold in range(FOLD_COUNT))]
    blocks = pack_fitted_rows(
        with_columns(train_df, {NUMBERS: array(map(quote, members), "double")}),
        subset_filters,
    )
    identity_packer = Packer.of([NumericScale(0.0, 0.0, 1.0)] * len(members), [])
    label_summaries = summarise_labels(train_df, 2, subset_filters)
    training_sets = [
        TrainingSet(blocks, SubsetReader.of(i, identity_packer, []), labels)
        for i, labels in enumerate(label_summaries)
    ]
    fits = fit_all(
        training_sets, [Logistic(str(c), c, max_iterations=5000) for c in C_CHOICES]
    )

    def build_model(c: float, subset: int) -> StackingModel:
        if (fit := fits[subset][str(c)]).error:
            raise ModellingError(fit.error)
        return StackingModel(
            c, fit.model.intercepts[0], dict(zip(members, fit.model.coefficients[0]))
        )

    trials = list(product(C_CHOICES, range(FOLD_COUNT)))
    cv_models = [build_model(c, 1 + fold) for c, fold in trials]
    accuracy_exprs = [
        f"{accuracy(predict_class(model.probability))} FILTER (WHERE {FOLD} = {fold})"
        for model, (_, fold) in zip(cv_models, trials)
    ]
    scores = list(zip(trials, train_df.selectExpr(*accuracy_exprs).first()))
    mean_scores = {
        c: fmean(
            score
            for (trial_c, _), score in scores
            if trial_c == c and score is not None
        )
        for c in C_CHOICES
    }
    return build_model(max(mean_scores, key=mean_scores.get), 0)
