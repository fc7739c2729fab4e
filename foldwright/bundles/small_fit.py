"""In-memory preprocessing and fitting for bundles too small to distribute, using the shared linear solver."""

from functools import partial

import numpy as np
import pandas as pd

from foldwright.models.fitted_rows import SubsetReader
from foldwright.models.linear import Logistic, Ridge
from foldwright.models.linear_solver import solve
from foldwright.models.training import LabelSummary
from foldwright.models.vectors import Packer
from foldwright.models.vocabulary import MIN_COMMON_COUNT, UNSEEN
from foldwright.operators.blocks import summarise_in_memory


def fit_predict_margins(
    learner: Logistic | Ridge,
    numeric: np.ndarray,
    categorical: np.ndarray,
    labels: np.ndarray,
    class_count: int,
) -> np.ndarray:
    """Fit on the labelled records and return margins for all records. Inputs have one row per record."""
    train_idx = np.flatnonzero(~np.isnan(labels))
    numeric = numeric[:, ~np.isnan(numeric[train_idx]).all(axis=0)]
    medians = np.nanmedian(numeric[train_idx], axis=0)
    imputed = np.where(np.isnan(numeric[train_idx]), medians, numeric[train_idx])
    slots = (
        np.array([_slots(column, train_idx) for column in categorical.T], int)
        .reshape(-1, len(labels))
        .T
    )
    stddev = np.where(np.ptp(imputed, axis=0) > 0, imputed.std(axis=0), np.inf)
    packer = Packer(medians, imputed.mean(axis=0), stddev, slots.max(axis=0) + 1)

    codes = {
        "ordinals": slots[train_idx],
        "slots": slots[train_idx],
        "common_in": np.ones_like(slots[train_idx]),
    }
    block = {
        "keys": train_idx,
        "labels": labels[train_idx],
        "fitted_in": np.ones_like(train_idx),
        "numbers": imputed,
    } | codes
    class_sizes = (
        np.bincount(labels[train_idx].astype(int), minlength=class_count).tolist()
        if class_count
        else []
    )
    summary = LabelSummary(
        len(train_idx), class_sizes, labels[train_idx].mean(), labels[train_idx].std()
    )
    reader = SubsetReader(0, packer, *np.full((3, slots.shape[1]), UNSEEN))
    ((weights, *_),) = solve(
        partial(summarise_in_memory, [block]), [learner.objective(reader, summary)]
    )
    return packer.design_of(numeric, slots).times(weights[:, :-1].T) + weights[:, -1]


def _slots(column: np.ndarray, train_idx: np.ndarray) -> np.ndarray:
    codes, categories = pd.factorize(column, sort=True)
    counts = np.bincount(codes[train_idx] + 1, minlength=len(categories) + 1)[1:]
    if not counts.any():
        return np.full(len(column), UNSEEN)
    codes = np.where(codes < 0, counts.argmax(), codes)
    counts = np.bincount(codes[train_idx], minlength=len(categories))
    is_common = counts >= MIN_COMMON_COUNT
    return np.select(
        [is_common, counts > 0], [np.cumsum(is_common) - 1, is_common.sum()], UNSEEN
    )[codes]
