"""The extra trees optimisations for large nodes must not change the resulting trees."""

import numpy as np
import pytest

from foldwright.models import extra_trees
from foldwright.models.extra_trees import ExtraTrees
from foldwright.models.levels import LEAF, Level, Sample, grow_subtrees
from foldwright.models.vectors import Design

LEARNER = ExtraTrees("trees", 3, 9)
ROWS = 6000


def make_root_nodes(class_count, numeric_count=4, categorical_count=3, categories=12):
    """Return three root nodes with skewed row counts, and their sample. With four classes, one class is empty."""
    rng = np.random.default_rng(class_count)
    numeric = rng.normal(size=(ROWS, numeric_count)).round(1) * (
        np.arange(numeric_count) != 1
    )
    slots = (
        numeric_count
        + categories * np.arange(categorical_count)
        + rng.zipf(1.5, (ROWS, categorical_count)) % categories
    )
    signal = numeric[:, :1].sum(axis=1) + slots.sum(axis=1) % 2 + rng.normal(size=ROWS)
    labels = (
        np.digitize(signal, [0, 1, 1][: class_count - 1]).astype(float)
        if class_count
        else signal
    )
    addends = LEARNER.addends(labels, np.arange(ROWS), 0, class_count)
    row_indices = rng.permutation(ROWS)
    node_ids = np.digitize(np.arange(ROWS), [20, 1500])
    sums = np.column_stack(
        [np.bincount(node_ids, addend[row_indices]) for addend in addends]
    )
    design = Design(numeric, slots, numeric_count + categories * categorical_count)
    return Level.of_roots(np.arange(3), LEARNER.seed, sums), Sample(
        design, labels, addends, row_indices, node_ids
    )


def assert_same_nodes(actual, expected):
    actual, expected = (
        nodes.take(np.lexsort((nodes.paths.astype(str), nodes.trees)))
        for nodes in (actual, expected)
    )
    for name in "paths", "slots", "thresholds", "sums":
        assert getattr(actual, name).tolist() == getattr(expected, name).tolist()


@pytest.mark.parametrize("class_count", [2, 4, 0])
@pytest.mark.parametrize(
    "shape", [(4, 3, 12), (0, 2, 12), (3, 0, 12), (0, 0, 12), (2, 2, 10**8)]
)
def test_large_node_growth_matches_level_wise_growth(class_count, shape):
    roots, sample = make_root_nodes(class_count, *shape)
    assert_same_nodes(
        LEARNER.grow(roots, sample, class_count),
        grow_subtrees(LEARNER, class_count, roots, sample),
    )


def test_counts_categories_only_for_smaller_of_two_large_siblings(monkeypatch):
    scanned_row_counts = []
    sums_by_bin = extra_trees._sums_by_bin

    def spy_sums_by_bin(bins, *args):
        scanned_row_counts.append(bins.shape[1])
        return sums_by_bin(bins, *args)

    monkeypatch.setattr(extra_trees, "_sums_by_bin", spy_sums_by_bin)
    nodes = LEARNER.grow(*make_root_nodes(2), 2)
    assert 0 < sum(scanned_row_counts) < nodes.row_counts[nodes.slots != LEAF].sum() / 2


def test_skips_per_cell_hashing_when_all_features_are_sampled(monkeypatch):
    roots, sample = make_root_nodes(0, categories=10**8)
    width = sample.design.width
    slots = sample.design.slots[sample.rows]
    monkeypatch.delattr(extra_trees, "_turns_from")

    cells, sums = extra_trees._indicator_sums(roots.keys, width, 0, sample)

    expected = np.unique_counts(slots + sample.places[:, None] * width)
    assert dict(zip(cells, sums[:, 0])) == dict(zip(*expected))
