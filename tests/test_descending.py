import numpy as np
import pytest

from foldwright.models.levels import LEAF, Routes
from foldwright.models.vectors import Design


@pytest.mark.parametrize(
    ("row_count", "number_count", "column_count"),
    [(60, 2, 3), (60, 0, 3), (60, 2, 0), (0, 2, 3)],
)
def test_traversal_with_one_lookup_per_step_matches_dense_reference(
    monkeypatch, row_count, number_count, column_count
):
    rng = np.random.default_rng(0)
    width = number_count + 4 * column_count
    # The last one-hot slot of each column is never set, and the second column has only unseen categories.
    slots = (
        number_count
        + 4 * np.arange(column_count)
        + rng.integers(3, size=(row_count, column_count))
    )
    slots[(rng.random(slots.shape) < 0.2) | (np.arange(column_count) == 1)] = -1
    design = Design(rng.random((row_count, number_count)).round(1), slots, width)
    routes = Routes.of(
        np.append(rng.integers(width, size=300), [LEAF] * 302),
        rng.integers(10, size=602) / 10,
        2,
    )

    def find_leaf(node, row):
        dense = [
            *design.numbers[row],
            *np.isin(np.arange(number_count, width), slots[row]),
        ]
        while routes.slots[node] != LEAF:
            node = routes.left_children[node] + (
                dense[routes.slots[node]] > routes.thresholds[node]
            )
        return node

    monkeypatch.delattr(Design, "cells")
    actual = [leaves.tolist() for leaves in routes.descend_all([0, 1], design)]
    assert actual == [
        [find_leaf(root, row) for row in range(row_count)] for root in (0, 1)
    ]
