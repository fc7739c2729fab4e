import numpy as np

from foldwright.models.levels import LEAF, Routes
from foldwright.models.vectors import Design


def test_partitioning_matches_tree_traversal_and_avoids_fancy_indexing_for_large_nodes():
    index_sizes = []

    class IndexTrackingArray(np.ndarray):
        def __getitem__(self, index):
            if isinstance(index, np.ndarray):
                index_sizes.append(len(index))
            return super().__getitem__(index)

    rng = np.random.default_rng(0)
    design = Design(rng.random((2000, 2)), rng.integers(2, 5, (2000, 1)), 5)
    slots = np.array([0, 3, 1, 1, 0, LEAF, LEAF, LEAF, LEAF, LEAF, LEAF])
    routes = Routes.of(
        slots, np.array([0.95, 0.5, 0.5, 0.3, 2.0, *[0] * 6]), first_child=1
    )
    tracked_design = design._replace(numbers=design.numbers.view(IndexTrackingArray))

    partitions = routes.part(
        0, tracked_design, np.array([2]), np.ones(len(slots), bool)
    )

    leaves = routes.descend(0, design)
    expected = [
        (leaf, np.flatnonzero(leaves == leaf).tolist()) for leaf in np.unique(leaves)
    ]
    assert [
        (leaf, row_indices.tolist()) for leaf, row_indices in partitions
    ] == expected
    assert index_sizes == [np.count_nonzero(design.numbers[:, 0] > 0.95)]
