import numpy as np

from foldwright.models import boosting
from foldwright.models.trees import Sapling, Tree, TreeParams


def test_previous_trees_are_evaluated_only_on_rows_needed_for_histograms(monkeypatch):
    bins = np.random.default_rng(0).integers(10, size=(2, 1000), dtype=np.uint8)
    labels = (bins[0] > 7).astype(float)
    validation_mask = np.arange(1000) % 10 == 0
    block = {
        "set_no": np.array(0),
        "bins": bins,
        "labels": labels,
        "set_aside": validation_mask,
        "margins": bins[1:] / 99,
    }
    previous_tree = Tree([0.0, -0.1, 0.1], splits=[(0, 1, 4)])
    builder = Sapling(TreeParams(3), 0.1, np.array([10, 10]))
    (gradient,), (hessian,) = boosting.compute_derivatives(
        block["margins"] + previous_tree.predict(bins), labels, 2
    )
    builder.grow(builder.measure(bins, validation_mask, gradient, hessian))
    predicted_row_counts, predict = [], Tree.predict
    monkeypatch.setattr(
        Tree,
        "predict",
        lambda tree, features: predicted_row_counts.append(features.shape[1])
        or predict(tree, features),
    )

    ((_, histograms),) = boosting._ScanRequest(
        0, slice(0, 1), 2, [[previous_tree]], True, False, {0: builder}, False
    ).answer([block])

    assert np.array_equal(
        histograms, builder.measure(bins, validation_mask, gradient, hessian)
    )
    assert predicted_row_counts == [labels.sum()]
