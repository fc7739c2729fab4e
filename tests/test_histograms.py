from types import SimpleNamespace

import numpy as np
import pytest

from foldwright.models import trees
from foldwright.models.trees import Sapling, TreeParams


@pytest.mark.parametrize(("curvature", "pass_count"), [(1.0, 1), (0.25, 2)])
def test_squared_error_histogram_skips_row_count_pass(
    monkeypatch, curvature, pass_count
):
    rng, passes = np.random.default_rng(0), []
    bins = rng.integers(5, size=(2, 200), dtype=np.uint8)
    gradient = rng.random(200)
    hessian = np.full(200, curvature)
    spy_add = SimpleNamespace(at=lambda *args: passes.append(np.add.at(*args)))
    monkeypatch.setattr(trees, "np", SimpleNamespace(**vars(np) | {"add": spy_add}))

    actual = Sapling(TreeParams(3), 0.1, np.array([5, 5])).measure(
        bins, np.zeros(200, bool), gradient, hessian
    )

    expected = [
        np.concatenate([np.bincount(feature, weights, 5) for feature in bins])
        for weights in (gradient, hessian, None)
    ]
    assert np.array_equal(actual[:, 0], expected)
    assert len(passes) == pass_count
