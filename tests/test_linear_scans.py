import numpy as np

from foldwright.models import catalog, linear_solver
from foldwright.models.fitted_rows import SubsetReader
from foldwright.models.training import LabelSummary
from foldwright.models.vectors import Packer


def test_small_blocks_share_one_hessian_update_and_weights_are_contiguous_per_slot(
    monkeypatch,
):
    rng = np.random.default_rng(0)
    calls = []
    add_products = linear_solver._add_dense_products
    slots = rng.integers(4, size=(90, 2))
    ones = np.ones(90, int)
    columns = {
        "keys": ones.cumsum(),
        "labels": ones.cumsum() % 3.0,
        "fitted_in": ones,
        "numbers": rng.random((90, 2)),
    }
    columns |= {"ordinals": slots, "slots": slots, "common_in": np.ones_like(slots)}
    blocks = [
        {name: values[start : start + 10] for name, values in columns.items()}
        for start in range(0, 90, 10)
    ]
    reader = SubsetReader(
        0, Packer(*np.ones((3, 2)), np.array([4, 4])), *np.zeros((3, 2), int)
    )
    objective = catalog.LOGISTIC_MULTICLASS.objective(
        reader, LabelSummary(90, [30] * 3)
    )
    request = linear_solver.Request.of(
        objective, rng.normal(size=(3, 11)), np.arange(1, 12)
    )
    expected = list(map(np.zeros, request.shapes))
    for block in blocks:
        request.add(reader.design(block), block["labels"], expected)

    monkeypatch.setattr(
        linear_solver,
        "_add_dense_products",
        lambda *args: calls.append(add_products(*args)),
    )
    ((_, actual),) = linear_solver._Scan({0: request}).measure(iter(blocks))

    assert len(calls) == 1
    assert request.weights.T.flags.c_contiguous
    for actual_sums, expected_sums in zip(actual, expected, strict=True):
        np.testing.assert_allclose(actual_sums, expected_sums, atol=1e-12)
