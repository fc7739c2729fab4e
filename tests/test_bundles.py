from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from foldwright.bundles import solving
from foldwright.bundles.small_fit import fit_predict_margins
from foldwright.jobs.tables import read_table
from foldwright.models import experiment
from foldwright.models.linear import Logistic, Ridge
from foldwright.models.preprocessing import Inputs
from foldwright.session import allow_subset_key_copartitioning
from tests import brute_force
from tests.brute_force import Bundle, drop_missing, to_number, normalize_token
from tests.support import NO_BROADCAST, read_rows, settings


@pytest.fixture(scope="module")
def bundles(data_dir):
    contents = defaultdict(dict)
    for row in read_rows(data_dir, "bundle_files"):
        contents[row["bundle_id"]][row["path"]] = row["content"]
    return {bundle_id: Bundle(contents[bundle_id]) for bundle_id in sorted(contents)}


@pytest.fixture(scope="module")
def usable(bundles):
    return {
        bundle_id: bundle for bundle_id, bundle in bundles.items() if bundle.is_usable
    }


def test_local_models_match_reference_solutions():
    rng = np.random.default_rng(0)
    rows = [
        {
            "a": rng.choice([None, rng.normal()]),
            "b": 3.0,
            "c": None,
            "word": rng.choice([None, *"ppqqrs", str(n)]),
            "d": None,
        }
        for n in range(120)
    ]
    inputs = Inputs("abc", ["word", "d"])
    numeric, categorical = (
        [[row[name] for row in rows] for name in names]
        for names in (inputs.numbers, inputs.categories)
    )
    design = brute_force.one_hot_design(rows[:90], rows, inputs)
    labels = rng.integers(0, 3, 90)

    def fit_predict(learner, train_labels, class_count):
        features = (
            np.array(numeric, dtype=float).T,
            np.array(categorical, dtype=object).T,
        )
        return fit_predict_margins(
            learner, *features, np.append(train_labels, [np.nan] * 30), class_count
        )

    assert fit_predict(Ridge("ridge", 1.0), labels, 0)[:, 0] == pytest.approx(
        brute_force.ridge(design[:90], labels, design)
    )
    exp_margins = np.exp(fit_predict(Logistic("many", 1.0, 1500), labels, 3))
    assert exp_margins / exp_margins.sum(axis=1)[:, None] == pytest.approx(
        brute_force.multinomial(design[:90], labels, design), rel=1e-4
    )
    odds = np.exp(fit_predict(Logistic("two", 1.0, 1500), labels % 2, 2))[:, 0]
    assert odds / (1 + odds) == pytest.approx(
        brute_force.logistic(design[:90], labels % 2, design), rel=1e-4
    )


def test_memory_error_propagates_without_fallback(monkeypatch):
    def raise_memory_error(*_):
        raise MemoryError("made-up shortage")

    monkeypatch.setattr(solving, "_estimate", raise_memory_error)
    with pytest.raises(MemoryError):
        solving._fit_predict_local(
            pa.table({"bundle_id": [1], "labels": [[0.0, 1.0]], "class_count": [2]}),
            pa.table({}),
        )


def must_fall_back(bundle):
    _, _, target, task = bundle.roles
    targets = drop_missing(bundle.train.get(target, []))
    if task == "regression":
        return not drop_missing(map(to_number, targets))
    class_counts = Counter(
        map(normalize_token, targets)
        if set(map(normalize_token, targets)) <= {"true", "false"}
        else targets
    )
    return sum(count > 1 for count in class_counts.values()) < 2


def test_subset_key_copartitioning_avoids_shuffle_only_inside_context(spark):
    keys_df = spark.range(100).selectExpr("id % 10 AS bundle_id", "id AS column_no")
    partitioned_df = keys_df.repartition(8, "bundle_id").distinct()

    def join_requires_shuffle():
        joined_df = partitioned_df.join(partitioned_df, ["bundle_id", "column_no"])
        return (
            "ENSURE_REQUIREMENTS"
            in joined_df._jdf.queryExecution().executedPlan().toString()
        )

    with settings(spark, NO_BROADCAST):
        with allow_subset_key_copartitioning(spark):
            assert not join_requires_shuffle()
        assert join_requires_shuffle()
