import json
import re
from dataclasses import replace

import numpy as np
import pytest
from pyspark import cloudpickle

from foldwright.jobs import models
from foldwright.jobs.tables import WIDE_BOOKING
from foldwright.models import linear, linear_solver, sharded_solver
from foldwright.models.experiment import Experiment
from foldwright.models.fitting import score_rows
from foldwright.models.linear import Logistic, Ridge, WideLinearModel
from foldwright.models.preprocessing import Inputs
from foldwright.models.vectors import NUMBERS, SLOTS, Packer
from foldwright.schema import LABEL, ROW, SPLIT
from tests import brute_force
from tests.support import collect_ordered, settings
from tests.test_linear_models import INPUTS, make_address_data
from tests.test_models import load_bookings


def with_train_test_split(df):
    is_test = f"{ROW} % 4 = 0"
    other_columns = [name for name in df.columns if name != SPLIT]
    return df.selectExpr(*other_columns, f"if({is_test}, 'test', 'train') AS {SPLIT}")


@pytest.mark.parametrize(
    ("class_count", "learner"),
    [
        (2, Logistic("balanced", 0.9, 2000, balanced=True)),
        (4, Logistic("shares", 0.1, 2000)),
        (0, Ridge("ridge", 1.0)),
    ],
    ids=["two classes", "a class without rows", "numbers"],
)
def test_sharded_fit_matches_unsharded_fit(spark, monkeypatch, class_count, learner):
    monkeypatch.setattr(
        sharded_solver, "SHARD_COEFFICIENTS", 40 * max(class_count - 1, 1)
    )
    monkeypatch.setattr(linear_solver, "HEAD_SLOTS", 8)
    df = with_train_test_split(
        make_address_data(spark, class_count, 800).where(
            f"{class_count} < 4 OR {LABEL} != 1"
        )
    )
    monkeypatch.setattr(sharded_solver, "ROW_BLOCK_BYTES", 1)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        experiment = Experiment(INPUTS.gather(df), class_count)
    scores = experiment.refit(
        [learner, replace(learner, name="sharded", max_broadcast=0)]
    )
    assert not scores.errors and not scores.warnings
    assert scores.steps["sharded"][0] <= scores.steps[learner.name][0] + 5
    expected = np.array(collect_ordered(scores.table, learner.name))
    assert np.array(collect_ordered(scores.table, "sharded")) == pytest.approx(
        expected, abs=1e-5
    )


def test_sharded_fit_avoids_row_shuffle_and_warns_on_non_convergence(
    spark, monkeypatch
):
    joins = []
    original_join = sharded_solver._beside_blocks
    monkeypatch.setattr(
        sharded_solver,
        "_beside_blocks",
        lambda *args: joins.append(original_join(*args)) or joins[-1],
    )
    plans = []
    original_measure = sharded_solver._SolverDriver._measure

    def measure_and_capture_plan(*args):
        result = original_measure(*args)
        plans.append(joins[-1]._jdf.queryExecution().executedPlan().toString())
        return result

    monkeypatch.setattr(
        sharded_solver._SolverDriver, "_measure", measure_and_capture_plan
    )
    experiment = Experiment(
        Inputs(["reading"], []).gather(
            with_train_test_split(make_address_data(spark, 2))
        ),
        2,
    )
    scores = experiment.refit([Logistic("hasty", 1.0, 1, max_broadcast=0)])
    assert (scores.errors, scores.warnings) == (
        {},
        {"hasty": "not converged after 1 iterations"},
    )
    row_side_plan = re.search(r"SortMergeJoin[\s\S]*?FileScan.*", plans[-1])[0]
    assert "Bucketed: true" in row_side_plan and "Exchange" not in row_side_plan
    assert "Broadcast" not in plans[-1]


def test_sharded_coefficients_match_reference_solution(spark, odd_dir, tmp_path):
    actual = {
        row[:3]: row[3:]
        for row in models.sharded_coefficients(spark, odd_dir, str(tmp_path)).collect()
    }
    train_rows = load_bookings(odd_dir)
    terms = brute_force.one_hot_terms(train_rows, train_rows, WIDE_BOOKING.inputs)
    design = np.array(list(terms.values()), float).T
    labels = np.array([row["label"] for row in train_rows])
    probabilities = brute_force.logistic(design, labels, np.eye(len(terms)), 1.2, 1.0)
    assert actual.keys() == terms.keys()
    for (term, values), probability in zip(terms.items(), probabilities):
        count = len(train_rows) if term[0] == "number" else sum(values)
        odds = probability / (1 - probability)
        assert actual[term] == pytest.approx((count, np.log(odds), odds), abs=1e-3)
    assert json.loads((tmp_path / "report.json").read_text())["warning"] is None


def test_model_with_ten_million_slots_scores_via_join(spark, monkeypatch):
    width = 10_000_000
    packer = Packer(np.zeros(1), np.zeros(1), np.ones(1), np.array([width - 1]))
    weights_df = spark.range(width + 1).selectExpr(
        "id AS slot", "3L AS row_count", "array(double(id % 1001)) AS weights"
    )
    model = WideLinearModel.of(weights_df, packer, 0)
    captured_udfs, arrow_udf = [], linear.F.arrow_udf
    monkeypatch.setattr(
        linear.F,
        "arrow_udf",
        lambda *args: captured_udfs.append(args[0]) or arrow_udf(*args),
    )
    slots_df = spark.range(-1, width - 1, 9973)
    input_df = slots_df.selectExpr(
        f"id AS {ROW}", f"array(5D) AS {NUMBERS}", f"array(id) AS {SLOTS}"
    )
    scored_df = score_rows(input_df, packer, {"output": model})
    assert collect_ordered(scored_df, "output") == [
        width % 1001 + (slot + 1) % 1001 for slot in range(-1, width - 1, 9973)
    ]
    assert len(cloudpickle.dumps(captured_udfs)) < 100_000
    assert re.search(
        r"SortMergeJoin[\s\S]*weight_0",
        scored_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_more_shards_use_fewer_row_blocks_with_index_only_requests(
    spark, monkeypatch, tmp_path
):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        experiment = Experiment(INPUTS.gather(make_address_data(spark, 2, 800)), 2)
    objective = Logistic("wide", 1.0, 1).objective(
        experiment._preprocessor.reader(0), experiment._labels[0]
    )
    monkeypatch.setattr(sharded_solver, "ROW_BLOCK_BYTES", 4000)
    monkeypatch.setattr(sharded_solver, "SHARD_COEFFICIENTS", objective.size // 4)
    shard_requests = sharded_solver._SolverDriver(
        experiment._blocks, objective, str(tmp_path)
    )._needs.collect()
    assert (
        len({request.turn for request in shard_requests})
        <= experiment._blocks.table.count() / 2
    )
    assert {
        name for request in shard_requests for name in cloudpickle.loads(request.block)
    } == {"places"}
