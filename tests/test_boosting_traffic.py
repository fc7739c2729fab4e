"""Data collected to the driver during boosting must not scale with the number of partitions."""

from dataclasses import replace

import numpy as np
import pytest

from foldwright.models import boosting, catalog
from foldwright.models.early_stopping import choose_validation
from foldwright.models.fitted_rows import SubsetReader, pack_fitted_rows
from foldwright.models.training import LabelSummary, TrainingSet
from foldwright.models.vectors import NUMBERS, Packer
from foldwright.schema import LABEL, ROW

ROWS_PER_PARTITION = 3000


@pytest.fixture
def growth(spark, monkeypatch):
    """Return a function measuring the growth ratio of collected bytes when rows and partitions quadruple."""
    df_class, collected = type(spark.range(0)), []
    to_arrow = df_class.toArrow
    monkeypatch.setattr(
        df_class, "toArrow", lambda df: collected.append(to_arrow(df)) or collected[-1]
    )
    monkeypatch.setattr(
        TrainingSet, "partitions", property(lambda training: training.blocks.partitions)
    )

    def measure_bytes(workload, class_count, partitions):
        size = partitions * ROWS_PER_PARTITION
        label = f"id % {class_count or 2}"
        columns = (
            f"id AS {ROW}",
            f"{label} AS {LABEL}",
            f"array(sin(id), cos(id), {label}) AS {NUMBERS}",
        )
        blocks = pack_fitted_rows(
            spark.range(size, numPartitions=partitions).selectExpr(*columns), ["true"]
        )
        reader = SubsetReader.of(0, Packer(*np.ones((3, 3)), np.zeros(0, int)), [])
        collected.clear()
        workload(
            [
                TrainingSet(
                    blocks,
                    reader,
                    LabelSummary(
                        size, [size // class_count for _ in range(class_count)], 0.5
                    ),
                )
            ]
        )
        return sum(result.nbytes for result in collected)

    return lambda workload, class_count: measure_bytes(
        workload, class_count, 8
    ) / measure_bytes(workload, class_count, 2)


def one_round(learner):
    return lambda training_sets: boosting.fit_boosting(
        training_sets, [replace(learner, rounds=1)]
    )


def test_regression_round_collects_constant_bytes(growth):
    assert growth(one_round(catalog.HIST_BOOST_REGRESSOR), 0) < 1.1


def test_validation_split_collected_bytes_grow_sublinearly(growth):
    assert growth(choose_validation, 3) < 2.1


def test_binary_round_collects_constant_bytes(growth):
    assert growth(one_round(catalog.HIST_BOOST_BINARY), 2) < 1.1


def test_shallow_multiclass_round_collects_constant_bytes(growth):
    assert growth(one_round(catalog.GRADIENT_BOOST_MULTICLASS), 3) < 1.1
