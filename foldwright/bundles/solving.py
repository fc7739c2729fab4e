"""Generate predictions for all bundles in safe mode.

All bundles share one set of feature engineering jobs and use the same linear solver as large tables.
Small bundles are fitted in parallel, each within a single Spark task. Each large bundle is fitted as
a separate distributed table, with statistics and gradients aggregated across the cluster. Both paths
produce the same model.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from foldwright.bundles.features import build_bundle_features
from foldwright.bundles.reading import BUNDLE, cells_of, with_roles
from foldwright.bundles.small_fit import fit_predict_margins
from foldwright.concurrency import map_concurrently
from foldwright.errors import summarize_error
from foldwright.functions.flags import OTHER, parse_true_false
from foldwright.functions.numbers import parse_number
from foldwright.functions.sql import literal
from foldwright.models.experiment import Experiment, prediction
from foldwright.models.preprocessing import CATEGORIES, Gathered, Inputs
from foldwright.models.vectors import NUMBERS
from foldwright.operators.frames import (
    aggregate,
    project,
    shuffle_partitions,
    with_columns,
)
from foldwright.operators.labels import BINARY, REGRESSION, NumericTarget
from foldwright.plans.recipes import SAFE
from foldwright.schema import LABEL, ROW, SPLIT, TEST, TRAIN
from foldwright.session import allow_subset_key_copartitioning
from foldwright.workspace import materialize

# Bundles with more cells than this across their train and test tables use distributed training.
TASK_CELLS = 2**18

(_CLASSIFIER,), (_REGRESSOR,) = SAFE.candidates(BINARY, False), SAFE.candidates(
    REGRESSION, False
)
_CLASS_COUNT = "coalesce(array_size(classes), 0)"
_PREDICTION_SCHEMA = pa.schema(
    {BUNDLE: pa.int64(), "estimates": pa.list_(pa.float64()), "failure": pa.string()}
)


def predict_bundles(bundles: DataFrame) -> DataFrame:
    """Return the usable stored bundles with their roles and ``predictions``.

    ``predictions`` is an array with one string per test record. If no model could be fitted, it is
    null and ``fallback_reason`` gives the cause.
    """
    labeled_df = materialize(_with_labels(with_roles(bundles)))
    prediction_text_expr = f"""CASE WHEN task = '{REGRESSION}' THEN string(estimate)
                       WHEN format = '{OTHER}' THEN classes[int(estimate)]
                       ELSE string(int(estimate)) END"""
    return with_columns(
        labeled_df.join(
            _fit_predict_bundles(labeled_df.where("obstacle IS NULL")), BUNDLE, "left"
        ),
        {
            "predictions": f"transform(estimates, estimate -> {prediction_text_expr})",
            "fallback_reason": "coalesce(obstacle, failure)",
        },
    )


def _with_labels(bundles: DataFrame) -> DataFrame:
    """Add sorted ``classes``, a label per training record, and ``obstacle`` (any reason to skip training)."""
    with_targets = with_columns(bundles, {"targets": cells_of("train", "target_col")})
    with_classes = with_targets.join(_extract_classes(with_targets), BUNDLE, "left")
    label_expr = f"""CASE WHEN task = '{REGRESSION}' THEN {parse_number("target")}
                     WHEN is_true_false THEN {parse_true_false("target")}
                     ELSE array_position(classes, target) - 1 END"""
    skip_reason_expr = f"""CASE WHEN task IS NULL THEN 'no target column'
                        WHEN task = '{REGRESSION}' THEN if(array_max(labels) IS NULL, 'no numeric target', NULL)
                        WHEN coalesce(repeated_classes, 0) < 2 THEN 'fewer than two classes with two records' END"""
    labeled_df = with_columns(
        with_classes, {"labels": f"transform(targets, target -> double({label_expr}))"}
    )
    return with_columns(labeled_df, {"obstacle": skip_reason_expr}).drop("targets")


def _extract_classes(bundles: DataFrame) -> DataFrame:
    """Return each bundle's distinct raw targets as classes, merging equivalent spellings of boolean targets."""
    targets = bundles.where(f"task != '{REGRESSION}'").selectExpr(
        BUNDLE, "explode(array_compact(targets)) AS target"
    )
    target_counts = with_columns(
        aggregate(
            targets,
            [BUNDLE, "target"],
            {"size": "count(*)", "truth": parse_true_false("target")},
        ),
        {"is_true_false": f"bool_and(truth IS NOT NULL) OVER (PARTITION BY {BUNDLE})"},
    )
    classes = aggregate(
        target_counts,
        [BUNDLE, "is_true_false", "if(is_true_false, string(truth), target) AS class"],
        {"written": "min(target)", "size": "sum(size)"},
    )
    return aggregate(
        classes,
        [BUNDLE, "is_true_false"],
        {
            "classes": "sort_array(collect_list(struct(class, written))).written",
            "repeated_classes": "count_if(size > 1)",
        },
    )


def _fit_predict_bundles(bundles: DataFrame) -> DataFrame:
    spark = bundles.sparkSession
    num_partitions = shuffle_partitions(bundles.sparkSession)
    is_large = f"bigint(size(train.records) + size(test.records)) * size(train.header) > {TASK_CELLS}"
    large_bundle_ids = [
        row[BUNDLE] for row in bundles.where(is_large).select(BUNDLE).collect()
    ]
    small_bundles = bundles.where(f"NOT ({is_large})")
    # Each small bundle is fitted in a single task, so its cells can stay in one partition throughout.
    with allow_subset_key_copartitioning(spark):
        features = build_bundle_features(
            small_bundles.repartition(num_partitions, BUNDLE), SAFE.features
        )
    # Re-alias the bundle ID because both sides of the cogroup derive from the same DataFrame.
    labels = project(
        small_bundles, ["labels"], {BUNDLE: BUNDLE, "class_count": _CLASS_COUNT}
    )
    # Fitting is expensive relative to the data size, so fix the partition count to prevent coalescing.
    groups = [
        df.repartition(num_partitions, BUNDLE).groupBy(BUNDLE)
        for df in (labels, features)
    ]
    local_predictions = (
        groups[0]
        .cogroup(groups[1])
        .applyInArrow(_fit_predict_local, from_arrow_schema(_PREDICTION_SCHEMA))
    )
    return reduce(
        DataFrame.union,
        map_concurrently(
            spark, partial(_fit_predict_distributed, bundles), large_bundle_ids
        ),
        local_predictions,
    )


def _fit_predict_distributed(bundles: DataFrame, bundle_id: int) -> DataFrame:
    bundle = bundles.where(f"{BUNDLE} = {bundle_id}")
    class_count, train_row_count = bundle.selectExpr(
        _CLASS_COUNT, "size(labels)"
    ).first()
    labels = bundle.selectExpr(f"posexplode(labels) AS ({ROW}, {LABEL})")
    if not class_count:
        labels = NumericTarget.fit(labels, LABEL).with_labels(labels)

    def collect_ordered_features(column: str, condition: str) -> str:
        return f"sort_array(collect_list(struct(feature, {column})) FILTER (WHERE {condition})).{column}"

    array_exprs = {
        NUMBERS: collect_ordered_features("number", "NOT is_text"),
        CATEGORIES: collect_ordered_features("text", "is_text"),
    }
    records_df = aggregate(
        build_bundle_features(bundle, SAFE.features), [f"row_no AS {ROW}"], array_exprs
    ).join(labels, ROW, "left")
    dataset_df = materialize(
        with_columns(
            records_df, {SPLIT: f"if({ROW} < {train_row_count}, '{TRAIN}', '{TEST}')"}
        )
    )
    inputs = Inputs(
        *(
            list(map(str, range(len(values))))
            for values in dataset_df.select(NUMBERS, CATEGORIES).first()
        )
    )
    learner = _CLASSIFIER if class_count else _REGRESSOR
    scores = Experiment(Gathered(inputs, dataset_df), class_count).refit([learner])

    estimate_expr = f"double({prediction(learner.name, class_count)})"
    error_expr = literal(scores.errors.get(learner.name))
    estimate_array_expr = f"if({error_expr} IS NULL, sort_array(collect_list(struct({ROW}, {estimate_expr} AS value))).value, NULL)"
    return scores.table.selectExpr(
        f"bigint({bundle_id})", estimate_array_expr, f"string({error_expr})"
    )


def _fit_predict_local(task: pa.Table, features: pa.Table) -> pa.Table:
    (bundle,) = task.to_pylist()
    try:
        result = {
            "estimates": _estimate(
                features, np.array(bundle["labels"], dtype=float), bundle["class_count"]
            )
        }
    except ArithmeticError as error:
        result = {"failure": summarize_error(error)}
    return pa.Table.from_pylist([{BUNDLE: bundle[BUNDLE]} | result], _PREDICTION_SCHEMA)


def _estimate(features: pa.Table, labels: np.ndarray, class_count: int) -> np.ndarray:
    """Fit a model and return the predicted value or class index for each test record."""
    features = features.sort_by(
        [(name, "ascending") for name in ("is_text", "feature", "row_no")]
    )
    row_count = features["row_no"][-1].as_py() + 1
    text_offset = len(features) - features["is_text"].to_numpy().sum()
    numeric_features = (
        features["number"][:text_offset].to_numpy().reshape(-1, row_count).T
    )
    text_features = features["text"][text_offset:].to_numpy().reshape(-1, row_count).T

    if not class_count:
        labels = np.where(np.isnan(labels), np.nanmedian(labels), labels)
    padded_labels = np.pad(labels, (0, row_count - len(labels)), constant_values=np.nan)
    learner = _CLASSIFIER if class_count else _REGRESSOR
    margins = fit_predict_margins(
        learner, numeric_features, text_features, padded_labels, class_count
    )[len(labels) :]
    if not class_count:
        return np.nan_to_num(margins[:, 0])
    return (margins.argmax(axis=1) if class_count > 2 else margins[:, 0] >= 0).astype(
        float
    )
