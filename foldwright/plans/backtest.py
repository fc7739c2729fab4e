"""Evaluate the end-to-end pipeline on a holdout set."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from foldwright.errors import DatasetError, ModellingError
from foldwright.functions.flags import OTHER
from foldwright.functions.sql import literal, quote
from foldwright.operators.frames import aggregate, project, with_columns
from foldwright.operators.labels import REGRESSION, Target
from foldwright.operators.metrics import accuracy, neg_rmse
from foldwright.operators.ordering import with_position
from foldwright.operators.roles import CLASSIFICATION
from foldwright.plans.auto_predict import REPORT_FILE, RunReport, auto_predict
from foldwright.plans.recipes import Settings
from foldwright.plans.search import fit_target
from foldwright.schema import LABEL, POSITION, ROW
from foldwright.sources.datasets import Dataset
from foldwright.sources.files import HadoopFileSystem, to_json
from foldwright.workspace import materialize_and_aggregate


@dataclass(frozen=True)
class BacktestResult:
    """Holdout ``rows`` (``_row``, ``actual``, ``prediction``) and scores (accuracy or negated RMSE).

    ``selection_score`` was used to select the best model, and ``holdout_score`` is its holdout result.
    ``baseline_score`` comes from always predicting the training mean or most frequent class.
    """

    rows: DataFrame
    report: RunReport
    selection_score: float
    holdout_score: float
    baseline_score: float


def backtest(
    df: DataFrame,
    id_column: str,
    target_column: str,
    holdout_filter: str,
    output_dir: str,
    settings: Settings = Settings(),
) -> BacktestResult:
    """Run ``auto_predict`` with the labelled rows matching the SQL predicate ``holdout_filter`` as the test set.

    ``df`` must have ``_row``. Adds the three scores to the report in ``output_dir``. Raises if the run falls back.
    """
    target = fit_target(
        df.where(f"({holdout_filter}) IS NOT TRUE"), target_column, OTHER, settings.task
    )
    is_regression = target.task == REGRESSION
    is_test = f"({holdout_filter}) IS TRUE AND {target.value} IS NOT NULL"
    train_df = df.where(f"NOT ({is_test})")
    test_df = df.where(is_test)
    if test_df.isEmpty():
        raise DatasetError("no labelled row is held out")

    template_df = project(
        test_df,
        [ROW, id_column],
        {target_column: literal(-1.0 if is_regression else "?")},
    )
    settings = replace(settings, task=REGRESSION if is_regression else CLASSIFICATION)
    result = auto_predict(
        Dataset(train_df, test_df.drop(target_column), template_df),
        output_dir,
        settings,
    )
    if result.report.used_fallback:
        raise ModellingError(f"the run fell back: {result.report.fallback_reason}")

    actuals_df = project(
        target.with_labels(test_df),
        [ROW],
        {"actual": target.value, LABEL: f"coalesce({LABEL}, -1)"},
    )
    eval_df = with_position(actuals_df).join(
        _parse_submission(result.submission, target, target_column), POSITION
    )
    metric = neg_rmse if is_regression else accuracy
    baseline_expr = _baseline_prediction(train_df, target)
    eval_df, scores = materialize_and_aggregate(
        eval_df, holdout_score=metric("guess"), baseline_score=metric(baseline_expr)
    )
    scores["selection_score"] = result.report.winner.score
    HadoopFileSystem(df.sparkSession).write_text(
        f"{output_dir}/{REPORT_FILE}", to_json(vars(result.report) | scores)
    )
    return BacktestResult(
        project(eval_df, [ROW, "actual", "prediction"]), result.report, **scores
    )


def _parse_submission(
    submission_df: DataFrame, target: Target, column: str
) -> DataFrame:
    """Return ``_position``, the submitted ``prediction``, and its encoded label as ``guess``."""
    if target.task == REGRESSION:
        return project(
            submission_df,
            [POSITION],
            {"prediction": quote(column), "guess": quote(column)},
        )
    typed_df = with_columns(
        submission_df,
        {ROW: POSITION, column: f"CAST({quote(column)} AS {target.data_type})"},
    )
    return project(
        target.with_labels(typed_df),
        [POSITION],
        {"prediction": quote(column), "guess": LABEL},
    )


def _baseline_prediction(train_df: DataFrame, target: Target) -> str:
    labelled_df = target.with_labels(train_df).where(f"{LABEL} IS NOT NULL")
    if target.task == REGRESSION:
        return literal(labelled_df.selectExpr(f"avg({LABEL})").first()[0])
    class_counts_df = aggregate(labelled_df, [LABEL], {"size": "count(*)"})
    return literal(
        class_counts_df.selectExpr(f"min_by({LABEL}, struct(-size, {LABEL}))").first()[
            0
        ]
    )
