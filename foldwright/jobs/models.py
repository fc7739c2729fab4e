"""Jobs that train individual models or compare models by cross-validation.

Linear models are fitted to convergence. Tree models take ``sizes``, and also score a holdout
split of the training data so that they can be evaluated.
"""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from foldwright.concurrency import run_concurrently
from foldwright.errors import ModellingError, summarise
from foldwright.functions.sql import literal
from foldwright.jobs.problems import (
    Problem,
    load_cancellation_problem,
    load_rent_problem,
    load_routing_problem,
)
from foldwright.jobs.sizes import SMALL_MODEL_SIZES, SEARCH_SIZES
from foldwright.jobs.tables import (
    BOOKING,
    FIXED_FOLDS,
    LISTING,
    TICKET,
    WIDE_BOOKING,
    publish,
    assign_deterministic_folds,
    write_report,
)
from foldwright.models import catalog, leaderboard
from foldwright.models.boosting import Boosting
from foldwright.models.catalog import Learner
from foldwright.models.coefficient_tables import CoefficientTables
from foldwright.models.early_stopping import EarlyStopping
from foldwright.models.experiment import NO_FOLD, Experiment, Predictor, prediction
from foldwright.models.extra_trees import ExtraTrees
from foldwright.models.random_forest import (
    DRAWN_ROWS,
    NEGATIVE_DRAWS,
    POSITIVE_DRAWS,
    ROWS,
    RandomForest,
)
from foldwright.models.training import ModelSizes
from foldwright.operators.folds import default_fold_count
from foldwright.operators.frames import (
    create_local_table,
    project,
    unpivot,
    with_columns,
)
from foldwright.operators.labels import BINARY
from foldwright.operators.metrics import predict_class
from foldwright.schema import FOLD, LABEL, ROW, SPLIT
from foldwright.workspace import new_checkpoint_path

COEFFICIENT_FOLDS = 5


def _refit(problem: Problem, *learners: Learner) -> DataFrame:
    scores = problem.experiment().refit(learners)
    if scores.errors:
        raise ModellingError(f"fitting failed: {summarise(scores.errors)}")
    return scores.table


def _class_probabilities(problem: Problem, output_col: str) -> str:
    return (
        output_col
        if problem.class_count > 2
        else f"array(1 - {output_col}, {output_col})"
    )


def _prediction_columns(problem: Problem, output_col: str) -> dict[str, str]:
    """Build the prediction and, for classifiers, probability expressions. Classes stay label-encoded."""
    if problem.classes is not None:
        predicted_class = prediction(output_col, problem.class_count)
        return {
            "prediction": predicted_class,
            "probability": f"array_max({_class_probabilities(problem, output_col)})",
        }
    return (
        {"probability": output_col, "prediction": predict_class(output_col)}
        if problem.class_count
        else {"prediction": output_col}
    )


def _model_size_columns(
    learner: RandomForest | ExtraTrees | Boosting,
) -> dict[str, str]:
    return (
        {"round_count": str(learner.rounds)}
        if isinstance(learner, Boosting)
        else {"tree_count": str(learner.trees)}
    )


def _fit_predict_linear(problem: Problem, learner: Learner) -> DataFrame:
    return publish(
        project(
            _refit(problem, learner), [ROW], _prediction_columns(problem, learner.name)
        )
    )


def _fit_predict_trees(
    problem: Problem, learner: RandomForest | ExtraTrees | Boosting, sizes: ModelSizes
) -> DataFrame:
    learner = learner.within(sizes)
    predictions = project(
        _refit(problem, learner),
        [SPLIT, ROW],
        _prediction_columns(problem, learner.name) | _model_size_columns(learner),
    )
    return publish(
        problem.classes.with_classes(predictions, "prediction", "prediction")
        if problem.classes
        else predictions
    )


def _fit_cancellation_model(
    spark: SparkSession, data_dir: str, learner: Learner, *, wide: bool = False
) -> Predictor:
    problem = load_cancellation_problem(spark, data_dir, hold_out=True).training_only()
    return (
        replace(problem, domain=WIDE_BOOKING if wide else BOOKING)
        .experiment(for_new_rows=True)
        .predictor(learner)
    )


def _write_nodes(
    nodes: DataFrame, predictor: Predictor, data_dir: str, output: str
) -> DataFrame:
    """The nodes go to ``<output>/nodes``, and the test bookings' probabilities to ``<output>/probabilities``."""
    nodes.write.parquet(f"{output}/nodes")
    probabilities = predictor.transform(
        BOOKING.test(nodes.sparkSession, data_dir), "probability"
    )
    publish(probabilities).write.parquet(f"{output}/probabilities")
    return nodes


def logistic_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict cancellation probabilities with L2-regularised logistic regression."""
    return _fit_predict_linear(
        load_cancellation_problem(spark, data_dir), catalog.LOGISTIC_BINARY
    )


def logistic_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict cancellation probabilities with logistic regression using balanced class weights."""
    return _fit_predict_linear(
        load_cancellation_problem(spark, data_dir), catalog.LOGISTIC_BALANCED
    )


def logistic_coefficients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return both logistic models' coefficients on the wide features, per fixed fold and for all bookings (fold -1).

    Writes to ``output`` the coefficient tables, the out-of-fold and test probabilities computed from
    those tables alone, and a report of each fit's iteration count, convergence warning and error.
    """
    output = output or new_checkpoint_path(spark, "coefficients")
    bookings = assign_deterministic_folds(
        load_cancellation_problem(spark, data_dir).training_only().rows,
        COEFFICIENT_FOLDS,
    )
    experiment = Experiment(
        WIDE_BOOKING.inputs.gather(bookings), 2, [COEFFICIENT_FOLDS], for_new_rows=True
    )
    tables, fits = experiment.coefficients(
        [catalog.LOGISTIC_BINARY, catalog.LOGISTIC_BALANCED], COEFFICIENT_FOLDS
    )
    tables.write(output)
    report = [
        {
            "model": name,
            "fold": fold,
            "iterations": fit.steps,
            "warning": fit.warning,
            "error": fit.error,
        }
        for fold, fold_fits in fits.items()
        for name, fit in fold_fits.items()
    ]
    write_report(spark, output, report)

    saved_tables = CoefficientTables.read(spark, output)
    test_df = with_columns(BOOKING.test(spark, data_dir), {FOLD: str(NO_FOLD)})
    run_concurrently(
        spark,
        lambda: publish(saved_tables.score(bookings)).write.parquet(
            f"{output}/out_of_fold"
        ),
        lambda: publish(saved_tables.score(test_df)).write.parquet(
            f"{output}/probabilities"
        ),
    )
    return saved_tables.terms


def sharded_coefficients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return logistic regression coefficients on the wide features, fitted without collecting or broadcasting them.

    Use this when the seller, berth and guest name features are too large for one machine. Writes the
    coefficient tables and a report of the iteration count and any convergence warning to ``output``.
    """
    output = output or new_checkpoint_path(spark, "sharded-coefficients")
    learner = replace(catalog.LOGISTIC_BINARY, max_broadcast=0)
    problem = replace(
        load_cancellation_problem(spark, data_dir).training_only(), domain=WIDE_BOOKING
    )
    tables, fits = problem.experiment(for_new_rows=True).coefficients([learner])
    fit = fits[NO_FOLD][learner.name]
    if fit.error:
        raise ModellingError(f"fitting failed: {fit.error}")
    tables.write(output)
    write_report(
        spark,
        output,
        {"model": learner.name, "iterations": fit.steps, "warning": fit.warning},
    )
    return CoefficientTables.read(spark, output).terms.drop("model", "fold")


def logistic_multiclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict per-queue probabilities for each test ticket with multinomial logistic regression."""
    problem = load_routing_problem(spark, data_dir)
    learner = catalog.LOGISTIC_MULTICLASS
    probabilities = project(
        _refit(problem, learner),
        [ROW],
        {"shares": _class_probabilities(problem, learner.name)},
    )
    exploded_df = probabilities.selectExpr(
        "*", "posexplode(shares) AS (code, probability)"
    )
    decoded_df = problem.classes.with_classes(
        exploded_df, "code", problem.domain.target
    )
    is_predicted = "code + 1 = array_position(shares, array_max(shares))"
    return publish(
        project(
            decoded_df,
            [ROW, problem.domain.target, "probability"],
            {"is_predicted": is_predicted},
        )
    )


def ridge_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict rents with ridge regression (L2-regularised least squares)."""
    return _fit_predict_linear(load_rent_problem(spark, data_dir), catalog.RIDGE)


def extra_trees_classifier(
    spark: SparkSession, data_dir: str, sizes: ModelSizes = SMALL_MODEL_SIZES
) -> DataFrame:
    """Predict ticket queues with extra trees, trained without bootstrap sampling."""
    return _fit_predict_trees(
        load_routing_problem(spark, data_dir, hold_out=True),
        catalog.EXTRA_TREES_CLASSIFIER,
        sizes,
    )


def extra_trees_regressor(
    spark: SparkSession, data_dir: str, sizes: ModelSizes = SMALL_MODEL_SIZES
) -> DataFrame:
    """Predict rents with extra trees, trained without bootstrap sampling."""
    return _fit_predict_trees(
        load_rent_problem(spark, data_dir, hold_out=True),
        catalog.EXTRA_TREES_REGRESSOR,
        sizes,
    )


def extra_trees_nodes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sizes: ModelSizes = SMALL_MODEL_SIZES,
) -> DataFrame:
    """Return the nodes of an extra trees cancellation model, with training row counts per node.

    Writes the ``nodes`` and the test ``probabilities`` to ``output``.
    """
    learner = catalog.EXTRA_TREES_CLASSIFIER.within(sizes)
    predictor = _fit_cancellation_model(spark, data_dir, learner)
    counts = {"row_count": "bigint(sums[0])", "positive_count": "bigint(sums[2])"}
    depth_limit = {"depth_limit": f"int({literal(learner.max_depth)})"}
    nodes = project(
        predictor.models[learner.name].nodes,
        ["tree_no", "node_path", "slot", "threshold"],
        counts | depth_limit,
    )
    return _write_nodes(
        nodes, predictor, data_dir, output or new_checkpoint_path(spark, "extra-trees")
    )


def random_forest_binary(
    spark: SparkSession, data_dir: str, sizes: ModelSizes = SMALL_MODEL_SIZES
) -> DataFrame:
    """Predict cancellations with a random forest trained on bootstrap samples."""
    return _fit_predict_trees(
        load_cancellation_problem(spark, data_dir, hold_out=True),
        catalog.RANDOM_FOREST,
        sizes,
    )


def random_forest_nodes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sizes: ModelSizes = SMALL_MODEL_SIZES,
) -> DataFrame:
    """Return the nodes of a random forest cancellation model on the wide features, with row and bootstrap counts.

    Writes the ``nodes``, the feature name mapping (``slots``) and the test ``probabilities`` to ``output``.
    """
    output = output or new_checkpoint_path(spark, "random-forest")
    learner = catalog.RANDOM_FOREST.within(sizes)
    predictor = _fit_cancellation_model(spark, data_dir, learner, wide=True)
    predictor.preprocessor.slot_names().drop("subset").write.parquet(f"{output}/slots")
    columns = {
        "slot": "bigint(slot)",
        "threshold": "threshold",
        "row_count": f"bigint(sums[{ROWS}])",
        "drawn_rows": f"bigint(sums[{DRAWN_ROWS}])",
        "draw_count": f"bigint(sums[{NEGATIVE_DRAWS}] + sums[{POSITIVE_DRAWS}])",
        "positive_draws": f"bigint(sums[{POSITIVE_DRAWS}])",
    }
    nodes = project(
        predictor.models[learner.name].nodes, ["tree_no", "node_path"], columns
    )
    return _write_nodes(nodes, predictor, data_dir, output)


def hist_boost_nodes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sizes: ModelSizes = SMALL_MODEL_SIZES,
) -> DataFrame:
    """Return the nodes of deep boosted trees for cancellations, with split order and gain.

    Writes the ``nodes`` and the test ``probabilities`` to ``output``.
    """
    learner = catalog.HIST_BOOST_BINARY.within(sizes)
    predictor = _fit_cancellation_model(spark, data_dir, learner)
    nodes = predictor.models[learner.name].nodes(spark)
    return _write_nodes(
        nodes,
        predictor,
        data_dir,
        output or new_checkpoint_path(spark, "boosted-trees"),
    )


def hist_boost_early_stop(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a full-size boosting model for ticket routing with early stopping and return its learning curve.

    Writes the test ``predictions`` and a report of the rounds used to ``output``.
    """
    output = output or new_checkpoint_path(spark, "early-stopping")
    problem = load_routing_problem(spark, data_dir).training_only()
    learner = replace(
        catalog.HIST_BOOST_MULTICLASS, stopping=EarlyStopping(above_rows=0)
    )
    predictor = problem.experiment(for_new_rows=True).predictor(learner)
    predictions = project(
        predictor.transform(TICKET.test(spark, data_dir), "output"),
        [ROW],
        _prediction_columns(problem, "output"),
    )
    decoded_df = problem.classes.with_classes(predictions, "prediction", TICKET.target)
    publish(project(decoded_df, [ROW, TICKET.target, "probability"])).write.parquet(
        f"{output}/predictions"
    )

    model = predictor.models[learner.name]
    write_report(
        spark, output, {"rounds_used": len(model.rounds), "round_limit": learner.rounds}
    )
    row_counts = model.curve.fitted_rows, model.curve.validation_rows
    losses = zip(model.curve.fitted_losses, model.curve.validation_losses)
    return create_local_table(
        spark,
        [
            (round_no, *row_counts, *round_losses)
            for round_no, round_losses in enumerate(losses)
        ],
        "round_no int, fitted_rows bigint, validation_rows bigint, fitted_loss double, validation_loss double",
    )


def hist_boost_binary(
    spark: SparkSession, data_dir: str, sizes: ModelSizes = SMALL_MODEL_SIZES
) -> DataFrame:
    """Predict cancellations with deep boosted trees, training the ``main`` and ``alt`` configurations together."""
    problem = load_cancellation_problem(spark, data_dir, hold_out=True)
    learners = {
        "main": catalog.HIST_BOOST_BINARY.within(sizes),
        "alt": catalog.HIST_BOOST_BINARY_ALT.within(sizes),
    }
    scores = _refit(problem, *learners.values())
    prediction_dfs = []
    for setting, learner in learners.items():
        key_columns = {"setting": literal(setting), SPLIT: SPLIT, ROW: ROW}
        prediction_dfs.append(
            project(
                scores,
                [],
                key_columns
                | _prediction_columns(problem, learner.name)
                | _model_size_columns(learner),
            )
        )
    return publish(reduce(DataFrame.union, prediction_dfs))


def hist_boost_multiclass(
    spark: SparkSession, data_dir: str, sizes: ModelSizes = SMALL_MODEL_SIZES
) -> DataFrame:
    """Predict ticket queues with boosted trees of at most 31 leaves."""
    return _fit_predict_trees(
        load_routing_problem(spark, data_dir, hold_out=True),
        catalog.HIST_BOOST_MULTICLASS,
        sizes,
    )


def hist_boost_regressor(
    spark: SparkSession, data_dir: str, sizes: ModelSizes = SMALL_MODEL_SIZES
) -> DataFrame:
    """Predict rents with boosted trees of at most 31 leaves."""
    return _fit_predict_trees(
        load_rent_problem(spark, data_dir, hold_out=True),
        catalog.HIST_BOOST_REGRESSOR,
        sizes,
    )


def gradient_boost_binary(
    spark: SparkSession, data_dir: str, sizes: ModelSizes = SMALL_MODEL_SIZES
) -> DataFrame:
    """Predict cancellations with shallow gradient-boosted trees."""
    return _fit_predict_trees(
        load_cancellation_problem(spark, data_dir, hold_out=True),
        catalog.GRADIENT_BOOST_BINARY,
        sizes,
    )


def gradient_boost_multiclass(
    spark: SparkSession, data_dir: str, sizes: ModelSizes = SMALL_MODEL_SIZES
) -> DataFrame:
    """Predict ticket queues with shallow gradient-boosted trees."""
    return _fit_predict_trees(
        load_routing_problem(spark, data_dir, hold_out=True),
        catalog.GRADIENT_BOOST_MULTICLASS,
        sizes,
    )


def gradient_boost_regressor(
    spark: SparkSession, data_dir: str, sizes: ModelSizes = SMALL_MODEL_SIZES
) -> DataFrame:
    """Predict rents with shallow gradient-boosted trees."""
    return _fit_predict_trees(
        load_rent_problem(spark, data_dir, hold_out=True),
        catalog.GRADIENT_BOOST_REGRESSOR,
        sizes,
    )


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge model's negative RMSE on each fixed fold, refitting preprocessing per fold."""
    train_df = assign_deterministic_folds(
        load_rent_problem(spark, data_dir).training_only().rows
    )
    experiment = Experiment(LISTING.inputs.gather(train_df), 0, [FIXED_FOLDS])
    cv_results = leaderboard.cross_validate(experiment, [catalog.RIDGE], FIXED_FOLDS)
    (ridge,) = cv_results.candidates
    return create_local_table(
        spark,
        [
            (fold, size, score, ridge.score)
            for (fold, size), score in zip(
                cv_results.fold_sizes.items(), ridge.fold_scores
            )
        ],
        "fold int, row_count bigint, score double, mean_score double",
    )


def model_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sizes: ModelSizes = SEARCH_SIZES,
) -> DataFrame:
    """Rank the candidate cancellation models by accuracy. Writes fold scores, sizes and timings to ``output``."""
    problem = load_cancellation_problem(spark, data_dir).training_only()
    _, cv_results, fold_count = rank_candidates(problem, sizes)
    write_report(spark, output or new_checkpoint_path(spark, "leaderboard"), cv_results)
    ranks = {
        candidate.name: rank for rank, candidate in enumerate(cv_results.ranked, 1)
    }
    return create_local_table(
        spark,
        [
            (
                candidate.name,
                position,
                fold_count,
                candidate.score,
                ranks.get(candidate.name),
            )
            for position, candidate in enumerate(cv_results.candidates, 1)
        ],
        "model string, list_pos int, fold_count int, score double, rank_no int",
    )


def rank_candidates(
    problem: Problem, sizes: ModelSizes, *other_fold_counts: int
) -> tuple[Experiment, leaderboard.Leaderboard, int]:
    """Cross-validate the candidate binary classifiers and return the experiment, leaderboard and fold count."""
    row_count = problem.count_fitted_rows()
    fold_count = default_fold_count(row_count)
    experiment = problem.experiment([fold_count, *other_fold_counts])
    is_medium = catalog.MEDIUM_TABLE_LIMITS.admits(
        row_count, problem.domain.inputs.width
    )
    learners = [
        learner.within(sizes)
        for learner in catalog.standard_candidates(BINARY, is_medium)
    ]
    cv_results = leaderboard.cross_validate(experiment, learners, fold_count)
    return experiment, cv_results, fold_count


def oof_predictions(
    spark: SparkSession, data_dir: str, sizes: ModelSizes = SEARCH_SIZES
) -> DataFrame:
    """Return out-of-fold predictions from a linear and a boosted model for each labelled booking."""
    problem = load_cancellation_problem(spark, data_dir).training_only()
    fold_count = default_fold_count(problem.count_fitted_rows())
    learners = [catalog.LOGISTIC_BINARY, catalog.GRADIENT_BOOST_BINARY.within(sizes)]
    scores = problem.experiment([fold_count]).out_of_fold(learners, fold_count).table
    output_columns = {learner.name: learner.name for learner in learners}
    unpivoted_df = unpivot(
        scores, [ROW, LABEL, FOLD], "member", "probability", output_columns, "double"
    )
    return publish(unpivoted_df.selectExpr(ROW, "member", LABEL, FOLD, "probability"))
