"""Jobs on precomputed scores: evaluation, threshold tuning, blending and group consensus."""

from pyspark.sql import DataFrame, SparkSession

from foldwright.concurrency import run_concurrently
from foldwright.functions.flags import format_boolean
from foldwright.functions.numbers import NULL_DOUBLE, finite_or_null
from foldwright.functions.sql import literal
from foldwright.jobs.tables import (
    BOOKING,
    LISTING,
    RISK_SCORES,
    load_labelled_bookings,
    publish,
)
from foldwright.models.stacking import fit_stack
from foldwright.operators import blending, consensus, metrics, thresholds
from foldwright.operators.frames import create_local_table, project, with_columns
from foldwright.operators.labels import NumericTarget
from foldwright.operators.submission import ANSWER, ANSWER_ID, Template
from foldwright.schema import LABEL, POSITION, ROW
from foldwright.sources.csv_writer import write_submission
from foldwright.workspace import materialize, new_checkpoint_path

_MEMBERS = {name: name for name in RISK_SCORES}


def _read_complete_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return blending.complete_rows(load_labelled_bookings(spark, data_dir), RISK_SCORES)


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of each bureau's cancellation predictions."""
    return metrics.member_accuracy(load_labelled_bookings(spark, data_dir), RISK_SCORES)


def neg_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the negative RMSE of the prior rent as a predictor of the new rent."""
    listings = LISTING.train(spark, data_dir)
    target = NumericTarget.fit(listings, LISTING.target)
    predictions = project(
        listings, [], {LABEL: target.label, "estimate": finite_or_null("prior_rent")}
    )
    return project(
        predictions,
        [],
        {
            "row_count": f"count({LABEL} - estimate)",
            "score": metrics.neg_rmse("estimate"),
        },
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bureau's accuracy at every threshold from 0.42 to 0.58, and flag the best."""
    return thresholds.threshold_sweep(
        load_labelled_bookings(spark, data_dir), _MEMBERS
    ).selectExpr(
        "member",
        f"tick - {thresholds.WIDE_GRID.start} AS step_no",
        f"tick / {thresholds.TICKS_PER_UNIT} AS threshold",
        "row_count",
        "correct_count",
        "try_divide(correct_count, row_count) AS accuracy",
        "row_number() OVER (PARTITION BY member ORDER BY correct_count DESC, tick) = 1 AS is_best",
    )


def tune_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bureau's decision threshold under every tuning rule and policy."""
    labelled_df = load_labelled_bookings(spark, data_dir)
    sweeps, labelled_count = run_concurrently(
        spark,
        lambda: thresholds.collect_sweeps(labelled_df, _MEMBERS),
        labelled_df.count,
    )
    rules = {"single": thresholds.SINGLE_MODEL_RULE, "fast": thresholds.FAST_BLEND_RULE}
    rules |= dict.fromkeys(thresholds.POLICIES, thresholds.FULL_BLEND_RULE)
    rows = []
    for member, sweep in sweeps.items():
        for setting, rule in rules.items():
            result = rule.tune_with_evidence(sweep, labelled_count)
            rows.append(
                (
                    member,
                    setting,
                    thresholds.apply_policy(result.threshold, setting),
                    result.accuracy,
                )
            )
    return create_local_table(
        spark, rows, "member string, setting string, threshold double, accuracy double"
    )


def filter_complete_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the bureau scores are complete enough to blend, and which have no missing test values."""
    train_coverage, test_coverage = run_concurrently(
        spark,
        lambda: blending.measure_coverage(
            load_labelled_bookings(spark, data_dir), RISK_SCORES
        ),
        lambda: blending.measure_coverage(BOOKING.test(spark, data_dir), RISK_SCORES),
    )
    usable_members = test_coverage.gapless_members
    can_blend = train_coverage.is_enough_to_blend and bool(usable_members)
    return create_local_table(
        spark,
        [
            (
                name,
                train_coverage.gaps[name],
                test_coverage.gaps[name],
                name in usable_members,
                train_coverage.complete_rows,
                can_blend,
            )
            for name in RISK_SCORES
        ],
        "member string, train_gaps bigint, test_gaps bigint, usable boolean, complete_rows bigint, can_blend boolean",
    )


def weighted_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the bureau scores, weighted by accuracy raised to the powers 1, 2 and 3."""
    complete_df = _read_complete_bookings(spark, data_dir)
    scores = blending.score_members(complete_df, RISK_SCORES)
    return publish(
        project(
            complete_df,
            [ROW],
            {f"blend_{n}": blending.weighted_blend(scores, n) for n in (1, 2, 3)},
        )
    )


def stack_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test bookings with a logistic meta-model trained on the bureau scores."""
    meta_model = fit_stack(_read_complete_bookings(spark, data_dir), RISK_SCORES)
    output_columns = {
        "chosen_c": literal(meta_model.c),
        "probability": meta_model.probability,
    }
    return publish(project(BOOKING.test(spark, data_dir), [ROW], output_columns))


def select_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare blends of the first two bureaus at tuned thresholds, using the third as the stacked prediction."""
    complete_df = _read_complete_bookings(spark, data_dir)
    *members, stack_col = RISK_SCORES
    tuning_results = blending.tune_configs(
        complete_df,
        blending.blend_configs(blending.score_members(complete_df, members), stack_col),
    )
    return create_local_table(
        spark,
        [
            (
                name,
                result.threshold,
                result.accuracy,
                name == blending.select_best_config(tuning_results),
            )
            for name, result in tuning_results.items()
        ],
        "config string, threshold double, accuracy double, chosen boolean",
    )


def group_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the cancellation label purity of the prefix groups in each delimited booking column."""
    groupings = consensus.measure_groupings(load_labelled_bookings(spark, data_dir))
    best_grouping = consensus.choose_grouping(groupings)
    return create_local_table(
        spark,
        [
            (*vars(grouping).values(), grouping is best_grouping)
            for grouping in groupings
        ],
        "column_name string, separator string, group_count bigint, purity double, gain double, chosen boolean",
    )


def _apply_party_consensus(bookings: DataFrame, probability_expr: str) -> DataFrame:
    scored_df = project(bookings, [ROW, "booking_id"], {"own": probability_expr}).where(
        "own IS NOT NULL"
    )
    return consensus.apply_group_consensus(scored_df, "own", "booking_id", "_")


def group_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink the first bureau's test scores toward the booking party's mean where that mean is confident."""
    adjusted_df = _apply_party_consensus(
        BOOKING.test(spark, data_dir), finite_or_null(RISK_SCORES[0])
    )
    return publish(adjusted_df.selectExpr(ROW, "group_size", "group_mean", "adjusted"))


def scores_to_submission(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write a submission using only the bureau scores, and return it with the probabilities."""
    test_df = BOOKING.test(spark, data_dir)
    template, scores, coverage = run_concurrently(
        spark,
        lambda: Template.of(BOOKING.template(spark, data_dir)),
        lambda: blending.score_members(
            _read_complete_bookings(spark, data_dir), RISK_SCORES
        ),
        lambda: blending.measure_coverage(test_df, RISK_SCORES),
    )
    if members := coverage.gapless_members:
        adjusted_df = _apply_party_consensus(
            test_df,
            blending.weighted_blend({name: scores[name] for name in members}, 2),
        )
        prediction_expr = format_boolean(
            f"adjusted >= {literal(thresholds.DEFAULT_THRESHOLD)}"
        )
        filled_df = template.fill(
            project(
                adjusted_df,
                [ROW],
                {
                    ANSWER_ID: "booking_id",
                    ANSWER: prediction_expr,
                    "probability": "adjusted",
                },
            )
        )
    else:
        filled_df = with_columns(
            template.fallback(test_df), {"probability": NULL_DOUBLE}
        )

    filled_df = materialize(filled_df)
    submission = filled_df.drop("probability")
    template.require_valid(submission)
    write_submission(
        submission,
        output or new_checkpoint_path(spark, "submission"),
        single_file=single_file,
    )
    return publish(
        filled_df.selectExpr(POSITION, "booking_id", "probability", BOOKING.target)
    )
