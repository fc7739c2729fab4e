"""Jobs that encode, impute and scale columns using statistics fitted on the training rows only."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unwrap_udt

from foldwright.concurrency import run_concurrently
from foldwright.features.target_encoding import (
    MAX_ENCODED_COLUMNS,
    TargetEncoder,
    rank_encoding_columns,
)
from foldwright.functions.numbers import finite_or_null
from foldwright.functions.sql import literal, quote
from foldwright.jobs.tables import (
    BOOKING,
    FIXED_FOLDS,
    LISTING,
    TICKET,
    load_labelled_bookings,
    publish,
    assign_deterministic_folds,
)
from foldwright.models.preprocessing import Preprocessor
from foldwright.models.scaling import NumericScale, fit_numeric_scales
from foldwright.models.vectors import ONE_HOT, ORDINAL
from foldwright.models.vocabulary import UNSEEN, Vocabulary, fit_modes
from foldwright.operators.cleaning import union_train_test
from foldwright.operators.folds import assign_folds
from foldwright.operators.frames import melt, project, unpivot, with_columns
from foldwright.operators.labels import NumericTarget
from foldwright.schema import FOLD, LABEL, ROW, SPLIT, numeric_columns
from foldwright.workspace import materialize

BOOKING_CATEGORIES = ("seller_code", "berth", "port")


def target_encode_oof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode the labelled bookings' categories with out-of-fold cancellation rates."""
    labelled = project(
        load_labelled_bookings(spark, data_dir), [ROW, LABEL, *BOOKING_CATEGORIES]
    )
    folds_df, fold_count = assign_folds(labelled, stratified=True)
    folds_df = materialize(folds_df)
    encoder = TargetEncoder.fit(folds_df, BOOKING_CATEGORIES, fold_count)
    return publish(
        project(encoder.transform(folds_df), [ROW, LABEL, FOLD, *encoder.outputs])
    )


def target_encode_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode the test bookings' categories with cancellation rates from all labelled bookings."""
    encoder = TargetEncoder.fit(
        load_labelled_bookings(spark, data_dir), BOOKING_CATEGORIES
    )
    return publish(
        project(
            encoder.transform(BOOKING.test(spark, data_dir)), [ROW, *encoder.outputs]
        )
    )


def target_encode_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode the top-ranked listing columns with mean rent: out-of-fold for train, all folds for test."""
    train = LISTING.train(spark, data_dir)
    target, ranked = run_concurrently(
        spark,
        lambda: NumericTarget.fit(train, LISTING.target),
        lambda: rank_encoding_columns(train.drop(LISTING.target)),
    )
    columns = [candidate.column for candidate in ranked[:MAX_ENCODED_COLUMNS]]
    folds_df = assign_deterministic_folds(
        project(train, [ROW, *columns], {LABEL: target.label})
    )
    encoder = TargetEncoder.fit(folds_df, columns, FIXED_FOLDS)
    encoded_df = encoder.transform(
        union_train_test(
            folds_df, project(LISTING.test(spark, data_dir), [ROW, *columns])
        )
    )
    encoded_exprs = dict(zip(columns, map(quote, encoder.outputs)))
    return publish(
        unpivot(
            encoded_df, [SPLIT, ROW], "column_name", "encoded", encoded_exprs, "double"
        )
    )


def _fit_listing_scales(
    spark: SparkSession, data_dir: str
) -> list[tuple[str, str, NumericScale]]:
    """Return the name, finite-value expression and training scale of each non-empty numeric listing column."""
    train = LISTING.features(spark, data_dir)
    exprs = {name: finite_or_null(quote(name)) for name in numeric_columns(train)}
    (scales,) = fit_numeric_scales(train, list(exprs.values()))
    return [
        (name, expr, scale)
        for (name, expr), scale in zip(exprs.items(), scales)
        if scale
    ]


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values in the test listings with the training medians."""
    groups = {
        name: {
            "imputed": f"coalesce({expr}, {literal(scale.fill)})",
            "was_gap": f"{expr} IS NULL",
        }
        for name, expr, scale in _fit_listing_scales(spark, data_dir)
    }
    return publish(
        melt(
            LISTING.test(spark, data_dir),
            [ROW],
            "column_name",
            groups,
            "imputed double, was_gap boolean",
        )
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardise the test listings' numeric columns using training statistics."""
    scaled = {
        name: scale.standardise(expr)
        for name, expr, scale in _fit_listing_scales(spark, data_dir)
    }
    return publish(
        unpivot(
            LISTING.test(spark, data_dir),
            [ROW],
            "column_name",
            "scaled",
            scaled,
            "double",
        )
    )


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null categories in the test bookings with the training modes."""
    modes = fit_modes(
        BOOKING.train(spark, data_dir),
        ("seller_code", "port", "berth", "fare_class", "insured"),
    )
    imputed = {
        name: f"coalesce({name}, {literal(mode)})" for name, mode in modes.items()
    }
    return publish(project(BOOKING.test(spark, data_dir), [ROW], imputed))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-hot indices for the test bookings. Rare categories share an index; unseen ones map to null."""
    vocabulary = Vocabulary.fit(BOOKING.train(spark, data_dir), BOOKING_CATEGORIES)
    indexed = vocabulary.attach(BOOKING.test(spark, data_dir), BOOKING_CATEGORIES)
    slot_counts = [column.slot_count for column in vocabulary.codes[0]]
    return publish(
        indexed.selectExpr(
            ROW, f"posexplode({vocabulary.slots()}) AS (place, code)"
        ).selectExpr(
            ROW,
            f"{literal(BOOKING_CATEGORIES)}[place] AS column_name",
            f"nullif(code, {UNSEEN}) AS slot",
            f"bigint({literal(slot_counts)}[place]) AS slot_count",
        )
    )


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the test bookings' categories as indices into the sorted training vocabulary, or -1 if unseen."""
    columns = ("seller_code", "berth", "guest_name")
    vocabulary = Vocabulary.fit(BOOKING.train(spark, data_dir), columns)
    df = with_columns(
        vocabulary.attach(BOOKING.test(spark, data_dir), columns),
        {"ordinals": vocabulary.ordinals()},
    )
    return publish(
        project(
            df,
            [ROW],
            {f"{name}__ordinal": f"ordinals[{i}]" for i, name in enumerate(columns)},
        )
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each test ticket's ``ohe`` and ``ord`` feature vectors and return their stored entries."""
    preprocessor = Preprocessor.fit(TICKET.inputs.gather(TICKET.train(spark, data_dir)))
    encoded = preprocessor.transform(TICKET.test(spark, data_dir))
    layouts = {"ohe": ONE_HOT, "ord": ORDINAL}
    vectors = encoded.withColumns(
        {
            name: unwrap_udt(preprocessor.packer().vectors(layout))
            for name, layout in layouts.items()
        }
    )
    groups = {
        name: {"slot": f"{name}.indices", "slot_value": f"{name}.values"}
        for name in layouts
    }
    long_df = melt(
        vectors, [ROW], "recipe", groups, "slot array<int>, slot_value array<double>"
    )
    return publish(
        long_df.selectExpr(ROW, "recipe", "inline(arrays_zip(slot, slot_value))")
    )
