"""Jobs that clean raw tables and targets for modelling and assign cross-validation folds."""

from pyspark.sql import DataFrame, SparkSession

from foldwright.concurrency import map_concurrently
from foldwright.functions.sql import literal, identity_projection
from foldwright.jobs.tables import (
    BOOKING,
    LISTING,
    TICKET,
    Domain,
    load_labelled_bookings,
    publish,
    write_report,
)
from foldwright.operators import cleaning
from foldwright.operators.folds import assign_folds
from foldwright.operators.frames import melt, project, unpivot
from foldwright.operators.labels import ClassTarget, NumericTarget
from foldwright.operators.ordering import with_position
from foldwright.operators.profiling import ProfileMetric, profile_columns
from foldwright.operators.sampling import sample_text
from foldwright.schema import (
    FOLD,
    LABEL,
    POSITION,
    ROW,
    SPLIT,
    data_columns,
    text_columns,
)
from foldwright.workspace import new_checkpoint_path


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and unpivot the listings' mostly numeric string columns. Unparseable values become null."""
    listings = LISTING.features(spark, data_dir)
    parsed = cleaning.coerce_numeric(sample_text(listings, text_columns(listings)))
    return publish(unpivot(listings, [ROW], "column_name", "parsed", parsed, "double"))


def normalize_booleans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the listings' mostly non-null boolean-like columns to 0 or 1 and unpivot them."""
    listings = LISTING.features(spark, data_dir)
    flags = cleaning.normalize_booleans(
        profile_columns(listings, data_columns(listings), ProfileMetric.FLAG_TOKENS)
    )
    return publish(unpivot(listings, [ROW], "column_name", "flag", flags, "int"))


def prune_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the ticket features, dropping identifier columns and replacing non-finite numbers with null."""
    tickets = TICKET.features(spark, data_dir)
    profiles = profile_columns(tickets, data_columns(tickets), ProfileMetric.DISTINCT)
    pruned = cleaning.prune_features(tickets, identity_projection(profiles), profiles)
    text_cols = text_columns(tickets)
    groups = {
        name: {"text_value" if name in text_cols else "number_value": expr}
        for name, expr in pruned.items()
    }
    return publish(
        melt(
            tickets,
            [ROW],
            "column_name",
            groups,
            "number_value double, text_value string",
        )
    )


def align_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the test tickets to the training feature schema."""
    return publish(
        cleaning.align_columns(
            TICKET.test(spark, data_dir), dict(TICKET.features(spark, data_dir).dtypes)
        )
    )


def stack_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the training and test tickets and add row positions, so features can be computed over both."""
    combined = cleaning.union_train_test(
        TICKET.features(spark, data_dir), TICKET.test(spark, data_dir)
    )
    return publish(
        project(
            with_position(combined), [SPLIT, ROW, POSITION, *data_columns(combined)]
        )
    )


def encode_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode the targets of the labelled bookings and tickets as class indices.

    Each dataset's label mapping and unlabelled row count are written to ``output``.
    """
    output = output or new_checkpoint_path(spark, "labels")

    def encode(domain: Domain) -> DataFrame:
        train = domain.train(spark, data_dir)
        target = ClassTarget.fit(train, domain.target)
        target.classes(spark).write.parquet(f"{output}/{domain.name}/classes")
        write_report(
            spark,
            f"{output}/{domain.name}",
            {"unlabelled_rows": target.unlabelled_rows},
        )
        columns = {
            "dataset": literal(domain.name),
            ROW: ROW,
            "code": LABEL,
            "task": literal(target.task),
        }
        return project(
            target.with_labels(train.where(f"{target.value} IS NOT NULL")), [], columns
        )

    bookings, tickets = map_concurrently(spark, encode, (BOOKING, TICKET))
    return publish(bookings.union(tickets))


def clean_regression_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listing's rent as a number, imputing the median for missing or unparseable values."""
    listings = LISTING.train(spark, data_dir)
    target = NumericTarget.fit(listings, LISTING.target)
    return publish(
        project(
            listings,
            [ROW],
            {"target": target.label, "was_filled": f"{target.value} IS NULL"},
        )
    )


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the listings to shuffled folds of equal size."""
    folds_df, fold_count = assign_folds(LISTING.train(spark, data_dir))
    return publish(folds_df.selectExpr(ROW, f"{fold_count} AS fold_count", FOLD))


def stratified_kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled bookings to shuffled folds, stratified by the cancellation label."""
    folds_df, fold_count = assign_folds(
        load_labelled_bookings(spark, data_dir), stratified=True
    )
    return publish(folds_df.selectExpr(ROW, LABEL, f"{fold_count} AS fold_count", FOLD))
