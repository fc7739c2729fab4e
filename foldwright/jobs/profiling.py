"""Column profiling jobs that report the statistics behind type inference and feature selection."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from foldwright.concurrency import map_concurrently, run_concurrently
from foldwright.features import target_encoding, text
from foldwright.functions.text import SEPARATORS
from foldwright.jobs.tables import BOOKING, DOMAINS, LISTING, Domain, publish
from foldwright.operators.frames import create_local_table
from foldwright.operators.profiling import (
    ProfileMetric,
    is_id_name,
    non_negative_columns,
    profile_columns,
)
from foldwright.operators.roles import count_distinct, infer_task
from foldwright.operators.sampling import (
    LARGE_SAMPLE_SIZE,
    SMALL_SAMPLE_SIZE,
    take_first_values,
    sample_text,
)
from foldwright.operators.submission import Template
from foldwright.schema import ROW, data_columns, numeric_columns, text_columns


def _build_report(
    spark: SparkSession,
    data_dir: str,
    describe: Callable[[DataFrame], Iterable[tuple]],
    schema: str,
    domains: Sequence[Domain] = DOMAINS,
) -> DataFrame:
    """Run ``describe`` on each training table's features and tag the results with ``table_name``."""

    def build_rows(domain: Domain) -> list[tuple]:
        return [
            (f"{domain.name}_train", *row)
            for row in describe(domain.features(spark, data_dir))
        ]

    rows = [
        row
        for table_rows in map_concurrently(spark, build_rows, domains)
        for row in table_rows
    ]
    return create_local_table(
        spark, rows, f"table_name string, column_name string, {schema}"
    )


def _sample_and_profile(df: DataFrame, metric: ProfileMetric) -> list[tuple]:
    columns = text_columns(df)
    samples, profiles = run_concurrently(
        df.sparkSession,
        lambda: sample_text(df, columns),
        lambda: profile_columns(df, columns, metric),
    )
    return [(name, samples[name], profiles[name]) for name in columns]


def detect_numeric_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect numeric text columns from their first values, and report full-column match counts for comparison."""

    def describe(df: DataFrame) -> Iterable[tuple]:
        for name, sample, profile in _sample_and_profile(
            df, ProfileMetric.NUMERIC_TEXT
        ):
            sample_stats = (
                sample.numeric_sample_size,
                sample.numeric_matches,
                sample.is_numeric_like,
            )
            yield name, *sample_stats, profile.non_null, profile.numeric_matches

    schema = "sample_size bigint, sample_matches bigint, is_numeric_like boolean, non_null bigint, all_matches bigint"
    return _build_report(spark, data_dir, describe, schema)


def detect_structured_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values containing each separator per text column, and detect the column's delimiter."""

    def describe(df: DataFrame) -> Iterable[tuple]:
        for name, sample, profile in _sample_and_profile(df, ProfileMetric.SEPARATORS):
            common_separators = sample.value_separators
            for separator, all_hits in zip(SEPARATORS, profile.separator_hits):
                counts = len(sample.values), sample.separator_hits(separator), all_hits
                yield name, separator, *counts, separator in common_separators, separator in common_separators[
                    :1
                ]

    schema = """separator string, sample_size bigint, sample_hits bigint, all_hits bigint,
                qualifies boolean, is_first boolean"""
    return _build_report(spark, data_dir, describe, schema)


def detect_boolean_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect text, integer and boolean columns that contain only a few distinct boolean tokens."""

    def describe(df: DataFrame) -> Iterable[tuple]:
        columns = [
            name for name in data_columns(df) if dict(df.dtypes)[name] != "double"
        ]
        for name, profile in profile_columns(
            df, columns, ProfileMetric.FLAG_TOKENS
        ).items():
            yield name, profile.flag_spellings, profile.non_flags, profile.is_flag

    return _build_report(
        spark,
        data_dir,
        describe,
        "known_tokens int, other_rows bigint, is_boolean boolean",
    )


def detect_id_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect identifier columns by name or by nearly unique values."""

    def describe(df: DataFrame) -> Iterable[tuple]:
        for name, profile in profile_columns(
            df, data_columns(df), ProfileMetric.DISTINCT
        ).items():
            id_flags = is_id_name(name), profile.has_id_values, profile.is_id
            yield name, profile.non_null, profile.distinct, profile.mean_length, *id_flags

    schema = """non_null bigint, distinct_count bigint, mean_length double,
                by_name boolean, by_value boolean, is_id boolean"""
    return _build_report(spark, data_dir, describe, schema)


def detect_nonnegative_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect mostly non-negative numeric columns, and flag those selected for row statistics."""

    def describe(df: DataFrame) -> Iterable[tuple]:
        profiles = profile_columns(df, numeric_columns(df), ProfileMetric.SIGNS)
        selected_columns = non_negative_columns(profiles)
        for name, profile in profiles.items():
            yield name, profile.non_null, profile.non_negative, profile.is_non_negative, name in selected_columns

    schema = "non_null bigint, non_negative bigint, qualifies boolean, selected boolean"
    return _build_report(spark, data_dir, describe, schema)


def rank_cross_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the text columns eligible for feature crosses by descending duplicate ratio."""

    def describe(df: DataFrame) -> Iterable[tuple]:
        ranked = text.rank_cross_columns(
            profile_columns(df, text_columns(df), ProfileMetric.DISTINCT)
        )
        for rank, profile in enumerate(ranked, 1):
            is_selected = rank <= text.MAX_CROSS_COLUMNS and len(ranked) > 1
            yield profile.name, profile.category_count, float(
                text.duplicate_ratio(profile)
            ), rank, is_selected

    return _build_report(
        spark,
        data_dir,
        describe,
        "distinct_count bigint, score double, rank_no int, selected boolean",
    )


def rank_encoding_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the text columns eligible for target encoding in the binary and regression datasets."""

    def describe(df: DataFrame) -> Iterable[tuple]:
        for rank, candidate in enumerate(target_encoding.rank_encoding_columns(df), 1):
            is_selected = rank <= target_encoding.MAX_ENCODED_COLUMNS
            yield candidate.column, candidate.category_count, candidate.has_separator, float(
                candidate.score
            ), rank, is_selected

    schema = "distinct_count bigint, has_separator boolean, score double, rank_no int, selected boolean"
    return _build_report(spark, data_dir, describe, schema, (BOOKING, LISTING))


def head_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first values of each booking text column, as sampled for type inference."""
    bookings = BOOKING.train(spark, data_dir)

    def take_sample(kind: str, size: int, skip_nulls: bool) -> DataFrame:
        return take_first_values(
            bookings, text_columns(bookings), size, skip_nulls=skip_nulls
        ).selectExpr(
            "column_name",
            f"'{kind}' AS sample_kind",
            "sample_no",
            ROW,
            "coalesce(cell, '') AS cell",
        )

    return publish(
        take_sample("non_null", SMALL_SAMPLE_SIZE, True).union(
            take_sample("all_rows", LARGE_SAMPLE_SIZE, False)
        )
    )


def profile_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinalities and medians of the booking columns using fixed-size sketches."""
    bookings = BOOKING.features(spark, data_dir)
    profiles = profile_columns(
        bookings,
        data_columns(bookings),
        ProfileMetric.DISTINCT_ESTIMATE,
        ProfileMetric.MEDIAN_ESTIMATE,
    )
    return create_local_table(
        spark,
        [
            (name, p.non_null, p.distinct, p.is_nearly_unique, p.median_estimate)
            for name, p in profiles.items()
        ],
        "column_name string, non_null bigint, distinct_estimate bigint, nearly_unique boolean, median_estimate double",
    )


def infer_task_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each dataset's task type from its template format and number of distinct targets."""

    def describe(domain: Domain) -> tuple:
        template = Template.of(domain.template(spark, data_dir))
        distinct_targets = count_distinct(domain.train(spark, data_dir), domain.target)
        return (
            domain.name,
            template.format,
            distinct_targets,
            infer_task(template.format, distinct_targets),
        )

    schema = (
        "dataset string, template_format string, distinct_targets bigint, task string"
    )
    return create_local_table(spark, map_concurrently(spark, describe, DOMAINS), schema)
