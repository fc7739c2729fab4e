"""Automatic feature generation based on data profiling.

The number of Spark jobs does not grow with the number of columns: columns are sampled, profiled
and counted together, and independent jobs run concurrently.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import islice
from operator import or_

from pyspark.sql import DataFrame

from foldwright.concurrency import run_concurrently
from foldwright.errors import DatasetError
from foldwright.features import numeric, text
from foldwright.features.groups import fit_group_features, group_key
from foldwright.features.steps import (
    CountOf,
    Derive,
    FeatureModel,
    Features,
    Step,
    apply_steps,
    fit_frequency_encoding,
    named,
    get_row_local_features,
)
from foldwright.functions.numbers import number, row_statistics
from foldwright.functions.sql import array, quote, identity_projection
from foldwright.functions.text import string_profile
from foldwright.operators.cleaning import (
    coerce_numeric,
    normalize_booleans,
    prune_features,
)
from foldwright.operators.frames import project, with_columns, empty_like
from foldwright.operators.profiling import (
    MAX_NON_NEGATIVE_COLUMNS,
    ProfileMetric,
    Profiles,
    ValueCounts,
    profile_columns,
    profile_numeric_columns,
)
from foldwright.operators.sampling import TextSample, sample_text
from foldwright.schema import data_columns, numeric_columns, text_columns

_ROW_STAT_INPUTS = "_summed"


@dataclass(frozen=True)
class FeatureSettings:
    """Column limits for each feature family. Columns are selected in schema order.

    If ``exact`` is False, cardinalities and quantiles are approximated in single scans, which can
    change decisions near a threshold. ``keep_columns`` are retained even if they look like
    identifiers, such as a price or a column named ``paid``.
    """

    missing_flags: int = numeric.MAX_MISSING_FLAGS
    transformed_columns: int = numeric.MAX_TRANSFORMED_COLUMNS
    profiled_columns: int = 10
    split_columns: int = text.MAX_SPLIT_COLUMNS
    cross_columns: int = text.MAX_CROSS_COLUMNS
    cross_pairs: int = text.MAX_CROSS_PAIRS
    row_statistic_columns: int = MAX_NON_NEGATIVE_COLUMNS
    group_keys: int = 3
    group_values: int = 6
    flag_interactions: bool = True
    exact: bool = True
    keep_columns: tuple[str, ...] = ()

    def lean(self) -> "FeatureSettings":
        """Return a copy with group statistics and flag interactions disabled."""
        return replace(self, group_keys=0, flag_interactions=False)

    @property
    def cardinality(self) -> ProfileMetric:
        return ProfileMetric.DISTINCT if self.exact else ProfileMetric.DISTINCT_ESTIMATE


ALL_FEATURES = FeatureSettings()
REDUCED_FEATURES = FeatureSettings(
    profiled_columns=6, split_columns=3, cross_columns=3, cross_pairs=3
)


@dataclass(frozen=True)
class _InputProfile:
    """Profiling results for the input columns. ``profiles`` describes them after type coercion."""

    samples: dict[str, TextSample]
    raw_profiles: Profiles
    profiles: Profiles
    retyped: dict[str, str]
    splits: list[text.SplitSpec]

    @property
    def texts(self) -> list[str]:
        return [name for name in self.samples if name not in self.retyped]

    @property
    def numbers(self) -> list[str]:
        return [
            name
            for name in self.profiles
            if name not in self.samples or name in self.retyped
        ]


def fit_features(
    df: DataFrame, settings: FeatureSettings = ALL_FEATURES
) -> FeatureModel:
    """Fit a feature model on a DataFrame of bigint, double, boolean and string columns.

    The output order is: type-coerced inputs, missing indicators, numeric transforms, text profiles,
    parts of delimited text, feature crosses, row statistics, group statistics and flag interactions.
    The last three select from all preceding numeric features, including derived ones.
    Identifier columns are dropped last, so features derived from them are retained.
    """
    inputs = _profile_inputs(df, settings)
    text_features, token_exprs = _build_text_features(inputs, settings)
    group_keys = _select_group_keys(inputs, settings)
    _validate_unique_names([*df.columns, *token_exprs, *group_keys])
    # Use a single projection so that "-12" is both parsed as a number and split as delimited text.
    prepare_step = Derive(inputs.retyped | token_exprs | group_keys)
    prepared_df = prepare_step.transform(df)

    numeric_features, (text_profiles, frequency_step, encoded_text_features) = (
        run_concurrently(
            df.sparkSession,
            lambda: _build_numeric_features(prepared_df, inputs, settings),
            lambda: _fit_crosses_and_frequencies(
                prepared_df, inputs, text_features, settings
            ),
        )
    )
    base_families = [
        identity_projection(inputs.profiles),
        numeric_features,
        encoded_text_features,
    ]
    base_features = reduce(or_, base_families)
    schema_df = project(
        frequency_step.transform(empty_like(prepared_df)), [], base_features
    )
    numbers = {name: base_features[name] for name in numeric_columns(schema_df)}
    row_stat_inputs = _select_row_stat_inputs(prepared_df, inputs, numbers, settings)
    row_stats = row_statistics(_ROW_STAT_INPUTS) if row_stat_inputs else {}
    numbers |= identity_projection(row_stats)

    # Lookups may shuffle, so keep rows narrow until the final projection.
    row_stat_steps = Derive({_ROW_STAT_INPUTS: array(row_stat_inputs)}), Derive(
        row_stats
    )
    group_values = {
        name: number(sql)
        for name, sql in islice(numbers.items(), settings.group_values)
    }
    needs_counts = group_keys and not group_values.keys() <= {
        *inputs.profiles,
        *numeric_features,
    }
    group_input_df = (
        apply_steps(df, [prepare_step, frequency_step, *row_stat_steps])
        if needs_counts
        else prepared_df
    )
    group_step, group_features = fit_group_features(
        group_input_df, identity_projection(group_keys), group_values
    )
    steps = [prepare_step, frequency_step, group_step, *row_stat_steps]
    interactions = (
        _build_interactions(prepared_df, numbers, text_profiles)
        if settings.flag_interactions
        else {}
    )

    families = [
        *base_families,
        identity_projection(row_stats),
        group_features,
        interactions,
    ]
    _validate_unique_names([name for family in families for name in family])
    droppable = {
        name: profile
        for name, profile in inputs.raw_profiles.items()
        if name not in settings.keep_columns
    }
    selected_features = prune_features(
        apply_steps(empty_like(df), steps), reduce(or_, families), droppable
    )
    return FeatureModel(
        steps, selected_features, expensive=[*group_features, *interactions]
    )


def _profile_inputs(df: DataFrame, settings: FeatureSettings) -> _InputProfile:
    def sample_and_profile() -> tuple:
        samples = sample_text(df, text_columns(df))
        numeric_casts = coerce_numeric(samples)
        numeric_profiles, splits = run_concurrently(
            df.sparkSession,
            lambda: profile_numeric_inputs(numeric_casts),
            lambda: text.fit_splits(df, samples, settings.split_columns),
        )
        return samples, numeric_casts, numeric_profiles, splits

    def profile_numeric_inputs(numeric_casts: dict[str, str]) -> Profiles:
        """Profile the numeric columns and the text columns coerced to numeric in one scan."""
        columns = numeric_columns(df)
        metrics = (ProfileMetric.SIGNS, ProfileMetric.FLAG_TOKENS)
        coerced_df = with_columns(df, numeric_casts)
        if settings.exact:
            return profile_numeric_columns(
                coerced_df, columns, *metrics, others=list(numeric_casts)
            )
        return profile_columns(
            coerced_df,
            [*columns, *numeric_casts],
            ProfileMetric.DISTINCT_ESTIMATE,
            *metrics,
        )

    text_profiles, (samples, numeric_casts, numeric_profiles, splits) = (
        run_concurrently(
            df.sparkSession,
            lambda: profile_columns(
                df, text_columns(df), settings.cardinality, ProfileMetric.FLAG_TOKENS
            ),
            sample_and_profile,
        )
    )
    raw_profiles = {
        name: text_profiles.get(name) or numeric_profiles[name]
        for name in data_columns(df)
    }
    profiles = raw_profiles | numeric_profiles
    flag_casts = normalize_booleans(profiles)
    profiles |= {
        name: replace(profiles[name], distinct=2, non_negative=profiles[name].non_null)
        for name in flag_casts
    }
    return _InputProfile(
        samples, raw_profiles, profiles, numeric_casts | flag_casts, splits
    )


def _build_text_features(
    inputs: _InputProfile, settings: FeatureSettings
) -> tuple[Features, dict[str, str]]:
    """Return the ordered text features, and the token and split-part expressions that must be computed first."""
    features, token_exprs = {}, {}
    for name in inputs.texts[: settings.profiled_columns]:
        token_features = named(name, text.edge_token_fields(quote(name)))
        features |= named(name, string_profile(quote(name))) | token_features
        token_exprs |= get_row_local_features(token_features)
    for split in inputs.splits:
        split_features = named(split.column, split.fields)
        features |= split_features
        token_exprs |= get_row_local_features(split_features)
    column_refs = {sql: quote(name) for name, sql in token_exprs.items()}
    column_refs |= {
        CountOf(sql): CountOf(column) for sql, column in column_refs.items()
    }
    return {
        name: column_refs.get(feature, feature) for name, feature in features.items()
    }, token_exprs


def _select_group_keys(
    inputs: _InputProfile, settings: FeatureSettings
) -> dict[str, str]:
    keys = (
        (f"{name}__groupkey", group_key(name, sample.split_separators[0]))
        for name, sample in inputs.samples.items()
        if sample.split_separators
    )
    return dict(islice(keys, settings.group_keys))


def _build_numeric_features(
    prepared_df: DataFrame, inputs: _InputProfile, settings: FeatureSettings
) -> dict[str, str]:
    profiles = {
        name: inputs.profiles[name]
        for name in inputs.numbers[: settings.transformed_columns]
    }
    scaled_features = numeric.robust_features(
        prepared_df, profiles, exact=settings.exact
    )
    features = numeric.missingness_features(
        inputs.numbers, inputs.texts, settings.missing_flags
    )
    for name, profile in profiles.items():
        features |= numeric.power_features(profile)
        features |= {
            feature: sql
            for feature, sql in scaled_features.items()
            if feature == f"{name}__z_like"
        }
    return features


def _fit_crosses_and_frequencies(
    prepared_df: DataFrame,
    inputs: _InputProfile,
    text_features: Features,
    settings: FeatureSettings,
) -> tuple[Profiles, Step, dict[str, str]]:
    """Profile derived text columns, cross the lowest-cardinality columns, and fit the frequency encoding."""
    derived_cols = [
        name for name in text_columns(prepared_df) if name not in inputs.profiles
    ]
    profiles = {name: inputs.profiles[name] for name in inputs.texts}
    # Exact profiling already counts every token and split part, so reuse those counts for frequency encoding.
    value_counts = (
        ValueCounts.of(prepared_df, derived_cols)
        if derived_cols and settings.exact
        else None
    )
    profiles |= profile_columns(
        prepared_df,
        derived_cols,
        settings.cardinality,
        ProfileMetric.FLAG_TOKENS,
        known=value_counts,
    )

    cross_candidates = {
        name: profiles[name]
        for name in [*inputs.texts, *text_features]
        if name in profiles
    }
    cross_cols = [
        profile.name
        for profile in text.rank_cross_columns(cross_candidates)[
            : settings.cross_columns
        ]
    ]
    crosses = {}
    for name, sql in text.cross_pairs(cross_cols, settings.cross_pairs).items():
        crosses |= {name: sql, f"{name}__freq": CountOf(sql)}
    return profiles, *fit_frequency_encoding(
        prepared_df, text_features | crosses, value_counts
    )


def _select_row_stat_inputs(
    prepared_df: DataFrame,
    inputs: _InputProfile,
    numbers: Mapping[str, str],
    settings: FeatureSettings,
) -> list[str]:
    """Select the first mostly non-negative numeric features as inputs to the row statistics."""
    limit = settings.row_statistic_columns
    candidates = [
        name
        for name in numbers
        if name not in inputs.profiles or inputs.profiles[name].is_non_negative
    ]
    # All other derived numeric features are counts, flags, squares or logarithms, which cannot be negative.
    signed_cols = [
        name
        for name in candidates
        if name not in inputs.profiles and name.endswith(("__z_like", "_part1_num"))
    ]
    if not set(signed_cols).isdisjoint(candidates[:limit]):
        sign_profiles = profile_columns(
            project(prepared_df, [], {name: numbers[name] for name in signed_cols}),
            signed_cols,
            ProfileMetric.SIGNS,
        )
        candidates = [
            name
            for name in candidates
            if name not in sign_profiles or sign_profiles[name].is_non_negative
        ]
    return [number(numbers[name]) for name in candidates[:limit]]


def _build_interactions(
    prepared_df: DataFrame, numbers: Mapping[str, str], text_profiles: Profiles
) -> dict[str, str]:
    """Build interaction features for flag columns that had too many nulls to be coerced to numeric."""
    flag_exprs = numeric.select_flag_features(prepared_df, text_profiles)
    features = {}
    for pair, fields in numeric.flag_interactions(flag_exprs, numbers).items():
        features |= named(pair, fields)
    return features


def _validate_unique_names(names: Sequence[str]) -> None:
    duplicates = [
        name
        for name, count in Counter(name.lower() for name in names).items()
        if count > 1
    ]
    if duplicates:
        raise DatasetError(
            f"input columns clash with the names of derived features: {duplicates}"
        )
