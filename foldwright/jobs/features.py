"""Feature engineering jobs for individual feature families and the full feature set."""

from pyspark.sql import DataFrame, SparkSession

from foldwright.concurrency import run_concurrently
from foldwright.features import numeric, text
from foldwright.features.groups import (
    STATISTICS,
    fit_group_features,
    fit_group_table,
    group_fields,
    group_key,
)
from foldwright.features.steps import (
    CountOf,
    FeatureModel,
    Features,
    fit_frequency_encoding,
    named,
)
from foldwright.features.synthesis import ALL_FEATURES, FeatureSettings, fit_features
from foldwright.functions import text as text_functions
from foldwright.functions.numbers import finite_or_null, number, row_statistics
from foldwright.functions.sql import array, literal, quote, identity_projection
from foldwright.jobs.tables import BOOKING, LISTING, ORDER_COLUMN, TICKET, publish
from foldwright.operators.cleaning import (
    align_columns,
    prune_features,
    union_train_test,
)
from foldwright.operators.frames import (
    aggregate,
    melt,
    project,
    spread,
    unpivot,
    with_columns,
)
from foldwright.operators.lookup import ENTRY
from foldwright.operators.profiling import (
    ProfileMetric,
    non_negative_columns,
    profile_columns,
)
from foldwright.operators.sampling import sample_text
from foldwright.schema import ROW, SPLIT, TEST, numeric_columns, row_key, text_columns
from foldwright.sources.artifacts import has_artifact, load_artifact, save_artifact
from foldwright.workspace import new_checkpoint_path

# Booking columns whose prefix is a group key, mapped to their separators.
BOOKING_GROUPS = {"booking_id": "_", "berth": "/", "booked_on": "-"}
BOOKING_AMOUNTS = ("age", "nights", "fare", "meal_spend", "shop_spend", "balance")


def _read_all_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_train_test(
        BOOKING.features(spark, data_dir), BOOKING.test(spark, data_dir)
    )


def _unpivot_features(df: DataFrame, features: dict[str, str]) -> DataFrame:
    long_df = unpivot(df, [ROW], "feature", "value", features, "double")
    return publish(
        project(long_df, [ROW, "feature"], {"feature_value": finite_or_null("value")})
    )


def _explode_feature_groups(
    df: DataFrame, name_column: str, groups: dict[str, Features], schema: str
) -> DataFrame:
    """Return one row per input row and feature group, computing any frequency features."""
    features = {
        name: feature
        for prefix, fields in groups.items()
        for name, feature in named(prefix, fields).items()
    }
    encoder, columns = fit_frequency_encoding(df, features)
    exprs = {
        prefix: {field: columns[f"{prefix}__{field}"] for field in fields}
        for prefix, fields in groups.items()
    }
    return publish(melt(encoder.transform(df), [ROW], name_column, exprs, schema))


def _compute_features(df: DataFrame, features: Features) -> DataFrame:
    encoder, columns = fit_frequency_encoding(df, features)
    return publish(project(encoder.transform(df), row_key(df), columns))


def row_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's numeric missing-value indicators and overall missing count and ratio."""
    listings = LISTING.features(spark, data_dir)
    return publish(
        project(
            listings,
            [ROW],
            numeric.missingness_features(
                numeric_columns(listings), text_columns(listings)
            ),
        )
    )


def numeric_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply log1p and square transforms to the first numeric listing columns, where eligible."""
    listings = LISTING.features(spark, data_dir)
    columns = numeric_columns(listings)[: numeric.MAX_TRANSFORMED_COLUMNS]
    features = {}
    for profile in profile_columns(
        listings, columns, ProfileMetric.FEW_DISTINCT, ProfileMetric.SIGNS
    ).values():
        features |= numeric.power_features(profile)
    return _unpivot_features(listings, features)


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the first numeric listing columns using their exact median and 95th percentile."""
    listings = LISTING.features(spark, data_dir)
    columns = numeric_columns(listings)[: numeric.MAX_TRANSFORMED_COLUMNS]
    profiles = profile_columns(listings, columns, ProfileMetric.FEW_DISTINCT)
    return _unpivot_features(listings, numeric.robust_features(listings, profiles))


def robust_scale_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the booking amounts using approximate quantiles, which need only one scan."""
    bookings = BOOKING.train(spark, data_dir)
    exprs = {name: finite_or_null(name) for name in ("fare", "meal_spend", "balance")}
    groups = {
        name: {
            "center": literal(scale.center),
            "spread": literal(scale.spread),
            "z_like": scale.apply(exprs[name]),
        }
        for name, scale in numeric.fit_robust_scales(
            bookings, exprs, exact=False
        ).items()
    }
    return publish(
        melt(
            bookings,
            [ROW],
            "column_name",
            groups,
            "center double, spread double, z_like double",
        )
    )


def string_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length, word and character counts, and pattern flags of each ticket's subject."""
    subjects = spread(TICKET.train(spark, data_dir).selectExpr(ROW, "subject"))
    return publish(project(subjects, [ROW], text_functions.string_profile("subject")))


def edge_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first and last token of each guest name, with their frequencies across bookings."""
    return _compute_features(
        BOOKING.train(spark, data_dir), text.edge_token_fields("guest_name")
    )


def split_structured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the delimited listing columns into parts and compute each part's frequency."""
    listings = LISTING.features(spark, data_dir)
    splits = text.fit_splits(listings, sample_text(listings, text_columns(listings)))
    schema = """split_part0 string, split_part0_freq bigint, split_part1_num double, split_part1 string,
                split_part1_freq bigint, split_last string, split_last_freq bigint, split_part0_last string,
                split_group_size bigint"""
    return _explode_feature_groups(
        listings,
        "column_name",
        {split.column: split.fields for split in splits},
        schema,
    )


def row_numeric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row-wise statistics over the mostly non-negative numeric booking columns."""
    bookings = BOOKING.features(spark, data_dir)
    columns = non_negative_columns(
        profile_columns(bookings, numeric_columns(bookings), ProfileMetric.SIGNS)
    )
    amounts_df = project(
        bookings,
        [ROW],
        {"amounts": array((number(quote(name)) for name in columns), "double")},
    )
    return publish(
        project(
            amounts_df, [ROW], prune_features(amounts_df, row_statistics("amounts"), {})
        )
    )


def flag_numeric_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute indicators for listings where a flag is true and a numeric column is zero or missing."""
    listings = LISTING.features(spark, data_dir)
    profiles = profile_columns(
        listings, text_columns(listings), ProfileMetric.FLAG_TOKENS
    )
    flags = numeric.select_flag_features(listings, profiles)
    parsed_flags_df = with_columns(
        listings, {f"{name}__is_set": is_set for name, is_set in flags.items()}
    )
    numeric_exprs = identity_projection(numeric_columns(listings))
    pairs = numeric.flag_interactions(
        {name: f"{name}__is_set" for name in flags}, numeric_exprs
    )
    return publish(melt(parsed_flags_df, [ROW], "pair", pairs, "zero int, missing int"))


def categorical_crosses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build pairwise feature crosses of low-cardinality booking columns and count each combination."""
    bookings = BOOKING.features(spark, data_dir)
    ranked = text.rank_cross_columns(
        profile_columns(bookings, text_columns(bookings), ProfileMetric.DISTINCT)
    )
    pairs = text.cross_pairs(
        [profile.name for profile in ranked[: text.MAX_CROSS_COLUMNS]]
    )
    groups = {
        pair: {"crossed": expr, "freq": CountOf(expr)} for pair, expr in pairs.items()
    }
    return _explode_feature_groups(
        bookings, "pair", groups, "crossed string, freq bigint"
    )


def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-encode seller, berth and port over the combined training and test bookings."""
    counts = {
        f"{name}__freq": CountOf(name) for name in ("seller_code", "berth", "port")
    }
    return _compute_features(_read_all_bookings(spark, data_dir), counts)


def group_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the party key and party size of each training and test booking."""
    key = group_key("booking_id", BOOKING_GROUPS["booking_id"])
    return _compute_features(
        _read_all_bookings(spark, data_dir),
        {"groupkey": key, "groupkey__size": CountOf(key)},
    )


def group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and amount statistics of each booking's party, deck and year over training and test rows."""
    bookings = _read_all_bookings(spark, data_dir)
    keys = {
        name: group_key(name, separator) for name, separator in BOOKING_GROUPS.items()
    }
    lookup = fit_group_table(
        bookings, list(keys.values()), {name: number(name) for name in BOOKING_AMOUNTS}
    )
    long_df = lookup.cells(bookings, list(keys.values()))
    columns = {"column_name": f"{literal(list(keys))}[key_no]", "groupkey": "key"}
    return publish(
        project(
            long_df,
            [SPLIT, ROW],
            columns | named("groupkey", group_fields(ENTRY, BOOKING_AMOUNTS)),
        )
    )


def synthesize_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: FeatureSettings = ALL_FEATURES,
) -> DataFrame:
    """Write all listing features to ``split=train`` and ``split=test`` partitions and return summary statistics."""
    output = output or new_checkpoint_path(spark, "features")
    combined = spread(
        union_train_test(
            LISTING.features(spark, data_dir), LISTING.test(spark, data_dir)
        ),
        store=True,
    )
    features = publish(fit_features(combined, settings).transform(combined))
    features.write.partitionBy("split").parquet(output)
    return _describe_features(
        spark.read.schema(features.schema).parquet(output).drop(ORDER_COLUMN)
    )


def derived_number_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute party statistics and insurance interactions for the bookings.

    Only two numeric inputs are used, so derived numeric features are also selected. The output
    schema is fixed: columns that are not generated from the data are null.
    """
    combined = project(
        _read_all_bookings(spark, data_dir),
        [SPLIT, ROW, "booking_id", "age", "meal_spend", "insured"],
    )
    features = fit_features(combined).transform(combined)
    inputs = ["age", "meal_spend"]
    numeric_cols = [
        *inputs,
        *(f"{name}__is_missing" for name in inputs),
        "__row_missing_count",
        "__row_missing_ratio",
    ]
    schema = {
        SPLIT: "string",
        ROW: "bigint",
        "booking_id__groupkey": "string",
        "booking_id__groupkey__size": "bigint",
    }
    schema |= {
        f"booking_id__groupkey__{name}__{stat}": "double"
        for name in numeric_cols
        for stat in STATISTICS
    }
    schema |= {
        f"insured__x__{name}__{suffix}": "int"
        for name in numeric_cols
        for suffix in ("zero", "missing")
    }
    return publish(align_columns(features, schema))


def apply_saved_synthesis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a feature model on the training bookings, apply it to the test bookings and return summary statistics.

    The model is saved to ``<output>/model`` and the test features to ``<output>/features``.
    """
    output = output or new_checkpoint_path(spark, "saved-synthesis")
    save_artifact(
        spark,
        fit_features(spread(BOOKING.features(spark, data_dir), store=True)),
        f"{output}/model",
    )
    features = publish(
        load_artifact(spark, f"{output}/model").transform(
            spread(BOOKING.test(spark, data_dir))
        )
    )
    features.write.parquet(f"{output}/features")
    reloaded_df = (
        spark.read.schema(features.schema)
        .parquet(f"{output}/features")
        .drop(ORDER_COLUMN)
    )
    return _describe_features(with_columns(reloaded_df, {"split": literal(TEST)})).drop(
        "split"
    )


def _describe_features(features: DataFrame) -> DataFrame:
    def summarise(
        columns: list[str], data_type: str, agg_exprs: dict[str, str]
    ) -> DataFrame:
        values = array((f"{data_type}({quote(name)})" for name in columns), data_type)
        long_df = features.selectExpr(
            "split", f"posexplode({values}) AS (place, value)"
        )
        metadata = {
            "feature": f"{literal(columns)}[place]",
            "is_numeric": literal(data_type == "double"),
        }
        return aggregate(
            long_df,
            ["split", "place"],
            metadata | {"non_null": "count(value)"} | agg_exprs,
        ).drop("place")

    numeric_stats = summarise(
        numeric_columns(features), "double", {"mean_value": "avg(value)"}
    )
    text_stats = summarise(
        text_columns(features.drop("split")),
        "string",
        {"distinct_count": "count(DISTINCT value)"},
    )
    return numeric_stats.unionByName(text_stats, allowMissingColumns=True)


def save_booking_features(spark: SparkSession, data_dir: str, model_dir: str) -> None:
    """Fit seller frequencies, party statistics and fare scaling on the training bookings and save the model."""
    train = BOOKING.train(spark, data_dir)
    fare = {"fare": finite_or_null("fare")}
    (seller_step, seller_features), (party_step, party_features), scales = (
        run_concurrently(
            spark,
            lambda: fit_frequency_encoding(
                train, {"seller_freq": CountOf("seller_code")}
            ),
            lambda: fit_group_features(
                train,
                {"group": group_key("booking_id", BOOKING_GROUPS["booking_id"])},
                fare,
            ),
            lambda: numeric.fit_robust_scales(train, fare),
        )
    )
    features = seller_features | {
        "group_size": party_features["group__size"],
        "group_fare_mean": party_features["group__fare__mean"],
        "fare_z_like": scales["fare"].apply(fare["fare"]),
    }
    save_artifact(spark, FeatureModel([seller_step, party_step], features), model_dir)


def apply_saved_features(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Apply the feature model in ``model_dir`` to the test bookings, fitting and saving it first if missing."""
    model_dir = model_dir or new_checkpoint_path(spark, "booking-features")
    if not has_artifact(spark, model_dir):
        save_booking_features(spark, data_dir, model_dir)
    return publish(
        load_artifact(spark, model_dir).transform(BOOKING.test(spark, data_dir))
    )
