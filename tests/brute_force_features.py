"""Pure-Python reference implementation of the full feature set. Tables are dicts of column name to values."""

import math
import re
import statistics
from collections import Counter, defaultdict
from itertools import combinations

from tests.brute_force import (
    finite_or_none,
    is_id,
    drop_missing,
    to_number,
    normalize_token,
)

SET = {"true", "1", "yes", "y", "t"}
UNSET = {"false", "0", "no", "n", "f"}


class TextColumn(list):
    """Marks a column as text, since the type of an all-null column cannot be inferred from its values."""


def frequencies(values):
    counts = Counter(values)
    return [counts[value] for value in values]


def map_non_null(function, values):
    return [None if value is None else function(value) for value in values]


def is_flag(values):
    tokens = set(map(normalize_token, drop_missing(values)))
    return 1 <= len(tokens) <= 5 and tokens <= SET | UNSET


def is_non_negative(values):
    return bool(drop_missing(values)) and 10 * sum(
        value >= 0 for value in drop_missing(values)
    ) >= 9 * len(drop_missing(values))


def quantile(values, probability):
    sorted_values = sorted(values)
    rank = probability * (len(values) - 1)
    low = sorted_values[math.floor(rank)]
    high = sorted_values[math.ceil(rank)]
    return low if low == high else low + (high - low) * (rank % 1)


def common_separator(sample):
    counts = {
        separator: sum(separator in (value or "") for value in sample)
        for separator in "_/-|:"
    }
    return next(
        (
            separator
            for separator, count in counts.items()
            if count and 5 * count >= 3 * len(sample)
        ),
        None,
    )


def retyped(values):
    sample = drop_missing(values)[:200]
    if isinstance(values, TextColumn) and sample:
        if 5 * sum(
            bool(re.fullmatch(r"-?\d+(\.\d+)?", value)) for value in sample
        ) >= 4 * len(sample):
            return list(map(to_number, values))
    if is_flag(values) and 5 * len(drop_missing(values)) >= 4 * len(values):
        return map_non_null(lambda value: int(normalize_token(value) in SET), values)
    return type(values)(value if value == value else None for value in values)


def numeric_transforms(values):
    non_null = drop_missing(values)
    if is_non_negative(values):
        yield "log1p", map_non_null(lambda value: math.log1p(max(value, 0)), values)
    if len(set(non_null)) >= 10:
        yield "sq", map_non_null(lambda value: value * value, values)
        median = quantile(non_null, 0.5)
        scale = quantile([abs(value) for value in non_null], 0.95)
        if scale > 0:
            yield "z_like", map_non_null(lambda value: (value - median) / scale, values)


def text_profile(values):
    texts = [value or "" for value in values]
    metrics = {
        "len": len,
        "word_count": lambda text: len(text.split()),
        "digit_count": lambda text: sum(map(str.isdecimal, text)),
        "alpha_count": lambda text: sum(
            (char.isascii() and char.isalpha()) or "А" <= char <= "я" for char in text
        ),
        "has_digit": lambda text: int(any(map(str.isdecimal, text))),
        "is_missing_like": lambda text: int(text in ("", "nan", "NaN", "none", "None")),
        "unique_char_count": lambda text: len(set(text)),
        "is_all_caps": lambda text: int(
            text.isascii() and text.isalpha() and text.isupper()
        ),
    }
    first, last = (
        TextColumn((text.split() or [""])[index] for text in texts) for index in (0, -1)
    )
    token_cols = {"first_token": first, "last_token": last}
    freq_cols = {
        f"{field}_freq": frequencies(tokens) for field, tokens in token_cols.items()
    }
    return (
        {field: list(map(metric, texts)) for field, metric in metrics.items()}
        | token_cols
        | freq_cols
    ).items()


def pieces(values, separator):
    rows = [dict(enumerate((value or "").split(separator))) for value in values]
    max_parts = max(map(len, rows))
    first, second, last = (
        TextColumn(row.get(index) for row in rows) for index in (0, 1, max_parts - 1)
    )
    yield from {"split_part0": first, "split_part0_freq": frequencies(first)}.items()
    if 2 * len(drop_missing(map(to_number, second))) >= len(rows):
        yield "split_part1_num", list(map(to_number, second))
    else:
        yield from {
            "split_part1": second,
            "split_part1_freq": frequencies(second),
        }.items()
    if max_parts >= 3:
        yield from {"split_last": last, "split_last_freq": frequencies(last)}.items()
        yield "split_part0_last", TextColumn(
            f"{head}__{tail}" for head, tail in zip(first, last)
        )
    yield "split_group_size", frequencies(first)


def row_summary(row):
    non_null = drop_missing(row)
    has_stddev = len(non_null) > 1 and all(map(math.isfinite, non_null))
    return {
        "num_sum": sum(non_null),
        "num_mean": sum(non_null) / len(non_null) if non_null else None,
        "num_std": statistics.stdev(map(float, non_null)) if has_stddev else None,
        "num_max": max(map(float, non_null), default=None),
        "num_min": min(map(float, non_null), default=None),
        "num_missing_count": len(row) - len(non_null),
        "num_zero_count": len(row) - sum(value != 0 for value in non_null),
        "num_positive_count": sum(value > 0 for value in non_null),
        "num_log1p_sum": sum(math.log1p(max(value, 0)) for value in non_null),
    }


def group_summary(keys, values):
    groups = defaultdict(list)
    for key, value in zip(keys, values):
        groups[key] += map(float, drop_missing([value]))
    for field, agg_fn in {
        "mean": lambda group: sum(group) / len(group),
        "max": max,
        "min": min,
    }.items():
        aggregates = {key: agg_fn(group) for key, group in groups.items() if group}
        yield field, [aggregates.get(key) for key in keys]


def synthesize(raw, settings):
    table = {name: retyped(values) for name, values in raw.items()}
    row_count = len(next(iter(raw.values())))

    def add_features(prefix, fields):
        table.update({f"{prefix}__{field}": values for field, values in fields})

    def get_columns(is_text):
        return [
            name
            for name, values in table.items()
            if isinstance(values, TextColumn) == is_text
        ]

    numeric_cols = get_columns(is_text=False)
    null_counts = [row.count(None) for row in zip(*table.values())]
    for name in numeric_cols[:20]:
        add_features(
            name, [("is_missing", [int(value is None) for value in table[name]])]
        )
    add_features(
        "",
        [
            ("row_missing_count", null_counts),
            ("row_missing_ratio", [count / (len(table) + 1) for count in null_counts]),
        ],
    )
    for name in numeric_cols[:12]:
        add_features(name, numeric_transforms(table[name]))
    for name in get_columns(is_text=True)[: settings.profiled_columns]:
        add_features(name, text_profile(table[name]))

    text_cols = {
        name: values for name, values in raw.items() if isinstance(values, TextColumn)
    }
    delimited_cols = [
        (name, common_separator(v[:500]))
        for name, v in text_cols.items()
        if common_separator(drop_missing(v)[:500])
    ]
    for name, separator in delimited_cols[: settings.split_columns]:
        add_features(name, pieces(raw[name], separator) if separator else [])

    categories = {
        name: ["__NA__" if value is None else value for value in table[name]]
        for name in get_columns(is_text=True)
    }
    cardinality = {name: len(set(values)) for name, values in categories.items()}
    cross_cols = sorted(
        (
            name
            for name in cardinality
            if 2 <= cardinality[name] <= max(120, 45 * row_count // 100)
        ),
        key=cardinality.get,
    )
    for pair in list(combinations(cross_cols[: settings.cross_columns], 2))[
        : settings.cross_pairs
    ]:
        crossed = table["__x__".join(pair)] = TextColumn(
            map("__".join, zip(*map(categories.get, pair)))
        )
        add_features("__x__".join(pair), [("freq", frequencies(crossed))])

    non_negative_cols = [
        table[name]
        for name in get_columns(is_text=False)
        if is_non_negative(table[name])
    ][:12]
    summaries = list(map(row_summary, zip(*non_negative_cols)))
    add_features(
        "",
        [(field, [summary[field] for summary in summaries]) for field in summaries[0]],
    )

    numeric_cols = get_columns(is_text=False)
    for name, separator in [candidate for candidate in delimited_cols if candidate[1]][
        : settings.group_keys
    ]:
        keys = table[f"{name}__groupkey"] = TextColumn(
            (value or "").split(separator)[0] for value in raw[name]
        )
        add_features(f"{name}__groupkey", [("size", frequencies(keys))])
        for numeric_col in numeric_cols[:6]:
            add_features(
                f"{name}__groupkey__{numeric_col}",
                group_summary(keys, table[numeric_col]),
            )

    flag_cols = [
        n
        for n, v in table.items()
        if is_flag(v)
        and (isinstance(v, TextColumn) or isinstance(drop_missing(v)[0], bool))
    ]
    for flag_col in flag_cols[: 4 * settings.flag_interactions]:
        for numeric_col in numeric_cols[:6]:
            pairs = [
                (normalize_token(token) in SET, value)
                for token, value in zip(table[flag_col], table[numeric_col])
            ]
            add_features(
                f"{flag_col}__x__{numeric_col}",
                [("zero", [int(is_set and not value) for is_set, value in pairs])],
            )
            add_features(
                f"{flag_col}__x__{numeric_col}",
                [
                    (
                        "missing",
                        [int(is_set and value is None) for is_set, value in pairs],
                    )
                ],
            )

    features = {
        name: values
        for name, values in table.items()
        if name not in raw or not is_id(name, raw[name])
    }
    return {
        name: (
            values
            if isinstance(values, TextColumn)
            else list(map(finite_or_none, values))
        )
        for name, values in features.items()
    }
