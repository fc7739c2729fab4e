"""SQL expressions for free text and delimited text."""

from foldwright.functions.sql import indicator, is_in, literal

SPACE = r"\p{IsWhite_Space}"
NON_SPACE = r"\P{IsWhite_Space}"
DIGIT = r"\p{Nd}"

# Candidate delimiters for structured text, in priority order.
SEPARATORS = ("_", "/", "-", "|", ":")
# Sentinel category for nulls in feature crosses and target encodings.
NULL_CATEGORY = "__NA__"
# Common missing-value placeholders in manually entered or exported data.
MISSING_LIKE = ("", "nan", "NaN", "none", "None")
# Character ranges counted as letters: basic Latin and basic Cyrillic.
LETTERS = "A-Za-zА-Яа-я"


def matches(text: str, pattern: str) -> str:
    """Check whether the entire text matches the pattern. Unlike ``$``, this rejects a trailing line break."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def extract_trimmed(text: str, pattern: str) -> str:
    """Extract the whitespace-trimmed text if it matches the pattern, or null otherwise."""
    padded = rf"\A{SPACE}*+({pattern}){SPACE}*+\z"
    return f"get(regexp_extract_all({text}, {literal(padded)}, 1), 0)"


def null_to_empty(text: str) -> str:
    return f"coalesce({text}, '')"


def category(text: str) -> str:
    return f"coalesce({text}, {literal(NULL_CATEGORY)})"


def cross_categories(first: str, second: str) -> str:
    return f"concat({category(first)}, '__', {category(second)})"


def string_profile(text: str) -> dict[str, str]:
    """Build length, count and indicator features for a string, treating null as empty."""
    text = null_to_empty(text)
    return {
        "len": f"length({text})",
        "word_count": f"regexp_count({text}, {literal(NON_SPACE + '+')})",
        "digit_count": _count_chars_excluding(text, f"[^{DIGIT}]+"),
        "alpha_count": _count_chars_excluding(text, f"[^{LETTERS}]+"),
        "has_digit": indicator(f"{text} RLIKE {literal(DIGIT)}"),
        "is_missing_like": indicator(is_in(text, MISSING_LIKE)),
        "unique_char_count": f"if({text} = '', 0, size(array_distinct(split({text}, ''))))",
        "is_all_caps": indicator(matches(text, "[A-Z]+")),
    }


def _count_chars_excluding(text: str, exclude_pattern: str) -> str:
    return f"length(regexp_replace({text}, {literal(exclude_pattern)}, ''))"


def edge_tokens(text: str) -> dict[str, str]:
    """Extract the first and last whitespace-delimited tokens. Both are empty for null or blank text."""
    text = null_to_empty(text)
    token_pattern = literal(NON_SPACE + "+")
    return {
        "first_token": f"regexp_extract({text}, {token_pattern}, 0)",
        "last_token": f"reverse(regexp_extract(reverse({text}), {token_pattern}, 0))",
    }


def prefix(text: str, separator: str) -> str:
    """Extract the text before the first separator, or all of it if there is none. ``separator`` is also a SQL expression."""
    return f"substring_index({null_to_empty(text)}, {separator}, 1)"


def pieces(text: str, separator: str) -> str:
    """Split text on the separator into an array, keeping empty parts."""
    return rf"split({null_to_empty(text)}, concat('\\', {separator}), -1)"


def split_parts(text: str, separator: str, max_parts: str) -> dict[str, str]:
    """Extract the parts used as features. ``max_parts`` is the maximum part count across the column's values."""
    first = prefix(text, separator)
    last = f"get({pieces(text, separator)}, {max_parts} - 1)"
    return {
        "part0": first,
        "part1": f"get({pieces(text, separator)}, 1)",
        "last": last,
        "part0_last": f"concat({first}, '__', coalesce({last}, 'None'))",
    }
