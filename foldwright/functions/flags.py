"""SQL expressions for parsing and formatting boolean-like values."""

import string
from collections.abc import Callable

from foldwright.functions.sql import is_in, literal
from foldwright.functions.text import extract_trimmed

# Tokens recognized as true and false after trimming and lowercasing.
TRUE_TOKENS = ("true", "1", "yes", "y", "t")
FALSE_TOKENS = ("false", "0", "no", "n", "f")
FLAG_TOKENS = TRUE_TOKENS + FALSE_TOKENS

# Prediction formats that a submission template can require.
TRUE_FALSE = "true_false"
ZERO_ONE = "zero_one"
OTHER = "other"


def _normalize_flag(value: str) -> str:
    """Normalize a value to one of ``FLAG_TOKENS``, or null if unrecognized."""
    token = extract_trimmed(f"CAST({value} AS STRING)", f"(?i:{'|'.join(FLAG_TOKENS)})")
    # The tokens are ASCII, so use translate(); lower() makes every JVM spend seconds loading ICU case tables.
    return f"translate({token}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def flag_token(value: str) -> str:
    """Normalize a value to one of ``FLAG_TOKENS``, or an empty string if unrecognized. Nulls are preserved."""
    return f"coalesce({_normalize_flag(value)}, if({value} IS NULL, NULL, ''))"


def _token_to_bit(
    value: str, true_tokens: tuple[str, ...], false_tokens: tuple[str, ...]
) -> str:
    map_entries = [f"'{token}', 1" for token in true_tokens] + [
        f"'{token}', 0" for token in false_tokens
    ]
    return f"try_element_at(map({', '.join(map_entries)}), {_normalize_flag(value)})"


def parse_flag(value: str) -> str:
    """Parse a flag token as 1 or 0, or null if unrecognized."""
    return _token_to_bit(value, TRUE_TOKENS, FALSE_TOKENS)


def parse_true_false(value: str) -> str:
    """Parse "true" as 1 and "false" as 0, ignoring case and surrounding whitespace. Other values become null."""
    return _token_to_bit(value, ("true",), ("false",))


def count_flag_tokens(token: str) -> str:
    """Build an aggregate that counts the distinct tokens recognized by ``flag_token``, using one bitmask as state."""
    position = f"int(array_position({literal(FLAG_TOKENS)}, {token}))"
    return f"coalesce(bit_count(shiftright(bit_or(shiftleft(1, {position})), 1)), 0)"


def _build_format_case(all_values_in: Callable[[tuple[str, ...]], str]) -> str:
    return f"""CASE WHEN {all_values_in(("true", "false"))} THEN '{TRUE_FALSE}'
                    WHEN {all_values_in(("0", "1"))} THEN '{ZERO_ONE}'
                    ELSE '{OTHER}' END"""


def detect_format(value: str) -> str:
    """Build an aggregate that detects the format of a template's example predictions, ignoring nulls."""
    return _build_format_case(
        lambda tokens: f"count_if(NOT {is_in(flag_token(value), tokens)}) = 0"
    )


def detect_array_format(values: str) -> str:
    """Detect the format of an array of example predictions, using the same rules as ``detect_format``."""
    examples = f"array_compact(array_distinct({values}))"
    return _build_format_case(
        lambda tokens: f"forall({examples}, example -> {is_in(flag_token('example'), tokens)})"
    )


def format_boolean(condition: str) -> str:
    return f"if({condition}, 'True', 'False')"


def coerce_to_format(value: str, target_format: str) -> str:
    """Convert a prediction to a string in ``target_format``. Boolean formats treat unrecognized values as false."""
    is_true = is_in(flag_token(value), ("true", "1"))
    return (
        f"CASE {target_format} WHEN '{TRUE_FALSE}' THEN {format_boolean(is_true)} "
        f"WHEN '{ZERO_ONE}' THEN if({is_true}, '1', '0') ELSE CAST({value} AS STRING) END"
    )
