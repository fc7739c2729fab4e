"""SQL expressions for numeric values and numeric strings. None of them fails on invalid input."""

from foldwright.functions.text import extract_trimmed, matches

# Pattern for detecting numeric columns: plain decimals with digits from any Unicode script.
PLAIN_NUMBER = r"-?\p{Nd}++(?:\.\p{Nd}++)?"
# Pattern for parsing numbers: ASCII digits with an optional sign, decimal point and exponent.
DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
INTEGER = r"[+-]?[0-9]++"

NULL_DOUBLE = "CAST(NULL AS DOUBLE)"


def number(value: str) -> str:
    """Cast a number or boolean to double, replacing NaN with null. Infinities are preserved."""
    return f"nanvl(CAST({value} AS DOUBLE), {NULL_DOUBLE})"


def finite_or_null(value: str) -> str:
    """Cast a number or boolean to double, replacing NaN and infinities with null."""
    value = f"CAST({value} AS DOUBLE)"
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def looks_numeric(text: str) -> str:
    return matches(text, PLAIN_NUMBER)


def parse_number(text: str) -> str:
    """Parse text as a finite double, or null if invalid. A plain cast would also accept ``12d`` and ``0x1p3``."""
    # Modulo infinity preserves finite values and turns overflow into NaN, so the regex is evaluated only once.
    return f"nanvl(double({extract_trimmed(text, DECIMAL)}) % double('inf'), {NULL_DOUBLE})"


def parse_integer(text: str) -> str:
    """Parse text as a 64-bit integer, or null if invalid."""
    return f"try_cast({extract_trimmed(text, INTEGER)} AS BIGINT)"


def clipped_log1p(value: str) -> str:
    return f"log1p(if({value} < 0, 0D, {value}))"


def square(value: str) -> str:
    return f"({value} * {value})"


def row_statistics(values: str) -> dict[str, str]:
    """Build row-wise statistics over an array of doubles. Nulls are skipped, except in the missing and zero counts."""

    def build_sum(term: str) -> str:
        return f"aggregate({values}, 0D, (so_far, x) -> so_far + coalesce({term}, 0D))"

    def build_count(condition: str) -> str:
        return f"size(filter({values}, x -> {condition}))"

    non_null_count = build_count("x IS NOT NULL")
    mean = f"try_divide({build_sum('x')}, {non_null_count})"
    sum_squared_deviations = (
        f"transform(array({mean}), mean -> {build_sum(square('(x - mean)'))})[0]"
    )
    return {
        "__num_sum": build_sum("x"),
        "__num_mean": mean,
        "__num_std": f"sqrt(try_divide({sum_squared_deviations}, greatest({non_null_count} - 1, 0)))",
        "__num_max": f"array_max({values})",
        "__num_min": f"array_min({values})",
        "__num_missing_count": build_count("x IS NULL"),
        "__num_zero_count": build_count("coalesce(x, 0D) = 0"),
        "__num_positive_count": build_count("x > 0"),
        "__num_log1p_sum": build_sum(clipped_log1p("x")),
    }
