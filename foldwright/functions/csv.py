"""SQL expressions for parsing and writing the CSV dialect of uploaded datasets.

Fields are separated by commas and records by LF or CRLF. A field that starts with a double quote
may contain commas, line breaks and doubled quotes; all other quotes and all backslashes are
literal. Empty lines are skipped. Text is decoded as UTF-8, falling back to Latin-1 if invalid.
"""

from foldwright.functions.numbers import parse_integer, parse_number
from foldwright.functions.sql import is_in, literal
from foldwright.functions.text import extract_trimmed, matches

# Data fields that exactly match one of these are read as null, as in common DataFrame libraries.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

NO_HEADER = "no header"
UNCLOSED_QUOTE = "unclosed quote"
LONG_RECORD = "record longer than the header"

# All quantifiers are possessive, so matching takes linear time and cannot overflow the stack on long input.
_QUOTED_TEXT = '(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,\n]*+'


def is_utf8(raw: str) -> str:
    return f"is_valid_utf8(CAST({raw} AS STRING))"


def decode_latin1(raw: str) -> str:
    return f"decode(CAST({raw} AS BINARY), 'ISO-8859-1')"


def decode_file(content: str) -> str:
    """Decode a file's bytes as UTF-8 with any byte-order mark stripped, falling back to Latin-1."""
    without_bom = (
        f"if(startswith({content}, X'EFBBBF'), substring({content}, 4), {content})"
    )
    return f"if({is_utf8(content)}, CAST({without_bom} AS STRING), {decode_latin1(content)})"


def has_unclosed_quote(text: str) -> str:
    well_formed = matches(text, rf"{_FIELD}(?:[,\n]{_FIELD})*+")
    return f"""(contains({text}, '"') AND NOT {well_formed})"""


def strip_carriage_return(record: str) -> str:
    return (
        rf"if(endswith({record}, '\r'), left({record}, length({record}) - 1), {record})"
    )


def split_records(text: str) -> str:
    """Split CSV text into records. The text must not contain unclosed quotes."""
    record_pattern = literal(rf"\G({_FIELD}(?:,{_FIELD})*+)(?:\n|\z)")
    lines = f"transform(regexp_extract_all({text}, {record_pattern}, 1), line -> {strip_carriage_return('line')})"
    return f"array_remove({lines}, '')"


def split_fields(record: str) -> str:
    """Split a CSV record into fields and unquote them."""
    quoted_pattern = literal(rf'(?s)\A"({_QUOTED_TEXT})"(.*)')
    unescaped = f"""replace(regexp_extract(field, {quoted_pattern}, 1), '""', '"')"""
    unquoted = f"""if(startswith(field, '"'), concat({unescaped}, regexp_extract(field, {quoted_pattern}, 2)), field)"""
    raw_fields = (
        f"regexp_extract_all(concat({record}, ','), {literal(f'({_FIELD}),')}, 1)"
    )
    return f"""if(contains({record}, '"'),
                  transform({raw_fields}, field -> {unquoted}),
                  split({record}, ',', -1))"""


def replace_null_markers(fields: str, markers: tuple[str, ...] = NULL_MARKERS) -> str:
    return f"transform({fields}, field -> if({is_in('field', markers)}, NULL, field))"


def join_fields(fields: str) -> str:
    """Serialize an array of strings as a CSV record, writing nulls as empty fields."""
    needs_quotes = literal(r'[",\r\n]')
    quoted = """concat('"', replace(field, '"', '""'), '"')"""
    return f"array_join(transform({fields}, field -> if(field RLIKE {needs_quotes}, {quoted}, field)), ',', '')"


def _parse_double(cell: str, infinities: bool) -> str:
    if not infinities:
        return parse_number(cell)
    infinity = extract_trimmed(cell, "[+-]?(?i:inf|infinity)")
    return f"coalesce({parse_number(cell)}, double({infinity}))"


def infer_column_type(cell: str, infinities: bool = False) -> str:
    """Build an aggregate that infers the narrowest type fitting all values. All-null columns default to double."""
    integer_bit = 1
    double_bit = 2
    boolean_bit = 4
    string_bit = 8
    type_bit = f"""CASE WHEN {cell} IS NULL THEN 0
                    WHEN {parse_integer(cell)} IS NOT NULL THEN {integer_bit}
                    WHEN {_parse_double(cell, infinities)} IS NOT NULL THEN {double_bit}
                    WHEN {matches(cell, "(?i:true|false)")} THEN {boolean_bit}
                    ELSE {string_bit} END"""
    type_by_mask = {
        0: "double",
        integer_bit: "bigint",
        double_bit: "double",
        integer_bit | double_bit: "double",
        boolean_bit: "boolean",
    }
    map_entries = ", ".join(f"{mask}, '{name}'" for mask, name in type_by_mask.items())
    return f"coalesce(try_element_at(map({map_entries}), bit_or({type_bit})), 'string')"


def cast_cell(cell: str, data_type: str) -> str:
    """Cast a cell to the column type returned by ``infer_column_type``."""
    if data_type == "bigint":
        return parse_integer(cell)
    if data_type == "double":
        return _parse_double(cell, infinities=True)
    return f"CAST({cell} AS {data_type})"
