"""Helpers for safely building SQL expressions from column names and Python values."""

import math
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier. CSV headers may contain dots, spaces and other special characters."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Any) -> str:
    """Convert a Python scalar, list or dict to a SQL literal, array or struct."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Escape "${name}" because the parser substitutes session variables even inside quotes.
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007B")
        )
        return f"'{escaped}'"
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, Mapping):
        return struct({name: literal(item) for name, item in value.items()})
    if isinstance(value, (list, tuple)):
        return array(map(literal, value))
    return str(value)


def array(items: Iterable[str], element_type: str | None = None) -> str:
    """Build an array expression. Pass ``element_type`` if ``items`` may be empty, since it cannot then be inferred."""
    untyped = f"array({', '.join(items)})"
    return f"CAST({untyped} AS ARRAY<{element_type}>)" if element_type else untyped


def struct(fields: Mapping[str, str]) -> str:
    return f"named_struct({', '.join(f'{literal(name)}, {sql}' for name, sql in fields.items())})"


def is_in(value: str, choices: Iterable[Any]) -> str:
    return f"({value} IN ({', '.join(map(literal, choices))}))"


def indicator(condition: str) -> str:
    """Convert a condition to 1 when true and 0 when false or null."""
    return f"if({condition}, 1, 0)"


def total(terms: Sequence[str]) -> str:
    """Sum the terms as a balanced expression tree to avoid deep nesting when there are many."""
    if len(terms) <= 16:
        return f"({' + '.join(terms) or '0'})"
    middle = len(terms) // 2
    return f"({total(terms[:middle])} + {total(terms[middle:])})"


def identity_projection(names: Iterable[str]) -> dict[str, str]:
    """Map each column name to an expression that selects it unchanged."""
    return {name: quote(name) for name in names}


def alias_expressions(exprs: Mapping[str, str]) -> list[str]:
    return [f"{sql} AS {quote(name)}" for name, sql in exprs.items()]


def to_columns(exprs: Iterable[str]) -> list[Column]:
    return [expr(sql) for sql in exprs]
