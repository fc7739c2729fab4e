"""Aggregate features for rows grouped by the prefix of a delimited column."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from foldwright.features.steps import Derive, LookUp, Step, named
from foldwright.functions.numbers import finite_or_null
from foldwright.functions.sql import alias_expressions, literal, quote
from foldwright.functions.text import prefix
from foldwright.operators.lookup import LookupTable, keyed_cells

STATISTICS = ("mean", "max", "min")

_GROUPS = "_groups"


def group_key(column: str, separator: str) -> str:
    return prefix(quote(column), literal(separator))


def fit_group_table(
    df: DataFrame, keys: Sequence[str], values: Mapping[str, str]
) -> LookupTable:
    """Compute each group's size and the statistics of each double expression in ``values`` in one aggregation."""
    value_exprs = {f"value_{index}": expr for index, expr in enumerate(values.values())}
    agg_exprs = {"size": "count(*)"}
    for name, alias in zip(values, value_exprs):
        agg_exprs |= {
            f"{name}__{statistic}": finite_or_null(f"{statistic}({alias})")
            for statistic in STATISTICS
        }
    return LookupTable.summarising(
        keyed_cells(df, keys, *alias_expressions(value_exprs)), agg_exprs
    )


def group_fields(entry: str, value_names: Iterable[str]) -> dict[str, str]:
    """Return expressions for the fields of a group's lookup entry. Unseen groups get size 0 and null statistics."""
    fields = [
        f"{name}__{statistic}" for name in value_names for statistic in STATISTICS
    ]
    return {"size": f"coalesce({entry}.size, 0)"} | {
        field: f"{entry}.{quote(field)}" for field in fields
    }


def fit_group_features(
    df: DataFrame, keys: Mapping[str, str], values: Mapping[str, str]
) -> tuple[Step, dict[str, str]]:
    """Return a step that looks up the group for each named key, and feature expressions over its output.

    The features are the key itself, ``<key>__size`` and ``<key>__<value>__<statistic>``.
    """
    if not keys:
        return Derive({}), {}
    columns = {}
    for key_no, (name, key) in enumerate(keys.items()):
        columns |= {name: key} | named(
            name, group_fields(f"{_GROUPS}[{key_no}]", values)
        )
    return (
        LookUp(
            fit_group_table(df, list(keys.values()), values),
            list(keys.values()),
            _GROUPS,
        ),
        columns,
    )
