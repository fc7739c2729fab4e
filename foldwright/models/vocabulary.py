"""Mode imputation, ordinal encoding and one-hot encoding for categorical columns.

A vocabulary can have as many rows as its source table, so it is ranked and stored as a distributed
table. Only a few statistics per column are collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, Row

from foldwright.functions.sql import array, indicator, literal, quote, struct, total
from foldwright.operators.frames import aggregate, project
from foldwright.operators.lookup import FOUND, LookupTable, keyed_cells
from foldwright.operators.ordering import with_running_sums

CODES = "_codes"

# Categories with fewer occurrences than this share a single one-hot slot.
MIN_COMMON_COUNT = 3
UNSEEN = -1


def fit_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Return each string column's mode, or None if it is all null. Ties go to the smallest value."""
    counts_df = (
        keyed_cells(df, list(map(quote, columns)))
        .where("key IS NOT NULL")
        .groupBy("key_no", "key")
        .count()
    )
    modes = dict(
        aggregate(
            counts_df, ["key_no"], {"mode": "min_by(key, struct(-count, key))"}
        ).collect()
    )
    return {name: modes.get(key_no) for key_no, name in enumerate(columns)}


@dataclass(frozen=True)
class CategoryEncoding:
    """The encoding of one column for one training subset. An all-null column has no slots."""

    slot_count: int = 0
    rare_slot: int = UNSEEN
    mode_ordinal: int = UNSEEN
    mode_slot: int = UNSEEN


@dataclass(frozen=True)
class Vocabulary:
    """The sorted categories of multiple columns, fitted on multiple training subsets at once.

    The first subset must be a superset of the others. It defines the indices: *ordinals* index all
    categories and *slots* index the frequent ones. For the other subsets, two bitmasks record where
    each category is present and where it is frequent. Their indices may therefore have gaps, which
    affect neither the ordering used by tree splits nor the fit of a linear model, and each row needs
    only one lookup for all folds.
    """

    table: LookupTable
    codes: list[list[CategoryEncoding]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        subset_filters: Sequence[str] = ("true",),
    ) -> "Vocabulary":
        subsets = range(len(subset_filters))
        unpivoted_df = keyed_cells(
            df.where(subset_filters[0]),
            keys,
            *(f"{subset_filters[n]} AS in_{n}" for n in subsets),
        )
        counts_df = aggregate(
            unpivoted_df,
            ["key_no", "key"],
            {f"size_{n}": f"count_if(in_{n})" for n in subsets},
        )
        ranked_df = with_running_sums(
            counts_df,
            "key_no",
            ["key"],
            {
                "seen": indicator(_min_count_condition(0, 1)),
                "common": indicator(_min_count_condition(0, MIN_COMMON_COUNT)),
            },
        )

        def mask(min_count: int) -> str:
            return total(
                [
                    f"if({_min_count_condition(n, min_count)}, {1 << n}L, 0L)"
                    for n in subsets
                ]
            )

        fields = {
            "ordinal": "seen - 1",
            "slot": "common - 1",
            "seen_in": mask(1),
            "common_in": mask(MIN_COMMON_COUNT),
        }
        lookup = LookupTable.of(
            project(ranked_df, counts_df.columns, fields)
        ).with_hot_entries("size_0")
        stats_df = aggregate(
            lookup.entries,
            ["key_no"],
            {"subsets": array(map(_column_summary_expr, subsets))},
        )
        stats = dict(stats_df.collect())
        encodings = [
            [
                _codes(stats[key_no][n]) if key_no in stats else CategoryEncoding()
                for key_no in range(len(keys))
            ]
            for n in subsets
        ]
        return cls(
            replace(
                lookup, entries=lookup.entries.selectExpr("key_no", "key", *fields)
            ),
            encodings,
        )

    def attach(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add the ``_codes`` column, which ``ordinals`` and ``slots`` use to encode any subset."""
        null_flags = array((f"{key} IS NULL" for key in keys), "boolean")
        fields = {
            name: f"entry.{name}"
            for name in ("ordinal", "slot", "seen_in", "common_in")
        }
        codes_expr = f"zip_with({null_flags}, {FOUND}, (is_null, entry) -> {struct({'is_null': 'is_null'} | fields)})"
        return project(self.table.attach(df, keys), df.columns, {CODES: codes_expr})

    def ordinals(self, subset: int = 0) -> str:
        """Return a SQL array expression with each column's index in the sorted vocabulary, or -1 if unseen."""
        return self._per_column(
            subset,
            f"""CASE WHEN cell.is_null THEN fitted.mode_ordinal
                     WHEN getbit(cell.seen_in, {subset}) = 1 THEN cell.ordinal
                     ELSE {UNSEEN} END""",
        )

    def slots(self, subset: int = 0) -> str:
        """Return a SQL array expression with each column's active one-hot slot, or -1 if unseen."""
        return self._per_column(
            subset,
            f"""CASE WHEN getbit(cell.common_in, {subset}) = 1 THEN cell.slot
                     WHEN cell.is_null OR cell.ordinal = fitted.mode_ordinal THEN fitted.mode_slot
                     WHEN getbit(cell.seen_in, {subset}) = 1 THEN fitted.rare_slot
                     ELSE {UNSEEN} END""",
        )

    def categories(self) -> DataFrame:
        """Return ``subset, key_no, key, slot, is_rare, is_mode`` for each category present in each subset."""
        records = [
            [asdict(encoding) for encoding in encodings or [CategoryEncoding()]]
            for encodings in self.codes
        ]
        exploded_df = self.table.entries.selectExpr(
            "*", f"explode(sequence(0, {len(records) - 1})) AS subset"
        )
        fitted_expr = f"{literal(records)}[subset][key_no] AS fitted"
        seen_df = exploded_df.where("getbit(seen_in, subset) = 1").selectExpr(
            "*", fitted_expr
        )
        slot = """CASE WHEN getbit(common_in, subset) = 1 THEN slot
                       WHEN ordinal = fitted.mode_ordinal THEN fitted.mode_slot
                       ELSE fitted.rare_slot END"""
        exprs = {
            "slot": slot,
            "is_rare": f"{slot} = fitted.rare_slot",
            "is_mode": "ordinal = fitted.mode_ordinal",
        }
        return project(seen_df, ["subset", "key_no", "key"], exprs)

    def _per_column(self, subset: int, code_expr: str) -> str:
        if not self.codes[subset]:
            return array([], "bigint")
        fitted_expr = literal([asdict(encoding) for encoding in self.codes[subset]])
        return f"zip_with({CODES}, {fitted_expr}, (cell, fitted) -> {code_expr})"


def _min_count_condition(subset: int, min_count: int) -> str:
    return f"key IS NOT NULL AND size_{subset} >= {min_count}"


def _column_summary_expr(subset: int) -> str:
    count_col = f"size_{subset}"
    sort_key = struct(
        {
            "size": count_col,
            "earliness": "-ordinal",
            "ordinal": "ordinal",
            "slot": "slot",
        }
    )
    return struct(
        {
            "seen": f"count_if({_min_count_condition(subset, 1)})",
            "common": f"count_if({_min_count_condition(subset, MIN_COMMON_COUNT)})",
            "nulls": f"sum(if(key IS NULL, {count_col}, 0))",
            "mode": f"max(if({_min_count_condition(subset, 1)}, {sort_key}, NULL))",
            "numbered_slots": "max(slot) + 1",
        }
    )


def _codes(stats: Row) -> CategoryEncoding:
    mode = stats.mode
    if mode is None:
        return CategoryEncoding()
    # Imputing nulls with the mode can make a rare mode frequent. It is then the only frequent category.
    mode_promoted = int(mode.size < MIN_COMMON_COUNT <= mode.size + stats.nulls)
    rare_slot = max(stats.numbered_slots, mode_promoted)
    if mode.size >= MIN_COMMON_COUNT:
        mode_slot = mode.slot
    else:
        mode_slot = 0 if mode_promoted else rare_slot
    has_rare = stats.seen > stats.common + mode_promoted
    return CategoryEncoding(rare_slot + has_rare, rare_slot, mode.ordinal, mode_slot)
