"""DuckDB reference queries for the expected output of the encoding jobs."""

from collections.abc import Sequence

from foldwright.jobs import profiling_sql
from foldwright.jobs import tables_sql as t

_CATEGORY = "coalesce({}, '__NA__')"
_BOOKING_CATEGORIES = ("seller_code", "berth", "port")


def _pivot_columns(columns: Sequence[str], expr: str, suffix: str = "") -> str:
    return ", ".join(
        f"max({expr}) FILTER (column_name = '{name}') AS {name}{suffix}"
        for name in columns
    )


TEST_TARGET_ENCODINGS = f"""
WITH labelled AS {t.LABELLED_BOOKINGS},
sums AS (
    SELECT column_name, cell, sum(label) AS s, count(*) AS n
    FROM {t.cells("booking_train", _BOOKING_CATEGORIES, _CATEGORY)} JOIN labelled USING (row_no) GROUP BY ALL)
SELECT row_no, {_pivot_columns(_BOOKING_CATEGORIES, "encoded", "__te")}
FROM (SELECT *, (coalesce(s, 0) + 20 * (SELECT avg(label) FROM labelled)) / (coalesce(n, 0) + 20) AS encoded
      FROM {t.cells("booking_test", _BOOKING_CATEGORIES, _CATEGORY)} LEFT JOIN sums USING (column_name, cell))
GROUP BY row_no"""

_LISTING_TEXTS = t.columns("listing_train", t.TEXT)

RENT_ENCODINGS = f"""
WITH rented AS {t.RENTED_LISTINGS},
chosen AS (FROM ({profiling_sql.ENCODING_COLUMN_RANKING}) WHERE selected AND table_name = 'listing_train'),
pooled AS (
    FROM (SELECT 'train' AS split, (row_no % 3 + 3) % 3 AS fold, *
          FROM {t.cells("listing_train", _LISTING_TEXTS, _CATEGORY)}
          UNION ALL SELECT 'test', -1, * FROM {t.cells("listing_test", _LISTING_TEXTS, _CATEGORY)})
    SEMI JOIN chosen USING (column_name)),
sums AS (
    SELECT column_name, cell, fold, sum(target) AS s, count(*) AS n
    FROM pooled JOIN rented USING (row_no) WHERE split = 'train' GROUP BY ALL)
SELECT split, row_no, own.column_name,
       (coalesce(sum(s), 0) + 20 * (SELECT avg(target) FROM rented)) / (coalesce(sum(n), 0) + 20) AS encoded
FROM pooled AS own
LEFT JOIN sums ON own.column_name = sums.column_name AND own.cell = sums.cell AND own.fold != sums.fold
GROUP BY split, row_no, own.column_name"""


def _imputed_numbers_sql(dataset: str, columns: Sequence[str]) -> str:
    """Build a subquery of unpivoted numeric test columns with their ``imputed`` and ``scaled`` values."""
    return f"""(
    WITH train AS {t.cells(f"{dataset}_train", columns, t.finite_or_null("{0}"))},
    medians AS (SELECT column_name, median(cell) AS fill FROM train GROUP BY ALL HAVING fill IS NOT NULL),
    moments AS (
        SELECT column_name, fill, avg(coalesce(cell, fill)) AS center,
               if(min(cell) = max(cell), 1, stddev_pop(coalesce(cell, fill))) AS deviation
        FROM train JOIN medians USING (column_name) GROUP BY ALL)
    SELECT *, coalesce(cell, fill) AS imputed, (coalesce(cell, fill) - center) / deviation AS scaled
    FROM {t.cells(f"{dataset}_test", columns, t.finite_or_null("{0}"))} JOIN moments USING (column_name))"""


def _encoded_categories_sql(dataset: str, columns: Sequence[str]) -> str:
    """Build a subquery of test categories with ``filled``, ``ordinal``, one-hot ``slot`` and ``slot_count``."""
    return f"""(
    WITH train AS {t.cells(f"{dataset}_train", columns)},
    modes AS (
        SELECT column_name, cell AS commonest FROM train WHERE cell IS NOT NULL GROUP BY column_name, cell
        QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, cell) = 1),
    known AS (
        SELECT column_name, coalesce(cell, commonest) AS filled, count(*) >= 3 AS is_common
        FROM train JOIN modes USING (column_name) GROUP BY ALL),
    widths AS (
        SELECT column_name, count(*) FILTER (is_common) AS common, common + if(bool_and(is_common), 0, 1) AS slot_count
        FROM known GROUP BY column_name),
    vocabulary AS (
        SELECT column_name, filled, row_number() OVER (PARTITION BY column_name ORDER BY filled) - 1 AS ordinal,
               if(is_common, row_number() OVER (PARTITION BY column_name, is_common ORDER BY filled) - 1,
                  common) AS slot
        FROM known JOIN widths USING (column_name))
    FROM (SELECT *, coalesce(cell, commonest) AS filled
          FROM {t.cells(f"{dataset}_test", columns)} LEFT JOIN modes USING (column_name))
    LEFT JOIN vocabulary USING (column_name, filled) LEFT JOIN widths USING (column_name))"""


_LISTING_NUMBERS = _imputed_numbers_sql(
    "listing", t.columns("listing_train", *t.NUMERIC_KINDS)
)
_MODE_COLUMNS = ("seller_code", "port", "berth", "fare_class", "insured")
_ORDINAL_COLUMNS = ("seller_code", "berth", "guest_name")

MEDIAN_IMPUTED = f"SELECT row_no, column_name, imputed, cell IS NULL AS was_gap FROM {_LISTING_NUMBERS}"

STANDARDISED = f"SELECT row_no, column_name, scaled FROM {_LISTING_NUMBERS}"

MODE_IMPUTED = f"""
SELECT row_no, {_pivot_columns(_MODE_COLUMNS, "filled")}
FROM {_encoded_categories_sql("booking", _MODE_COLUMNS)} GROUP BY row_no"""

ONE_HOT_SLOTS = f"""
SELECT row_no, column_name, slot, coalesce(slot_count, 0) AS slot_count
FROM {_encoded_categories_sql("booking", _BOOKING_CATEGORIES)}"""

ORDINAL_CODES = f"""
SELECT row_no, {_pivot_columns(_ORDINAL_COLUMNS, "coalesce(ordinal, -1)", "__ordinal")}
FROM {_encoded_categories_sql("booking", _ORDINAL_COLUMNS)} GROUP BY row_no"""

VECTOR_ENTRIES = f"""
WITH numbers AS {_imputed_numbers_sql("ticket", ("wait_minutes", "reopen_count", "mood", "reply_ratio"))},
categories AS (FROM {_encoded_categories_sql("ticket", ("channel", "tier", "product"))} WHERE slot_count > 0),
entries AS (
    SELECT row_no, 'ord' AS recipe, place, 1 AS width, 0 AS step, imputed AS slot_value FROM numbers
    UNION ALL SELECT row_no, 'ohe', place, 1, 0, scaled FROM numbers
    UNION ALL SELECT row_no, 'ord', 4 + place, 1, 0, coalesce(ordinal, -1) FROM categories
    UNION ALL SELECT row_no, 'ohe', 4 + place, slot_count, slot, 1 FROM categories)
SELECT row_no, recipe,
       CAST(sum(width) OVER (PARTITION BY row_no, recipe ORDER BY place) - width + step AS INTEGER) AS slot, slot_value
FROM entries QUALIFY slot IS NOT NULL"""
