"""Shared SQL fragments for the ``*_sql`` modules.

Those modules define the expected output of the corresponding jobs as DuckDB reference queries. They use
none of the library's code or constants, so they provide an independent check.
"""

from collections.abc import Iterable, Sequence

# Feature columns of each training table and their data types, in schema order.
TEXT = "VARCHAR"
WHOLE = "BIGINT"
REAL = "DOUBLE"
FLAG = "BOOLEAN"
FEATURE_COLUMNS = {
    "booking_train": {
        "booking_id": TEXT,
        "seller_code": TEXT,
        "port": TEXT,
        "berth": TEXT,
        "fare_class": TEXT,
        "booked_on": TEXT,
        "guest_name": TEXT,
        "age": REAL,
        "nights": WHOLE,
        "fare": REAL,
        "meal_spend": REAL,
        "shop_spend": REAL,
        "balance": REAL,
        "lead_days": TEXT,
        "prepaid": TEXT,
        "insured": TEXT,
        "loyal": FLAG,
        "risk_a": REAL,
        "risk_b": REAL,
        "risk_c": REAL,
    },
    "ticket_train": {
        "ticket_id": WHOLE,
        "subject": TEXT,
        "channel": TEXT,
        "tier": TEXT,
        "product": TEXT,
        "tags": TEXT,
        "opened_on": TEXT,
        "wait_minutes": REAL,
        "reopen_count": WHOLE,
        "mood": REAL,
        "reply_ratio": REAL,
        "seats": TEXT,
        "paid": TEXT,
        "handler_id": WHOLE,
    },
    "listing_train": {
        "listing_id": WHOLE,
        "area": REAL,
        "rooms": WHOLE,
        "storey": WHOLE,
        "built_year": WHOLE,
        "center_km": REAL,
        "price_trend": REAL,
        "yield_ratio": REAL,
        "pool_area": REAL,
        "old_tax": REAL,
        "has_lift": FLAG,
        "media_bytes": WHOLE,
        "map_x": REAL,
        "map_y": REAL,
        "baths": WHOLE,
        "photo_count": WHOLE,
        "form_version": WHOLE,
        "has_garden": WHOLE,
        "noise_db": REAL,
        "school_km": REAL,
        "days_online": WHOLE,
        "prior_rent": REAL,
        "title": TEXT,
        "district": TEXT,
        "home_type": TEXT,
        "heating": TEXT,
        "energy_class": TEXT,
        "unit_ref": TEXT,
        "lease_term": TEXT,
        "amenities": TEXT,
        "parcel": TEXT,
        "visit_time": TEXT,
        "listed_on": TEXT,
        "photo_path": TEXT,
        "deposit": TEXT,
        "service_fee": TEXT,
        "door_no": TEXT,
        "furnished": TEXT,
        "pets": TEXT,
        "balcony": TEXT,
        "tax_paid": TEXT,
    },
}
NUMERIC_KINDS = (WHOLE, REAL, FLAG)

WHITESPACE_CHARS = r"\s\x{0B}\x{85}\p{Z}"
BOOLEAN_TOKENS = "('true', 'false', '0', '1', 'yes', 'no', 'y', 'n', 't', 'f')"
TRUE_TOKENS = "('true', '1', 'yes', 'y', 't')"
SEPARATORS = "(VALUES (1, '_'), (2, '/'), (3, '-'), (4, '|'), (5, ':')) AS separators(turn, separator)"


def columns(table: str, *dtypes: str) -> list[str]:
    return [name for name, dtype in FEATURE_COLUMNS[table].items() if dtype in dtypes]


def union(queries: Iterable[str]) -> str:
    return "(" + " UNION ALL ".join(f"({query})" for query in queries) + ")"


def trim_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def normalise_token(expr: str) -> str:
    return f"lower({trim_whitespace(f'CAST({expr} AS VARCHAR)')})"


def nan_to_null(expr: str) -> str:
    return (
        f"(CASE WHEN NOT isnan(CAST({expr} AS DOUBLE)) THEN CAST({expr} AS DOUBLE) END)"
    )


def finite_or_null(expr: str) -> str:
    return (
        f"(CASE WHEN isfinite(CAST({expr} AS DOUBLE)) THEN CAST({expr} AS DOUBLE) END)"
    )


def parse_number(expr: str) -> str:
    is_decimal = rf"regexp_full_match({trim_whitespace(expr)}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    return finite_or_null(
        f"(CASE WHEN {is_decimal} THEN TRY_CAST({trim_whitespace(expr)} AS DOUBLE) END)"
    )


def looks_numeric(expr: str) -> str:
    return rf"regexp_full_match({expr}, '-?\p{{Nd}}+(\.\p{{Nd}}+)?')"


def cells(table: str, column_names: Sequence[str], expr_template: str = "{}") -> str:
    """Build SQL that unpivots the columns to one row per cell.

    Within each column, ``rank`` is the row's position and ``value_rank`` is the running count of non-null values.
    """
    unpivoted = union(
        f"SELECT row_no, '{name}' AS column_name, {ordinal} AS place, {expr_template.format(name)} AS cell FROM {table}"
        for ordinal, name in enumerate(column_names)
    )
    return f"""(
        SELECT '{table}' AS table_name, *, count(*) OVER earlier AS rank, count(cell) OVER earlier AS value_rank
        FROM {unpivoted} WINDOW earlier AS (PARTITION BY column_name ORDER BY row_no))"""


def unpivot_features(
    dtypes: Sequence[str],
    expr_template: str = "{}",
    tables: Iterable[str] = FEATURE_COLUMNS,
) -> str:
    return union(
        f"FROM {cells(table, columns(table, *dtypes), expr_template)}"
        for table in tables
    )


def ranked(table: str) -> str:
    return f"(SELECT *, row_number() OVER (ORDER BY row_no) AS row_pos FROM {table})"


def detect_template_format(table: str, expr: str) -> str:
    return f"""(SELECT CASE WHEN coalesce(bool_and(word IN ('true', 'false')), true) THEN 'true_false'
                            WHEN bool_and(word IN ('0', '1')) THEN 'zero_one' ELSE 'other' END
                FROM (SELECT {normalise_token(expr)} AS word FROM {table}))"""


def format_booking_label(expr: str) -> str:
    is_true = f"coalesce({normalise_token(expr)} IN ('1', 'true'), false)"
    return f"""CASE {detect_template_format("booking_template", "cancelled")}
                    WHEN 'true_false' THEN if({is_true}, 'True', 'False')
                    WHEN 'zero_one' THEN if({is_true}, '1', '0') ELSE {expr} END"""


LABELLED_BOOKINGS = f"""(
    SELECT *, CAST({normalise_token("cancelled")} = 'true' AS INTEGER) AS label
    FROM booking_train WHERE {normalise_token("cancelled")} IN ('true', 'false'))"""

ALL_BOOKINGS = """(
    SELECT 'train' AS split, * EXCLUDE (cancelled) FROM booking_train
    UNION ALL BY NAME SELECT 'test' AS split, * FROM booking_test)"""

RENTED_LISTINGS = f"""(
    SELECT *, coalesce(amount, median(amount) OVER ()) AS target
    FROM (SELECT *, {parse_number("rent")} AS amount FROM listing_train))"""
