"""DuckDB reference queries for the expected output of the feature jobs."""

from foldwright.jobs import profiling_sql
from foldwright.jobs import tables_sql as t

_LISTING_NUMBERS = t.columns("listing_train", *t.NUMERIC_KINDS)
_NUMERIC_CELLS = t.cells("listing_train", _LISTING_NUMBERS[:12], t.nan_to_null("{0}"))
_MISSING_FLAGS = {
    name: f"CAST({t.nan_to_null(name)} IS NULL AS INTEGER)" for name in _LISTING_NUMBERS
}
_MISSING_FLAGS |= {
    name: f"CAST({name} IS NULL AS INTEGER)"
    for name in t.columns("listing_train", t.TEXT)
}

ROW_GAPS = f"""
SELECT row_no, {", ".join(f"{_MISSING_FLAGS[name]} AS {name}__is_missing" for name in _LISTING_NUMBERS[:20])},
       {" + ".join(_MISSING_FLAGS.values())} AS __row_missing_count, __row_missing_count / 62 AS __row_missing_ratio
FROM listing_train"""

NUMERIC_TRANSFORMS = f"""
WITH numbers AS {_NUMERIC_CELLS}
SELECT row_no, column_name || '__log1p' AS feature, {t.finite_or_null("ln(1 + if(cell < 0, 0, cell))")} AS feature_value
FROM numbers
SEMI JOIN (SELECT column_name FROM numbers WHERE cell IS NOT NULL GROUP BY ALL
           HAVING 10 * count(*) FILTER (cell >= 0) >= 9 * count(*)) USING (column_name)
UNION ALL
SELECT row_no, column_name || '__sq', {t.finite_or_null("cell * cell")}
FROM numbers
SEMI JOIN (SELECT column_name FROM numbers GROUP BY ALL HAVING count(DISTINCT cell) >= 10) USING (column_name)"""

ROBUST_SCALED = f"""
WITH numbers AS {_NUMERIC_CELLS}
SELECT row_no, column_name || '__z_like' AS feature, {t.finite_or_null("(cell - center) / spread")} AS feature_value
FROM numbers
JOIN (SELECT column_name, quantile_cont(cell, 0.5) AS center, quantile_cont(abs(cell), 0.95) AS spread
      FROM numbers GROUP BY ALL HAVING count(DISTINCT cell) >= 10 AND spread > 0) USING (column_name)"""

SUBJECT_PROFILES = rf"""
SELECT row_no, CAST(length(s) AS INTEGER) AS len,
       CAST(len(regexp_extract_all(s, '[^{t.WHITESPACE_CHARS}]+')) AS INTEGER) AS word_count,
       CAST(len(regexp_extract_all(s, '\p{{Nd}}')) AS INTEGER) AS digit_count,
       CAST(len(regexp_extract_all(s, '[A-Za-z\x{{410}}-\x{{44F}}]')) AS INTEGER) AS alpha_count,
       CAST(digit_count > 0 AS INTEGER) AS has_digit,
       CAST(s IN ('', 'nan', 'NaN', 'none', 'None') AS INTEGER) AS is_missing_like,
       CAST(len(list_distinct(regexp_extract_all(s, '(?s).'))) AS INTEGER) AS unique_char_count,
       CAST(regexp_full_match(s, '[A-Z]+') AS INTEGER) AS is_all_caps
FROM (SELECT row_no, coalesce(subject, '') AS s FROM ticket_train)"""

NAME_TOKENS = f"""
SELECT *, count(*) OVER (PARTITION BY first_token) AS first_token_freq,
       count(*) OVER (PARTITION BY last_token) AS last_token_freq
FROM (SELECT row_no, coalesce(words[1], '') AS first_token, coalesce(words[-1], '') AS last_token
      FROM (SELECT row_no, regexp_extract_all(guest_name, '[^{t.WHITESPACE_CHARS}]+') AS words FROM booking_train))"""

SPLIT_PARTS = f"""
WITH texts AS {t.unpivot_features([t.TEXT], tables=["listing_train"])},
structured AS (
    SELECT DISTINCT column_name, place
    FROM texts JOIN ({profiling_sql.STRUCTURED_COLUMNS}) USING (table_name, column_name)
    WHERE is_first ORDER BY place LIMIT 5),
chosen AS (
    SELECT column_name, min_by(separator, turn) AS separator
    FROM (SELECT column_name, separator, turn FROM texts SEMI JOIN structured USING (column_name), {t.SEPARATORS}
          WHERE rank <= 500 GROUP BY ALL HAVING 5 * count(*) FILTER (contains(cell, separator)) >= 3 * count(*))
    GROUP BY ALL),
pieces AS (
    SELECT row_no, column_name, string_split(coalesce(cell, ''), separator) AS parts
    FROM texts JOIN chosen USING (column_name)),
shaped AS (
    SELECT *, parts[1] AS head, parts[2] AS second, parts[max(len(parts)) OVER own] AS tail,
           max(len(parts)) OVER own >= 3 AS is_wide,
           2 * count({t.parse_number("parts[2]")}) OVER own >= count(*) OVER own AS is_numeric
    FROM pieces WINDOW own AS (PARTITION BY column_name))
SELECT row_no, column_name, head AS split_part0, count(*) OVER (PARTITION BY column_name, head) AS split_part0_freq,
       if(is_numeric, {t.parse_number("second")}, NULL) AS split_part1_num,
       if(is_numeric, NULL, second) AS split_part1,
       if(is_numeric, NULL, count(*) OVER (PARTITION BY column_name, second)) AS split_part1_freq,
       if(is_wide, tail, NULL) AS split_last,
       if(is_wide, count(*) OVER (PARTITION BY column_name, tail), NULL) AS split_last_freq,
       if(is_wide, head || '__' || coalesce(tail, 'None'), NULL) AS split_part0_last,
       split_part0_freq AS split_group_size
FROM shaped"""

ROW_STATISTICS = f"""
SELECT row_no, {t.finite_or_null("coalesce(sum(cell), 0)")} AS __num_sum, {t.finite_or_null("avg(cell)")} AS __num_mean,
       if(bool_and(isfinite(cell)), stddev_samp({t.finite_or_null("cell")}), NULL) AS __num_std,
       {t.finite_or_null("max(cell)")} AS __num_max, {t.finite_or_null("min(cell)")} AS __num_min,
       CAST(count(*) - count(cell) AS INTEGER) AS __num_missing_count,
       CAST(count(*) FILTER (coalesce(cell, 0) = 0) AS INTEGER) AS __num_zero_count,
       CAST(count(*) FILTER (cell > 0) AS INTEGER) AS __num_positive_count,
       {t.finite_or_null("sum(ln(1 + greatest(coalesce(cell, 0), 0)))")} AS __num_log1p_sum
FROM {t.unpivot_features(t.NUMERIC_KINDS, t.nan_to_null("{0}"), ["booking_train"])}
JOIN ({profiling_sql.NON_NEGATIVE_COLUMNS}) USING (table_name, column_name)
WHERE selected GROUP BY row_no"""

FLAG_INTERACTIONS = f"""
WITH candidates AS {t.unpivot_features([t.TEXT, t.FLAG], "CAST({} AS VARCHAR)", ["listing_train"])},
chosen AS (
    SELECT DISTINCT place FROM candidates JOIN ({profiling_sql.BOOLEAN_COLUMNS}) USING (table_name, column_name)
    WHERE is_boolean ORDER BY place LIMIT 4),
flags AS (
    SELECT row_no, column_name AS flag, coalesce({t.normalise_token("cell")} IN {t.TRUE_TOKENS}, false) AS is_set
    FROM candidates SEMI JOIN chosen USING (place))
SELECT row_no, flag || '__x__' || column_name AS pair,
       CAST(is_set AND coalesce(cell, 0) = 0 AS INTEGER) AS zero, CAST(is_set AND cell IS NULL AS INTEGER) AS missing
FROM flags JOIN {t.cells("listing_train", _LISTING_NUMBERS[:6], t.nan_to_null("{0}"))} USING (row_no)"""

CROSSED_CATEGORIES = f"""
WITH chosen AS (
    SELECT row_no, column_name, rank_no, coalesce(cell, '__NA__') AS cell
    FROM {t.unpivot_features([t.TEXT], tables=["booking_train"])}
    JOIN ({profiling_sql.CROSS_COLUMN_RANKING}) USING (table_name, column_name) WHERE selected)
SELECT *, count(*) OVER (PARTITION BY pair, crossed) AS freq
FROM (SELECT row_no, a.column_name || '__x__' || b.column_name AS pair, a.cell || '__' || b.cell AS crossed
      FROM chosen AS a JOIN chosen AS b USING (row_no) WHERE a.rank_no < b.rank_no
      QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY a.rank_no, b.rank_no) <= 6)"""

CATEGORY_FREQUENCIES = f"""
SELECT split, row_no, count(*) OVER (PARTITION BY seller_code) AS seller_code__freq,
       count(*) OVER (PARTITION BY berth) AS berth__freq, count(*) OVER (PARTITION BY port) AS port__freq
FROM {t.ALL_BOOKINGS}"""

PARTY_SIZES = f"""
SELECT *, count(*) OVER (PARTITION BY groupkey) AS groupkey__size
FROM (SELECT split, row_no, split_part(booking_id, '_', 1) AS groupkey FROM {t.ALL_BOOKINGS})"""

_GROUP_MEASURES = ", ".join(
    f"{t.finite_or_null(f'{statistic}({t.nan_to_null(name)}) OVER own')} AS groupkey__{name}__{statistic}"
    for name in ("age", "nights", "fare", "meal_spend", "shop_spend", "balance")
    for statistic in ("mean", "max", "min")
)
_GROUPED_BOOKINGS = t.union(
    f"""SELECT *, '{name}' AS column_name, split_part(coalesce({name}, ''), '{separator}', 1) AS groupkey
        FROM {t.ALL_BOOKINGS}"""
    for name, separator in {"booking_id": "_", "berth": "/", "booked_on": "-"}.items()
)

GROUP_STATISTICS = f"""
SELECT split, row_no, column_name, groupkey, count(*) OVER own AS groupkey__size, {_GROUP_MEASURES}
FROM {_GROUPED_BOOKINGS} WINDOW own AS (PARTITION BY column_name, groupkey)"""

SAVED_BOOKING_FEATURES = f"""
WITH train AS (
    SELECT seller_code, split_part(booking_id, '_', 1) AS party, {t.finite_or_null("fare")} AS fare FROM booking_train),
sellers AS (SELECT seller_code AS seller, count(*) AS sold FROM train GROUP BY ALL),
parties AS (SELECT party, count(*) AS members, avg(fare) AS group_fare_mean FROM train GROUP BY ALL),
scale AS (SELECT quantile_cont(fare, 0.5) AS center, nullif(quantile_cont(abs(fare), 0.95), 0) AS spread FROM train)
SELECT row_no, coalesce(sold, 0) AS seller_freq, coalesce(members, 0) AS group_size, group_fare_mean,
       ({t.finite_or_null("fare")} - (SELECT center FROM scale)) / (SELECT spread FROM scale) AS fare_z_like
FROM booking_test
LEFT JOIN sellers ON seller IS NOT DISTINCT FROM seller_code
LEFT JOIN parties ON party = split_part(booking_id, '_', 1)"""
