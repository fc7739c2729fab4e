"""DuckDB reference queries for the expected output of the profiling jobs."""

from foldwright.jobs import tables_sql as t

_TEXTS = t.unpivot_features([t.TEXT])
_NUMBERS = t.unpivot_features(t.NUMERIC_KINDS, t.nan_to_null("{0}"))

NUMERIC_STRING_COLUMNS = f"""
SELECT table_name, column_name,
       count(cell) FILTER (value_rank <= 200) AS sample_size,
       count(*) FILTER (value_rank <= 200 AND {t.looks_numeric("cell")}) AS sample_matches,
       sample_size > 0 AND 5 * sample_matches >= 4 * sample_size AS is_numeric_like,
       count(cell) AS non_null,
       count(*) FILTER ({t.looks_numeric("cell")}) AS all_matches
FROM {_TEXTS} GROUP BY table_name, column_name"""

STRUCTURED_COLUMNS = f"""
SELECT * EXCLUDE (turn),
       qualifies AND turn = min(turn) FILTER (qualifies) OVER (PARTITION BY table_name, column_name) AS is_first
FROM (SELECT table_name, column_name, turn, separator,
             count(cell) FILTER (value_rank <= 500) AS sample_size,
             count(*) FILTER (value_rank <= 500 AND contains(cell, separator)) AS sample_hits,
             count(*) FILTER (contains(cell, separator)) AS all_hits,
             sample_size > 0 AND 5 * sample_hits >= 3 * sample_size AS qualifies
      FROM {_TEXTS}, {t.SEPARATORS} GROUP BY table_name, column_name, turn, separator)"""

BOOLEAN_COLUMNS = f"""
SELECT table_name, column_name,
       CAST(count(DISTINCT word) FILTER (word IN {t.BOOLEAN_TOKENS}) AS INTEGER) AS known_tokens,
       count(*) FILTER (word NOT IN {t.BOOLEAN_TOKENS}) AS other_rows,
       other_rows = 0 AND known_tokens BETWEEN 1 AND 5 AS is_boolean
FROM (SELECT *, {t.normalise_token("cell")} AS word FROM {t.unpivot_features([t.TEXT, t.WHOLE, t.FLAG], "CAST({} AS VARCHAR)")})
GROUP BY table_name, column_name"""

ID_COLUMNS = f"""
SELECT *, regexp_matches(lower(column_name), 'id$|recordid|rowid') AS by_name,
       non_null > 0 AND 10 * distinct_count >= 9 * non_null AND coalesce(mean_length >= 6, true) AS by_value,
       by_name OR by_value AS is_id
FROM (SELECT table_name, column_name, count(cell) AS non_null, count(DISTINCT cell) AS distinct_count,
             avg(length(cell)) AS mean_length
      FROM {_TEXTS} GROUP BY ALL
      UNION ALL
      SELECT table_name, column_name, count(cell), count(DISTINCT cell), NULL FROM {_NUMBERS} GROUP BY ALL)"""

NON_NEGATIVE_COLUMNS = f"""
SELECT * EXCLUDE (place),
       qualifies AND count(*) FILTER (qualifies) OVER (PARTITION BY table_name ORDER BY place) <= 12 AS selected
FROM (SELECT table_name, column_name, place, count(cell) AS non_null, count(*) FILTER (cell >= 0) AS non_negative,
             non_null > 0 AND 10 * non_negative >= 9 * non_null AS qualifies
      FROM {_NUMBERS} GROUP BY table_name, column_name, place)"""

_CATEGORY_COUNTS = f"""(
    SELECT table_name, column_name, place, count(DISTINCT coalesce(cell, '__NA__')) AS distinct_count, count(*) AS n,
           bool_or(rank <= 200 AND regexp_matches(coalesce(cell, '__NA__'), '[_/|:-]')) AS has_separator
    FROM {_TEXTS} GROUP BY ALL)"""

CROSS_COLUMN_RANKING = f"""
SELECT table_name, column_name, distinct_count, 1 - distinct_count / n AS score,
       CAST(row_number() OVER (PARTITION BY table_name ORDER BY distinct_count, place) AS INTEGER) AS rank_no,
       rank_no <= 5 AND count(*) OVER (PARTITION BY table_name) >= 2 AS selected
FROM {_CATEGORY_COUNTS} WHERE distinct_count BETWEEN 2 AND greatest(120, 45 * n // 100)"""

ENCODING_COLUMN_RANKING = f"""
SELECT table_name, column_name, distinct_count, has_separator,
       1 - distinct_count / n + if(has_separator, 0.1, 0) AS score,
       CAST(row_number() OVER (PARTITION BY table_name
                               ORDER BY 10 * distinct_count - if(has_separator, n, 0), place) AS INTEGER) AS rank_no,
       rank_no <= 8 AS selected
FROM {_CATEGORY_COUNTS}
WHERE table_name != 'ticket_train' AND distinct_count BETWEEN 3 AND greatest(50, 45 * n // 100)"""

HEAD_SAMPLE = f"""
WITH texts AS {t.cells("booking_train", [*t.columns("booking_train", t.TEXT), "cancelled"])}
SELECT column_name, 'non_null' AS sample_kind, CAST(value_rank AS INTEGER) AS sample_no, row_no, cell
FROM texts WHERE cell IS NOT NULL AND value_rank <= 200
UNION ALL
SELECT column_name, 'all_rows', CAST(rank AS INTEGER), row_no, coalesce(cell, '') FROM texts WHERE rank <= 500"""

TASK_TYPES = f"""
SELECT *, CASE WHEN template_format != 'other' THEN 'binary'
               WHEN distinct_targets <= 20 THEN 'classification' ELSE 'regression' END AS task
FROM (SELECT 'booking' AS dataset, {t.detect_template_format("booking_template", "cancelled")} AS template_format,
             (SELECT count(DISTINCT cancelled) FROM booking_train) AS distinct_targets
      UNION ALL
      SELECT 'ticket', {t.detect_template_format("ticket_template", "routed_to")},
             (SELECT count(DISTINCT queue_no) FROM ticket_train)
      UNION ALL
      SELECT 'listing', {t.detect_template_format("listing_template", t.nan_to_null("rent"))},
             (SELECT count(DISTINCT rent) FROM listing_train))"""
