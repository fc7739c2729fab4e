"""DuckDB reference queries for the streaming statistics after all rows have been processed."""

from foldwright.jobs import tables_sql as t

SELLER_ENCODING = f"""
WITH labelled AS {t.LABELLED_BOOKINGS}
SELECT coalesce(seller_code, '__NA__') AS category, count(*) AS row_count, CAST(sum(label) AS BIGINT) AS label_sum,
       (sum(label) + 20 * (SELECT avg(label) FROM labelled)) / (count(*) + 20) AS encoded
FROM labelled GROUP BY category"""

PARTY_FARES = f"""
SELECT split_part(booking_id, '_', 1) AS groupkey, count(*) AS group_size,
       avg(amount) AS fare_mean, max(amount) AS fare_max, min(amount) AS fare_min
FROM (SELECT booking_id, {t.finite_or_null("fare")} AS amount FROM {t.ALL_BOOKINGS}) GROUP BY groupkey"""
