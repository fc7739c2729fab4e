"""DuckDB reference query for the expected contents of a submission file."""

from foldwright.jobs import tables_sql as t

WRITTEN_TEMPLATE = f"""
SELECT row_pos, nullif(booking_id, '') AS booking_id, nullif(cancelled, '') AS cancelled
FROM {t.ranked("booking_template")}"""
