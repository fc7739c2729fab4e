"""DuckDB reference queries for the expected output of the cleaning jobs."""

from foldwright.jobs import profiling_sql
from foldwright.jobs import tables_sql as t

PARSED_NUMBERS = f"""
SELECT row_no, column_name, {t.parse_number("cell")} AS parsed
FROM {t.unpivot_features([t.TEXT], tables=["listing_train"])}
JOIN ({profiling_sql.NUMERIC_STRING_COLUMNS}) USING (table_name, column_name)
WHERE is_numeric_like"""

NORMALIZED_FLAGS = f"""
SELECT row_no, column_name, CAST({t.normalise_token("cell")} IN {t.TRUE_TOKENS} AS INTEGER) AS flag
FROM {t.unpivot_features([t.TEXT, t.WHOLE, t.FLAG], "CAST({} AS VARCHAR)", ["listing_train"])}
JOIN ({profiling_sql.BOOLEAN_COLUMNS}) USING (table_name, column_name)
WHERE is_boolean
QUALIFY 5 * count(cell) OVER (PARTITION BY column_name) >= 4 * count(*) OVER (PARTITION BY column_name)"""

PRUNED_CELLS = f"""
SELECT row_no, column_name, number_value, text_value
FROM (SELECT table_name, row_no, column_name, cell AS number_value
      FROM {t.unpivot_features(t.NUMERIC_KINDS, t.finite_or_null("{0}"), ["ticket_train"])}
      UNION ALL BY NAME
      SELECT table_name, row_no, column_name, cell AS text_value
      FROM {t.unpivot_features([t.TEXT], tables=["ticket_train"])})
JOIN ({profiling_sql.ID_COLUMNS}) USING (table_name, column_name)
WHERE NOT is_id"""

ALIGNED_TICKETS = "SELECT * EXCLUDE (import_batch), CAST(NULL AS BIGINT) AS handler_id FROM ticket_test"

STACKED_TICKETS = """
SELECT split, row_no, row_number() OVER (ORDER BY split DESC, row_no) AS row_pos, * EXCLUDE (split, row_no)
FROM (SELECT 'train' AS split, * EXCLUDE (queue_no) FROM ticket_train
      UNION ALL BY NAME SELECT 'test' AS split, * FROM ticket_test)"""


def _class_codes_sql(dataset: str, target: str) -> str:
    return f"""
    SELECT '{dataset}' AS dataset, row_no, CAST(if(is_truth, CAST(word = 'true' AS INTEGER), place) AS INTEGER) AS code,
           if(is_truth OR max(place) OVER () = 1, 'binary', 'multiclass') AS task
    FROM (SELECT *, bool_and(word IN ('true', 'false')) OVER () AS is_truth,
                 dense_rank() OVER (ORDER BY CAST({target} AS VARCHAR)) - 1 AS place
          FROM (SELECT *, {t.normalise_token(target)} AS word FROM {dataset}_train WHERE {target} IS NOT NULL))"""


CLASS_CODES = f"FROM {t.union([_class_codes_sql('booking', 'cancelled'), _class_codes_sql('ticket', 'queue_no')])}"

IMPUTED_RENTS = (
    f"SELECT row_no, target, amount IS NULL AS was_filled FROM {t.RENTED_LISTINGS}"
)
