"""Reference SQL queries for the jobs in `deliveries`."""

from rooftree.plans.listings import ROOM_COUNT_COLS
from rooftree.plans.listings_sql import TRAIN_CTE, format_each

_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",][^,]*|)'
_DECIMAL_PATTERN = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"

_PARSED_LINES_CTE = f"""records AS (
  SELECT *,
         CASE file_name
           WHEN 'train.csv' THEN ['id', 'loc', 'title', {format_each("'{0}'")}, 'price']
           WHEN 'test.csv' THEN ['id', 'loc', 'title', {format_each("'{0}'")}]
           WHEN 'sample.csv' THEN ['id', 'price'] END AS names,
         regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1) AS raw,
         regexp_full_match(line_text, '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*') AND len(raw) = len(names) AS fits
  FROM csv_lines
  WHERE file_name IN ('train.csv', 'test.csv', 'sample.csv')
    AND line_text <> '' AND NOT starts_with(line_text, 'ID,')
), fields AS (
  SELECT line_id, file_name, column_name,
         if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field) AS unquoted,
         CASE WHEN unquoted NOT IN (
           '', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>',
           '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
         ) THEN unquoted END AS content,
         CASE WHEN regexp_full_match(content, ' *[+-]?[0-9]+ *')
              THEN try_cast(content AS BIGINT) END AS whole,
         CASE WHEN regexp_full_match(content, '{_DECIMAL_PATTERN}')
               AND isfinite(try_cast(content AS DOUBLE))
              THEN try_cast(content AS DOUBLE) END AS number
  FROM (SELECT *, unnest(names) AS column_name, unnest(raw) AS field FROM records WHERE fits)
), typed AS (
  SELECT line_id, max(whole) FILTER (column_name = 'id') AS id,
         {format_each("max(content) FILTER (column_name = '{0}') AS {0}", ("loc", "title"))},
         {format_each("max(number) FILTER (column_name = '{0}') AS {0}", (*ROOM_COUNT_COLS, "price"))},
         bool_or(column_name NOT IN ('loc', 'title') AND content IS NOT NULL AND number IS NULL)
           AS has_bad_number
  FROM fields GROUP BY line_id
), checked AS (
  SELECT *, CASE WHEN NOT fits THEN 'shape' WHEN id IS NULL THEN 'id'
                 WHEN has_bad_number THEN 'number' END AS reason
  FROM records LEFT JOIN typed USING (line_id)
)"""

CSV_SCAN = f"""
WITH {_PARSED_LINES_CTE}
SELECT file_name, id, loc, title, {format_each("{0}")}, price FROM checked WHERE reason IS NULL
"""

CSV_QUARANTINE = f"""
WITH {_PARSED_LINES_CTE} SELECT line_id, file_name, line_text, reason FROM checked WHERE reason IS NOT NULL
"""

CSV_INFER_SCHEMA = f"""
WITH {_PARSED_LINES_CTE}, declared AS (
  SELECT 'train.csv' AS file_name,
         unnest(['id', 'loc', 'title', {format_each("'{0}'")}, 'price']) AS column_name
  UNION ALL SELECT 'test.csv', unnest(['id', 'loc', 'title', {format_each("'{0}'")}])
  UNION ALL SELECT 'sample.csv', unnest(['id', 'price'])
)
SELECT file_name, column_name, count(line_id) - count(content) AS n_missing,
       count(whole) AS n_integer, count(number) - count(whole) AS n_decimal,
       count(content) - count(number) AS n_text,
       CASE WHEN n_text > 0 THEN 'string'
            WHEN n_integer > 0 AND n_integer = count(line_id) THEN 'bigint'
            ELSE 'double' END AS inferred_type
FROM declared LEFT JOIN fields USING (file_name, column_name) GROUP BY file_name, column_name
"""

CSV_SINK_ROUNDTRIP = f"""
WITH {TRAIN_CTE}
SELECT id, nullif(loc, '') AS loc, nullif(title, '') AS title, {format_each("{0}")}, price FROM train
"""
