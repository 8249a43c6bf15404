"""SQL equivalents of the jobs in `exploration`."""

from rooftree.plans.listings import ROOM_COUNT_COLS, VALUE_COLS, INPUT_COLS
from rooftree.plans.listings_sql import LISTINGS_CTE, TRAIN_CTE, union_each

_NUMERIC_COLS = (*ROOM_COUNT_COLS, "price")

TABLE_PREVIEW = f"""
WITH {LISTINGS_CTE}
SELECT dataset, (row_number() OVER (PARTITION BY dataset ORDER BY id))::INT AS row_no,
       * EXCLUDE (dataset, pair), count(*) OVER (PARTITION BY dataset) AS table_rows,
       CASE dataset WHEN 'Train' THEN 7 ELSE 6 END AS table_columns
FROM listings QUALIFY row_no <= 5
"""

_MISSING_COUNTS_SQL = (
    "'{0}' AS column_name, count(*) AS n_rows, count(*) - count({0}) AS n_missing"
)

MISSING_PROFILE = f"""
WITH {LISTINGS_CTE}, gaps AS (
  {union_each(f"SELECT 'Train' AS dataset, {_MISSING_COUNTS_SQL} FROM train", ("id", *VALUE_COLS))}
  UNION ALL BY NAME
  {union_each(f"SELECT 'Test' AS dataset, {_MISSING_COUNTS_SQL} FROM test", ("id", *INPUT_COLS))}
)
SELECT *, n_missing / nullif(n_rows, 0) AS missing_share,
       (row_number() OVER (PARTITION BY dataset ORDER BY n_missing DESC, column_name))::INT
         AS rank_no
FROM gaps
"""

_COHORTS = (
    ("both_missing", "loc IS NULL AND title IS NULL"),
    ("loc_missing", "loc IS NULL"),
    ("title_missing", "title IS NULL"),
    ("loc_present", "loc IS NOT NULL"),
    ("title_present", "title IS NOT NULL"),
)
_COHORT_STATS_SQL = """
SELECT '{0[0]}' AS cohort, count(*) AS n_rows, count(price) AS n_priced, avg(price) AS mean_price,
       stddev_samp(price) AS sd_price, min(price) AS min_price, max(price) AS max_price
FROM train WHERE {0[1]}"""

NULL_COHORTS = f"WITH {TRAIN_CTE} {union_each(_COHORT_STATS_SQL, _COHORTS)}"

PRICE_HISTOGRAM = f"""
WITH {TRAIN_CTE}, prices AS (
  {union_each("SELECT '{0[0]}' AS cohort, price FROM train WHERE {0[1]}", _COHORTS)}
), bounds AS (
  SELECT cohort, count(price) AS n, min(price) AS lo, max(price) AS hi,
         quantile_cont(price, 0.75) - quantile_cont(price, 0.25) AS iqr,
         (CASE WHEN lo = hi THEN 1 ELSE greatest(
            ceil(log2(n) + 1), ceil((hi - lo) * pow(n, 1 / 3) / (2 * nullif(iqr, 0)))) END)::BIGINT
           AS n_bins
  FROM prices GROUP BY cohort
)
SELECT cohort,
       (CASE WHEN lo = hi THEN 0
             ELSE least(floor((price - lo) / (hi - lo) * n_bins), n_bins - 1)
        END)::BIGINT AS bin_no,
       n_bins,
       CASE WHEN lo = hi THEN lo - 0.5 ELSE lo + bin_no * (hi - lo) / n_bins END AS bin_low,
       CASE WHEN lo = hi THEN hi + 0.5 ELSE lo + (bin_no + 1) * (hi - lo) / n_bins END AS bin_high,
       count(*) AS n_rows
FROM prices JOIN bounds USING (cohort) WHERE price IS NOT NULL GROUP BY ALL
"""

_CONFIDENCE_INTERVAL_SQL = """count(*) AS n_rows, avg(price) AS mean_price, stddev_samp(price) AS sd_price,
       mean_price - 1.96 * sd_price / sqrt(n_rows) AS ci_low,
       mean_price + 1.96 * sd_price / sqrt(n_rows) AS ci_high"""

MEAN_BY_CATEGORY = f"""
WITH {TRAIN_CTE}
SELECT column_name, level_value, {_CONFIDENCE_INTERVAL_SQL}
FROM ({union_each("SELECT '{0}' AS column_name, {0} AS level_value, price FROM train")})
WHERE level_value IS NOT NULL AND price IS NOT NULL GROUP BY column_name, level_value
"""

MEAN_BY_TWO_CATEGORIES = f"""
WITH {TRAIN_CTE}
SELECT loc, title, {_CONFIDENCE_INTERVAL_SQL}
FROM train WHERE pair IS NOT NULL AND price IS NOT NULL GROUP BY loc, title
"""

_CORRELATION_SQL = """
SELECT '{0[0]}' AS column_a, '{0[1]}' AS column_b, count(*) AS n_pairs,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM (SELECT {0[0]} AS x, {0[1]} AS y FROM train) WHERE x IS NOT NULL AND y IS NOT NULL"""

CORRELATION_MATRIX = f"""
WITH {TRAIN_CTE} {union_each(_CORRELATION_SQL, [(a, b) for a in _NUMERIC_COLS for b in _NUMERIC_COLS])}
"""

_BOX_STATS_CTE = f"""{TRAIN_CTE}, numbers AS (
  {union_each("SELECT id, '{0}' AS column_name, {0} AS x FROM train", _NUMERIC_COLS)}
), boxes AS (
  SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
         quantile_cont(x, 0.75) AS q3,
         q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
  FROM (SELECT unnest({list(_NUMERIC_COLS)}) AS column_name) LEFT JOIN numbers USING (column_name)
  GROUP BY column_name
)"""

BOX_SUMMARY = f"""
WITH {_BOX_STATS_CTE}
SELECT column_name, count(x) AS n_values, q1, median, q3,
       least(q1, min(x) FILTER (x >= low_fence)) AS whisker_low,
       greatest(q3, max(x) FILTER (x <= high_fence)) AS whisker_high,
       count(*) FILTER (x < low_fence OR x > high_fence) AS n_outliers
FROM boxes LEFT JOIN numbers USING (column_name) GROUP BY column_name, q1, median, q3
"""

BOX_OUTLIERS = f"""
WITH {_BOX_STATS_CTE}
SELECT id, column_name, x AS outlier_value, if(x < low_fence, 'low', 'high') AS side,
       if(x < low_fence, low_fence, high_fence) AS fence
FROM numbers JOIN boxes USING (column_name) WHERE x < low_fence OR x > high_fence
"""


def _grid_bin_sql(axis: str) -> str:
    normalized = f"({axis} - {axis}_min) / ({axis}_max - {axis}_min)"
    return f"if({axis}_min = {axis}_max, 0, least(floor({normalized} * 50), 49))::INT AS {axis}_bin"


SCATTER_BINS = f"""
WITH {TRAIN_CTE}, points AS (
  SELECT title, bedroom AS x, price AS y, min(x) OVER () AS x_min, max(x) OVER () AS x_max,
         min(y) OVER () AS y_min, max(y) OVER () AS y_max
  FROM train WHERE title IS NOT NULL AND bedroom IS NOT NULL AND price IS NOT NULL
)
SELECT title, {_grid_bin_sql("x")}, {_grid_bin_sql("y")},
       x_min + x_bin * (x_max - x_min) / 50 AS x_low, y_min + y_bin * (y_max - y_min) / 50 AS y_low,
       count(*) AS n_rows
FROM points GROUP BY ALL
"""

EXPLORATION_REPORT = f"""
SELECT 'mean_price' AS topic, column_name AS subject, level_value, n_rows, mean_price AS figure
FROM ({MEAN_BY_CATEGORY})
UNION ALL SELECT 'cohort', cohort, NULL, n_priced, mean_price FROM ({NULL_COHORTS})
UNION ALL SELECT 'missing', column_name, NULL, n_missing, missing_share FROM ({MISSING_PROFILE})
WHERE dataset = 'Train'
"""
