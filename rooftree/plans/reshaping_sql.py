"""Reference SQL for the expected output of the `reshaping` jobs."""

from rooftree.plans.listings import ROOM_COUNT_COLS
from rooftree.plans.listings_sql import LISTINGS_CTE, TRAIN_CTE, format_each, finite

UNION_TRAIN_TEST = f"WITH {LISTINGS_CTE} SELECT * EXCLUDE (pair) FROM listings"

SPLIT_BY_TAG = (
    f"WITH {LISTINGS_CTE} SELECT * EXCLUDE (pair), NULL::DOUBLE AS price FROM test"
)

DROP_COLUMNS = f"WITH {TRAIN_CTE} SELECT id, loc, title, bedroom, price FROM train"

ALIGN_SCHEMA = f"SELECT id, loc, title, {', '.join(map(finite, ROOM_COUNT_COLS))} FROM listing_feed"

FILL_MISSING = f"""
WITH {TRAIN_CTE}
SELECT id, loc, title, {format_each("coalesce({0}, 0) AS {0}", (*ROOM_COUNT_COLS, "price"))} FROM train
"""

SORT_VALUES = f"""
WITH {TRAIN_CTE}
SELECT id, price, row_number() OVER (ORDER BY price DESC NULLS LAST, id) AS rank_no FROM train
"""

LAST_PER_KEY = f"""
WITH {TRAIN_CTE}
SELECT loc, id AS last_id, title AS last_title, price AS last_price,
       count(*) OVER (PARTITION BY loc) AS n_rows
FROM train WHERE loc IS NOT NULL
QUALIFY id = max(id) OVER (PARTITION BY loc)
"""

GROUP_SUM = f"""
WITH {LISTINGS_CTE}
SELECT title, {format_each("coalesce(sum({0}), 0) AS {0}_total")}
FROM listings WHERE title IS NOT NULL GROUP BY title
"""

GROUP_MEAN = f"""
WITH {TRAIN_CTE} SELECT loc, avg(price) AS mean_price FROM train WHERE loc IS NOT NULL GROUP BY loc
"""

LOOKUP_MAP = (
    f"SELECT id, loc, mean_price FROM housing_test LEFT JOIN ({GROUP_MEAN}) USING (loc)"
)

CROSS_CATEGORIES = f"""
WITH {LISTINGS_CTE}
SELECT pair, count(*) AS n_rows, count(DISTINCT loc) AS n_sources
FROM listings WHERE pair IS NOT NULL GROUP BY pair
"""

_THRESHOLD_FLAGS_SQL = format_each("CASE WHEN {0} < 3 THEN 1 ELSE 2 END AS {0}_check")
_SIZE_FEATURES_SQL = f"""{_THRESHOLD_FLAGS_SQL},
  coalesce(list_sum([bedroom, bathroom, parking_space]), 0) AS count_sum,
  list_avg([bedroom, bathroom, parking_space]) AS count_mean,
  bedroom * bathroom * parking_space AS count_product,
  CASE WHEN count_product > -1 THEN ln(1 + count_product) END AS log_product"""

ROW_STATISTICS = (
    f"WITH {LISTINGS_CTE} SELECT dataset, id, {_SIZE_FEATURES_SQL} FROM listings"
)

SELECT_LIKE = (
    f"WITH {LISTINGS_CTE} SELECT dataset, id, {_THRESHOLD_FLAGS_SQL} FROM listings"
)

LABEL_LAST = f"WITH {TRAIN_CTE} SELECT * EXCLUDE (pair, price), {_SIZE_FEATURES_SQL}, price FROM train"

ATTACH_COLUMNS = f"""
WITH {LISTINGS_CTE}, template AS (
  SELECT id, avg(price) FILTER (isfinite(price)) AS price FROM sample_submission GROUP BY id
)
SELECT * EXCLUDE (pair) FROM test FULL JOIN template USING (id)
"""

SUBMISSION_CHECK = """
SELECT id, coalesce(listed, false) AS in_test, coalesce(n, 0) AS template_rows,
       CASE WHEN NOT in_test THEN 'unknown' WHEN template_rows = 0 THEN 'absent'
            WHEN template_rows = 1 THEN 'ok' ELSE 'repeated' END AS status
FROM (SELECT id, true AS listed FROM housing_test)
FULL JOIN (SELECT id, count(*) AS n FROM sample_submission GROUP BY id) USING (id)
"""
