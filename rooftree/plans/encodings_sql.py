"""Reference SQL queries for the jobs in `encodings`."""

from rooftree.plans.listings_sql import (
    FOLDS_CTE,
    TARGET_ENCODING_JOINS,
    LISTINGS_CTE,
    LEVEL_JOIN_CONDITION,
    TARGET_ENCODINGS_CTE,
    TRAIN_CTE,
    codes,
    format_each,
    level_rows,
    levels,
    rank_sum,
    ranks_cte,
)

_LEVELS_CTE = f"{LISTINGS_CTE}, {level_rows('listings')}, {levels()}"

CATEGORY_LEVELS = f"""
WITH {_LEVELS_CTE} SELECT column_name, level_no, text_level, number_level, n_rows FROM levels
"""

LEVEL_DRIFT = f"""
WITH {_LEVELS_CTE}
SELECT levels.column_name, level_no, levels.text_level, levels.number_level,
       count(*) FILTER (dataset = 'Train') AS n_train, count(*) FILTER (dataset = 'Test') AS n_test,
       n_train / (SELECT nullif(count(*), 0) FROM train) AS train_share,
       n_test / (SELECT nullif(count(*), 0) FROM test) AS test_share,
       CASE WHEN n_test = 0 THEN 'train' WHEN n_train = 0 THEN 'test' ELSE 'both' END AS seen_in
FROM level_rows JOIN levels ON {LEVEL_JOIN_CONDITION}
GROUP BY 1, 2, 3, 4
"""

ORDINAL_ENCODE = f"""
WITH {LISTINGS_CTE}, {codes("loc")}, {codes("title")}, {codes("pair")}
SELECT dataset, id, pair, loc_code, title_code, pair_code
FROM listings {format_each("LEFT JOIN {0}_codes USING ({0})", ("loc", "title", "pair"), " ")}
"""

ONE_HOT_ENCODE = f"""
WITH {_LEVELS_CTE}
SELECT dataset, id, (SELECT count(*) FROM levels)::INT AS width,
       list(hot_position ORDER BY hot_position) AS hot_positions
FROM level_rows JOIN levels ON {LEVEL_JOIN_CONDITION} GROUP BY dataset, id
"""

ALIGN_TEST_FEATURES = f"""
WITH {LISTINGS_CTE}, {level_rows("listings")}, {levels("dataset = 'Train'")}
SELECT id, (SELECT count(*) FROM levels)::INT AS width,
       coalesce(list(hot_position ORDER BY hot_position) FILTER (hot_position IS NOT NULL), [])
         AS hot_positions,
       (5 - count(hot_position))::INT AS n_unseen
FROM level_rows LEFT JOIN levels ON {LEVEL_JOIN_CONDITION} WHERE dataset = 'Test' GROUP BY id
"""

_WEIGHTS_CTE = f"""{_LEVELS_CTE}, {ranks_cte("loc")}, weights AS (
  SELECT text_level, level_no, coalesce({rank_sum("loc")}, 1) AS weight
  FROM levels LEFT JOIN loc_ranks ON loc = text_level WHERE column_name = 'loc'
)"""

WEIGHTED_ONE_HOT = f"""
WITH {_WEIGHTS_CTE}
SELECT dataset, id, (SELECT count(*) FROM weights)::INT AS width, level_no AS hot_position, weight
FROM listings JOIN weights ON loc IS NOT DISTINCT FROM text_level
"""

GROUP_WEIGHTED_COUNTS = f"""
WITH {_WEIGHTS_CTE}, grid AS (
  SELECT title, unnest((SELECT list(level_no) FROM weights)) AS level_no
  FROM (SELECT DISTINCT title FROM listings WHERE title IS NOT NULL)
)
SELECT grid.title, level_no, text_level AS loc, count(id) AS n_rows,
       count(id) * weight AS weighted_count
FROM grid JOIN weights USING (level_no)
LEFT JOIN listings ON listings.title = grid.title AND listings.loc IS NOT DISTINCT FROM text_level
GROUP BY grid.title, level_no, text_level, weight
"""

TARGET_ENCODE = f"""
WITH {LISTINGS_CTE}, {TARGET_ENCODINGS_CTE}
SELECT dataset, id, loc_target, title_target, bedroom_target FROM listings {TARGET_ENCODING_JOINS}
"""

_OUT_OF_FOLD_TARGET_SQL = """(
  SELECT CASE WHEN avg(other.price) > 0 THEN ln(avg(other.price)) END
  FROM folds other WHERE other.{0} = own.{0} AND other.fold <> own.fold
) AS {0}_target"""

TARGET_ENCODE_OUT_OF_FOLD = f"""
WITH {TRAIN_CTE}, {FOLDS_CTE}
SELECT id, fold, {format_each(_OUT_OF_FOLD_TARGET_SQL, ("loc", "title", "bedroom"))} FROM folds own
"""


def _scaled(offset_sql: str, scale_sql: str) -> str:
    divisor = f"(SELECT CASE WHEN min({{0}}) < max({{0}}) THEN {scale_sql} ELSE 1 END FROM train)"
    scaled_exprs = format_each(
        f"({{0}} - (SELECT {offset_sql} FROM train)) / {divisor} AS {{0}}_scaled"
    )
    return f"WITH {LISTINGS_CTE} SELECT dataset, id, {scaled_exprs} FROM listings"


STANDARD_SCALE = _scaled("avg({0})", "stddev_pop({0})")

MINMAX_SCALE = _scaled("min({0})", "max({0}) - min({0})")

LOCATION_RANKING = f"""
WITH {LISTINGS_CTE}
SELECT loc, count(*) AS n_rows, {format_each("coalesce(sum({0}), 0) AS {0}_total")},
       {format_each("row_number() OVER (ORDER BY {0}_total DESC, loc) - 1 AS {0}_rank")},
       bedroom_rank + bathroom_rank + parking_space_rank AS rank_sum,
       ln(1 + bedroom_rank::DOUBLE * bathroom_rank * parking_space_rank) AS log_rank_product,
       CASE WHEN avg(price) > 0 THEN ln(avg(price)) END AS log_mean_price
FROM listings WHERE loc IS NOT NULL GROUP BY loc
"""

RANK_ENCODE = f"""
WITH {LISTINGS_CTE}, {ranks_cte("loc")}, {ranks_cte("title")}
SELECT dataset, id, {format_each("map_loc_{0}")}, {format_each("map_title_{0}")}
FROM listings LEFT JOIN loc_ranks USING (loc) LEFT JOIN title_ranks USING (title)
"""


def _level_counts_cte(key: str, level_cols: tuple[str, ...]) -> str:
    array_exprs = format_each(
        f"list(n ORDER BY level_no) FILTER (name = '{{0}}') AS {{0}}_by_{key}",
        level_cols,
    )
    return f"""by_{key} AS (
  SELECT {key}, {array_exprs}
  FROM (
    SELECT levels.{key}, levels.column_name AS name, level_no, count(id) AS n
    FROM (
      SELECT {key}, unnest((SELECT list(levels) FROM levels), recursive := true)
      FROM (SELECT DISTINCT {key} FROM listings)
    ) levels
    LEFT JOIN level_rows ON level_rows.{key} = levels.{key} AND {LEVEL_JOIN_CONDITION}
    GROUP BY 1, 2, 3
  ) GROUP BY {key}
)"""


GROUP_LEVEL_COUNTS = f"""
WITH {_LEVELS_CTE},
{_level_counts_cte("loc", ("title", "bedroom", "bathroom", "parking_space"))},
{_level_counts_cte("title", ("bedroom", "bathroom", "parking_space"))}
SELECT dataset, id, title_by_loc, {format_each("{0}_by_loc")}, {format_each("{0}_by_title")}
FROM listings LEFT JOIN by_loc USING (loc) LEFT JOIN by_title USING (title)
"""

GROUP_MEAN_FEATURES = f"""
WITH {LISTINGS_CTE}
SELECT dataset, id, pair,
       {format_each("avg({0}) FILTER (pair IS NOT NULL) OVER (PARTITION BY pair) AS pair_{0}_mean")}
FROM listings
"""
