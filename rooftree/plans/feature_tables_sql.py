"""SQL equivalents of the jobs in `feature_tables`."""

from rooftree.plans.listings_sql import (
    TARGET_ENCODING_JOINS,
    LISTINGS_CTE,
    TARGET_ENCODINGS_CTE,
    codes,
    format_each,
    level_rows,
    levels,
    rank_sum,
    ranks_cte,
    union_each,
)
from rooftree.plans.recipes import FIXED_FEATURES

BASELINE_FEATURES = f"""
WITH {LISTINGS_CTE}, {codes("loc")}, {codes("title")}
SELECT dataset, id, coalesce(loc_code, 0)::DOUBLE AS loc, coalesce(title_code, 0)::DOUBLE AS title,
       {format_each("coalesce({0}, 0) AS {0}")},
       CASE WHEN dataset = 'Train' THEN coalesce(price, 0) END AS price
FROM listings LEFT JOIN loc_codes USING (loc) LEFT JOIN title_codes USING (title)
"""


def _rank_features_sql(key: str) -> str:
    return f"""{format_each(f"map_{key}_{{0}}")},
       coalesce({rank_sum(key)}, 0) AS map_{key}_sum_weighted,
       ln(1 + {format_each(f"map_{key}_{{0}}::DOUBLE", separator=" * ")}) AS n_{key}_weighted"""


ENGINEERED_FEATURES = f"""
WITH {LISTINGS_CTE}, {TARGET_ENCODINGS_CTE}, {ranks_cte("loc")}, {ranks_cte("title")}, {codes("pair")}
SELECT dataset, id, loc_target, title_target, bedroom_target, bathroom, parking_space,
       {_rank_features_sql("loc")},
       {_rank_features_sql("title")},
       floor(floor(map_loc_sum_weighted / 3) * map_title_sum_weighted / 3)
         * bedroom * bathroom * parking_space AS n_unweighted,
       pair_code,
       {format_each("avg({0}) FILTER (pair IS NOT NULL) OVER (PARTITION BY pair) AS pair_{0}_mean")},
       {format_each("CASE WHEN {0} < 3 THEN 1 ELSE 2 END AS {0}_check")},
       map_loc_sum_weighted + map_title_sum_weighted
         + bedroom_check + bathroom_check + parking_space_check AS sum_weighted,
       sum_weighted / 5 AS mean_weighted,
       n_loc_weighted * n_title_weighted
         * bedroom_check * bathroom_check * parking_space_check AS n_log_weighted,
       ln(sum_weighted * mean_weighted) AS n_weighted,
       price
FROM listings {TARGET_ENCODING_JOINS}
LEFT JOIN loc_ranks USING (loc) LEFT JOIN title_ranks USING (title)
LEFT JOIN pair_codes USING (pair)
"""

ENGINEERED_COLUMNS = f"""
WITH {LISTINGS_CTE}, {level_rows("listings")}, {levels()}, families AS (
  SELECT 'indicator' AS family, '' AS suffix, * FROM levels
  UNION ALL SELECT 'loc_sum', '_loc_sum', * FROM levels WHERE column_name <> 'loc'
  UNION ALL SELECT 'title_sum', '_title_sum', * FROM levels
            WHERE column_name NOT IN ('loc', 'title')
)
SELECT family, column_name, level_no,
       column_name || '_' || coalesce(text_level, (number_level + 0)::VARCHAR, 'nan') || suffix
         AS feature,
       NOT CASE
         WHEN family = 'indicator' AND column_name = 'bedroom'
           THEN number_level IS NULL OR number_level IN (1, 2, 3, 4, 5, 6, 7, 8, 9)
         WHEN family <> 'title_sum' AND column_name = 'parking_space'
           THEN number_level IS NULL OR number_level IN (1, 2, 3, 4, 5, 6)
         WHEN family = 'indicator' AND column_name = 'title'
           THEN text_level IS NULL OR text_level IN (
             'Apartment', 'Detached duplex', 'Flat', 'Mansion', 'Penthouse',
             'Semi-detached duplex', 'Terrace duplex', 'Townhouse')
         ELSE false END AS kept
FROM families
"""

_PRICE_CORRELATION_SQL = """
SELECT '{0}' AS feature, count(*) AS n_pairs,
       CASE WHEN min({0}) < max({0}) AND min(price) < max(price) THEN corr({0}, price) END
         AS correlation
FROM features WHERE {0} IS NOT NULL AND price IS NOT NULL"""

FEATURE_CORRELATIONS = f"""
WITH features AS MATERIALIZED ({ENGINEERED_FEATURES}) {union_each(_PRICE_CORRELATION_SQL, FIXED_FEATURES)}
"""
