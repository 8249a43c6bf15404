"""Common table expressions (CTEs) and fragments shared by the jobs' SQL queries."""

from rooftree.plans.listings import ROOM_COUNT_COLS, INPUT_COLS


def finite(name: str) -> str:
    """Build a select expression that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({name}) THEN {name} END AS {name}"


def format_each(template: str, names=ROOM_COUNT_COLS, separator: str = ", ") -> str:
    """Format `template` with each name as `{0}` and join the results with `separator`."""
    return separator.join(template.format(name) for name in names)


def union_each(template: str, names=ROOM_COUNT_COLS) -> str:
    """Format a query template with each name and union the resulting queries."""
    return format_each(f"({template})", names, " UNION ALL BY NAME ")


def ranks_cte(key: str) -> str:
    """Build the `<key>_ranks` CTE, which ranks key values by the sum of each room count."""
    rank_expr = f"row_number() OVER (ORDER BY coalesce(sum({{0}}), 0) DESC, {key}) - 1"
    return f"""{key}_ranks AS (
  SELECT {key}, {format_each(f"{rank_expr} AS map_{key}_{{0}}")}
  FROM listings WHERE {key} IS NOT NULL GROUP BY {key}
)"""


def rank_sum(key: str) -> str:
    """Build an expression that sums the three rank columns of `<key>_ranks`."""
    return format_each(f"map_{key}_{{0}}", separator=" + ")


def codes(name: str) -> str:
    """Build the `<name>_codes` CTE, which ordinal-encodes training values in sorted order."""
    return f"""{name}_codes AS (
  SELECT {name}, row_number() OVER (ORDER BY {name}) - 1 AS {name}_code
  FROM train WHERE {name} IS NOT NULL GROUP BY {name}
)"""


def target_encoding_cte(name: str) -> str:
    """Build the `<name>_targets` CTE, which maps each value to its log mean training price."""
    return f"""{name}_targets AS (
  SELECT {name}, CASE WHEN avg(price) > 0 THEN ln(avg(price)) END AS {name}_target
  FROM train GROUP BY {name}
)"""


TRAIN_CTE = f"""train AS (
  SELECT id, loc, title, {", ".join(map(finite, ROOM_COUNT_COLS))}, {finite("price")},
         loc || '_' || title AS pair
  FROM housing_train
)"""

LISTINGS_CTE = f"""{TRAIN_CTE}, test AS (
  SELECT id, loc, title, {", ".join(map(finite, ROOM_COUNT_COLS))}, loc || '_' || title AS pair
  FROM housing_test
), listings AS (
  SELECT 'Train' AS dataset, * FROM train UNION ALL BY NAME SELECT 'Test' AS dataset, * FROM test
)"""

FOLDS_CTE = """folds AS (
  SELECT *, row_number() OVER (ORDER BY id) AS row_no, (ntile(5) OVER (ORDER BY id))::INT AS fold
  FROM train WHERE price IS NOT NULL
)"""

TARGET_ENCODINGS_CTE = f"{target_encoding_cte('loc')}, {target_encoding_cte('title')}, {target_encoding_cte('bedroom')}"
TARGET_ENCODING_JOINS = format_each(
    "LEFT JOIN {0}_targets USING ({0})", ("loc", "title", "bedroom"), " "
)


def level_rows(source: str) -> str:
    """Build the `level_rows` CTE, which unpivots `source` to one row per listing and input column."""
    return f"""level_rows AS (
  {union_each(f"SELECT *, '{{0}}' AS column_name, {{0}} AS text_level FROM {source}", INPUT_COLS[:2])}
  UNION ALL BY NAME
  {union_each(f"SELECT *, '{{0}}' AS column_name, {{0}} AS number_level FROM {source}")}
)"""


def levels(condition: str = "true") -> str:
    """Build the `levels` CTE, the sorted vocabulary of the `level_rows` matching `condition`."""
    return f"""levels AS (
  SELECT column_name, text_level, number_level, count(*) AS n_rows,
         (row_number() OVER (PARTITION BY column_name
                             ORDER BY text_level NULLS LAST, number_level NULLS LAST) - 1)::INT
           AS level_no,
         (row_number() OVER (
            ORDER BY list_position(['loc', 'title', 'bathroom', 'bedroom', 'parking_space'],
                                   column_name),
                     text_level NULLS LAST, number_level NULLS LAST) - 1)::INT AS hot_position
  FROM level_rows WHERE {condition} GROUP BY column_name, text_level, number_level
)"""


LEVEL_JOIN_CONDITION = format_each(
    "level_rows.{0} IS NOT DISTINCT FROM levels.{0}",
    ("column_name", "text_level", "number_level"),
    " AND ",
)
