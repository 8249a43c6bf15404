"""SQL equivalents of the jobs in `feed`."""

from rooftree.plans.listings import ROOM_COUNT_COLS, VALUE_COLS
from rooftree.plans.listings_sql import TRAIN_CTE, format_each, finite

EVENTS_CTE = f"""feed_events AS (
  SELECT DISTINCT event_id, id, changed_at, loc, title, {", ".join(map(finite, (*ROOM_COUNT_COLS, "price")))}
  FROM listing_feed
), latest AS (
  SELECT * FROM feed_events WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC NULLS LAST, event_id DESC) = 1
)"""

JOIN_WITH_SUFFIX = f"""
WITH {TRAIN_CTE}, {EVENTS_CTE}
SELECT id, {format_each("train.{0}", VALUE_COLS)}, event_id, {format_each("latest.{0} AS {0}_new", VALUE_COLS)}
FROM train LEFT JOIN latest USING (id)
"""

LISTING_UPSERT = f"""
WITH {TRAIN_CTE}, {EVENTS_CTE}
SELECT coalesce(train.id, latest.id) AS id,
       {format_each("if(event_id IS NULL, train.{0}, latest.{0}) AS {0}", VALUE_COLS)}, event_id,
       CASE WHEN event_id IS NULL THEN 'kept' WHEN train.id IS NULL THEN 'inserted'
            ELSE 'updated' END AS change_kind
FROM train FULL JOIN latest ON train.id = latest.id
"""
