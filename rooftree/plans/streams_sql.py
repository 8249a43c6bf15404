"""Reference SQL for the expected output of the `streams` jobs after all input is processed."""

from rooftree.plans.deliveries_sql import CSV_SCAN
from rooftree.plans.experiment_logs_sql import ERRORS_CTE
from rooftree.plans.feed_sql import EVENTS_CTE
from rooftree.plans.listings import VALUE_COLS
from rooftree.plans.listings_sql import (
    TARGET_ENCODING_JOINS,
    TARGET_ENCODINGS_CTE,
    TRAIN_CTE,
    codes,
    format_each,
    level_rows,
)

STREAM_CSV_INGEST = f"""
SELECT if(file_name = 'train.csv', 'Train', 'Test') AS dataset, * EXCLUDE (file_name)
FROM ({CSV_SCAN}) WHERE file_name <> 'sample.csv'
"""

STREAM_LATEST_LISTINGS = f"WITH {EVENTS_CTE} SELECT id, event_id, {format_each('{0}', VALUE_COLS)} FROM latest"

STREAM_TARGET_MEANS = f"""
WITH {TRAIN_CTE}, {level_rows("train")}
SELECT column_name, text_level, number_level, count(*) AS n_rows, avg(price) AS mean_price,
       CASE WHEN mean_price > 0 THEN ln(mean_price) END AS log_mean_price
FROM level_rows
WHERE column_name IN ('loc', 'title', 'bedroom') AND price IS NOT NULL
  AND (text_level IS NOT NULL OR number_level IS NOT NULL)
GROUP BY column_name, text_level, number_level
"""

STREAM_DAILY_MISSING = f"""
WITH {EVENTS_CTE}
SELECT changed_at::DATE AS change_date, count(*) AS n_events,
       {format_each("avg(({0} IS NULL)::INT) AS {0}_missing", VALUE_COLS)}
FROM feed_events WHERE changed_at IS NOT NULL GROUP BY change_date
"""

STREAM_VALIDATION_ERROR = f"""
WITH {ERRORS_CTE}
SELECT run_id, count(*) AS n_folds, sum(n)::BIGINT AS n_rows, avg(sqrt(mse)) AS cv_rmse,
       max(sqrt(mse)) AS worst_rmse
FROM fold_errors GROUP BY run_id
"""

STREAM_ENCODE_LISTINGS = f"""
WITH {TRAIN_CTE}, {EVENTS_CTE}, {TARGET_ENCODINGS_CTE}, {codes("loc")}, {codes("title")}
SELECT event_id, id, loc_code, title_code, loc_target, title_target, bedroom_target
FROM feed_events {TARGET_ENCODING_JOINS}
LEFT JOIN loc_codes USING (loc) LEFT JOIN title_codes USING (title)
"""
