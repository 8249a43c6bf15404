"""Reference SQL queries for the jobs in `experiment_logs`."""

ERRORS_CTE = """errors AS (
  SELECT DISTINCT *, predicted - actual AS error
  FROM past_predictions WHERE isfinite(actual) AND isfinite(predicted)
), fold_errors AS (
  SELECT run_id, fold, count(*) AS n, avg(error * error) AS mse
  FROM errors WHERE row_kind = 'valid' GROUP BY run_id, fold
)"""

REGRESSION_METRICS = f"""
WITH {ERRORS_CTE}
SELECT run_id, fold, row_kind, count(*) AS n_rows, sqrt(avg(error * error)) AS rmse,
       avg(abs(error)) AS mae
FROM errors WHERE row_kind IN ('fit', 'valid') GROUP BY ALL
"""

EXTENDED_METRICS = f"""
WITH {ERRORS_CTE}
SELECT run_id, fold, count(*) AS n_rows, avg(error * error) AS mse,
       avg(abs(error) / abs(nullif(actual, 0))) AS mape,
       avg(if(abs(error) <= 0.5, error * error / 2, 0.5 * (abs(error) - 0.25))) AS huber_05,
       avg(if(abs(error) <= 0.9, error * error / 2, 0.9 * (abs(error) - 0.45))) AS huber_09
FROM errors WHERE row_kind = 'valid' GROUP BY ALL
"""

RUN_LEADERBOARD = f"""
WITH {ERRORS_CTE}, runs AS (
  SELECT run_id, model_kind, feature_set, count(fold) AS n_folds, avg(sqrt(mse)) AS cv_rmse,
         sqrt(sum(mse * n) / sum(n)) AS pooled_rmse,
         n_folds > 0 AND n_folds = num_splits AS is_complete
  FROM model_runs LEFT JOIN fold_errors USING (run_id)
  GROUP BY run_id, model_kind, feature_set, num_splits
)
SELECT *, CASE WHEN is_complete THEN row_number() OVER (
         PARTITION BY is_complete, feature_set ORDER BY round(cv_rmse, 3), run_id) END AS rank_no
FROM runs
"""

ERROR_BY_LOCATION = f"""
WITH {ERRORS_CTE}
SELECT model_kind, loc, count(*) AS n_rows, sqrt(avg(error * error)) AS rmse,
       avg(abs(error)) AS mae, avg(error) AS bias
FROM errors JOIN model_runs USING (run_id)
WHERE row_kind = 'valid' AND loc IS NOT NULL GROUP BY ALL
"""

ENSEMBLE_SUBMISSION = """
SELECT run_id, listing_id, count(*) FILTER (isfinite(predicted)) AS n_models,
       avg(predicted) FILTER (isfinite(predicted)) AS price
FROM (SELECT DISTINCT * FROM past_predictions WHERE row_kind = 'test') GROUP BY ALL
"""

_CURVE_POINTS_CTE = (
    "points AS (SELECT DISTINCT * FROM eval_curves WHERE isfinite(score))"
)

EARLY_STOPPING = f"""
WITH {_CURVE_POINTS_CTE}, marked AS (
  SELECT *, coalesce(score < min(score) OVER (
           PARTITION BY run_id, fold ORDER BY iteration
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS improves
  FROM points JOIN model_runs USING (run_id) WHERE metric = stop_metric
), waiting AS (
  SELECT *, iteration::BIGINT - max(iteration) FILTER (improves) OVER (
           PARTITION BY run_id, fold ORDER BY iteration) AS waited
  FROM marked
), stopped AS (
  SELECT *, min(iteration) FILTER (NOT improves AND waited >= patience) OVER (
           PARTITION BY run_id, fold) AS stop
  FROM waiting
)
SELECT run_id, fold, max(iteration) FILTER (improves) AS best_iteration, min(score) AS best_score,
       max(iteration) AS stop_iteration, bool_or(stop IS NOT NULL) AS stopped_early
FROM stopped WHERE stop IS NULL OR iteration <= stop GROUP BY run_id, fold
"""

BEST_METRIC_SCORES = f"""
WITH {_CURVE_POINTS_CTE}
SELECT run_id, fold, metric, count(*) AS n_points, min(score) AS best_score,
       first(iteration ORDER BY score, iteration) AS best_iteration,
       last(score ORDER BY iteration) AS last_score
FROM points GROUP BY ALL
"""

_IMPORTANCE_TOTALS_CTE = """totals AS (
  SELECT run_id, feature, sum(CASE WHEN isfinite(importance) THEN importance ELSE 0 END) AS total
  FROM (SELECT DISTINCT * FROM fold_importances) GROUP BY ALL
)"""

TOP_FEATURES = f"""
WITH {_IMPORTANCE_TOTALS_CTE}, means AS (
  SELECT run_id, feature, total / n_folds AS mean_importance, unnest(['top', 'bottom']) AS direction
  FROM totals
  JOIN (SELECT run_id, count(DISTINCT fold) AS n_folds FROM fold_importances GROUP BY ALL)
  USING (run_id)
)
SELECT run_id, direction,
       (row_number() OVER (
          PARTITION BY run_id, direction
          ORDER BY round(mean_importance, 9) * if(direction = 'top', -1, 1), feature
       ))::INT AS rank_no,
       feature, mean_importance
FROM means QUALIFY rank_no <= 20
"""

WEAK_FEATURES = f"""
WITH {_IMPORTANCE_TOTALS_CTE}
SELECT feature, count(*) AS n_runs, count(*) FILTER (total = 0) AS n_unused,
       avg(total / run_total) AS mean_share, max(total / run_total) AS max_share
FROM (SELECT *, sum(total) OVER (PARTITION BY run_id) AS run_total FROM totals)
WHERE run_total > 0 GROUP BY feature
"""
