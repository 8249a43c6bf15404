"""SQL equivalents of the jobs in `models` that do not use tree models."""

from rooftree.plans.listings_sql import FOLDS_CTE, TRAIN_CTE

KFOLD_ASSIGN = f"WITH {TRAIN_CTE}, {FOLDS_CTE} SELECT id, row_no, fold FROM folds"

# Solves the normal equations by Cramer's rule, so the room counts must not be collinear.
LINEAR_CV_SCORE = f"""
WITH {TRAIN_CTE}, {FOLDS_CTE}, points AS (
  SELECT fold AS own_fold, unnest([1, 2, 3, 4, 5]) AS fold, price AS y, coalesce(bedroom, 0) AS a,
         coalesce(bathroom, 0) AS b, coalesce(parking_space, 0) AS c
  FROM folds
), moments AS (
  SELECT fold, avg(a) AS ma, avg(b) AS mb, avg(c) AS mc, avg(y) AS my,
         var_pop(a) AS aa, var_pop(b) AS bb, var_pop(c) AS cc,
         covar_pop(a, b) AS ab, covar_pop(a, c) AS ac, covar_pop(b, c) AS bc,
         covar_pop(a, y) AS ya, covar_pop(b, y) AS yb, covar_pop(c, y) AS yc
  FROM points WHERE fold <> own_fold GROUP BY fold
), fits AS (
  SELECT fold, bb * cc - bc * bc AS k_aa, aa * cc - ac * ac AS k_bb, aa * bb - ab * ab AS k_cc,
         ac * bc - ab * cc AS k_ab, ab * bc - ac * bb AS k_ac, ab * ac - aa * bc AS k_bc,
         aa * k_aa + ab * k_ab + ac * k_ac AS determinant,
         (k_aa * ya + k_ab * yb + k_ac * yc) / determinant AS bedroom_coef,
         (k_ab * ya + k_bb * yb + k_bc * yc) / determinant AS bathroom_coef,
         (k_ac * ya + k_bc * yb + k_cc * yc) / determinant AS parking_space_coef,
         my - bedroom_coef * ma - bathroom_coef * mb - parking_space_coef * mc AS intercept
  FROM moments
), scored AS (
  SELECT *, intercept + bedroom_coef * a + bathroom_coef * b + parking_space_coef * c - y AS error
  FROM points JOIN fits USING (fold) WHERE fold = own_fold
)
SELECT fold, count(*) AS n_rows, intercept, bedroom_coef, bathroom_coef, parking_space_coef,
       sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae, avg(rmse) OVER () AS cv_rmse
FROM scored GROUP BY fold, intercept, bedroom_coef, bathroom_coef, parking_space_coef
"""
