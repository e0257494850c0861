-- Least squares of Qty on lag_7 per segment and fold, with validation errors.
WITH rows AS (SELECT DISTINCT * FROM modelling_rows
         WHERE cluster_id IS NOT NULL AND Qty IS NOT NULL AND NOT isnan(Qty) AND Date < DATE '2018-10-01'),
last AS (SELECT cluster_id, max(Date) AS d FROM rows GROUP BY cluster_id),
folds AS (SELECT cluster_id, k AS fold, d - INTERVAL (28 * (k + 1)) DAY AS lo, d - INTERVAL (28 * k) DAY AS hi
          FROM last, range(2) t(k)),
split AS (SELECT r.*, f.fold, CASE WHEN r.Date <= f.lo THEN 'train' ELSE 'validate' END AS role
          FROM rows r JOIN folds f USING (cluster_id) WHERE r.Date <= f.hi),
allrows AS (SELECT r.*, -1 AS fold, 'train' AS role FROM rows r),
everything AS (SELECT * FROM split UNION ALL SELECT * FROM allrows),
stats AS (SELECT cluster_id, fold, avg(Qty) AS mean_qty FROM everything WHERE role = 'train' GROUP BY ALL),
fit AS (SELECT cluster_id, fold,
               CASE WHEN var_pop(lag_7) > 0 THEN covar_pop(lag_7, Qty) / var_pop(lag_7) ELSE 0 END AS slope,
               avg(Qty) FILTER (WHERE lag_7 IS NOT NULL) AS my, avg(lag_7) AS mx
        FROM everything WHERE role = 'train' GROUP BY ALL),
model AS (SELECT cluster_id, fold, my - slope * mx AS intercept, slope, my FROM fit),
err AS (SELECT m.cluster_id, m.fold,
               sqrt(avg((coalesce(m.intercept + m.slope * e.lag_7, m.my) - e.Qty) ^ 2)) AS rmse,
               avg(abs(coalesce(m.intercept + m.slope * e.lag_7, m.my) - e.Qty)) AS mae
        FROM model m JOIN everything e ON e.cluster_id = m.cluster_id AND e.fold = m.fold AND e.role = 'validate'
        GROUP BY ALL)
SELECT m.cluster_id, CAST(m.fold AS INTEGER) AS fold, m.intercept, m.slope, err.rmse, err.mae
FROM model m LEFT JOIN err USING (cluster_id, fold)
