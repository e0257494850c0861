-- Fold and role of every training row under two date-ordered backtests per segment.
WITH rows AS (SELECT DISTINCT * FROM modelling_rows
         WHERE cluster_id IS NOT NULL AND Qty IS NOT NULL AND NOT isnan(Qty) AND Date < DATE '2018-10-01'),
last AS (SELECT cluster_id, max(Date) AS d FROM rows GROUP BY cluster_id),
folds AS (SELECT cluster_id, k AS fold, d - INTERVAL (28 * (k + 1)) DAY AS lo, d - INTERVAL (28 * k) DAY AS hi
          FROM last, range(2) t(k)),
split AS (SELECT r.*, f.fold, CASE WHEN r.Date <= f.lo THEN 'train' ELSE 'validate' END AS role
          FROM rows r JOIN folds f USING (cluster_id) WHERE r.Date <= f.hi),
allrows AS (SELECT r.*, -1 AS fold, 'train' AS role FROM rows r),
everything AS (SELECT * FROM split UNION ALL SELECT * FROM allrows),
stats AS (SELECT cluster_id, fold, avg(Qty) AS mean_qty FROM everything WHERE role = 'train' GROUP BY ALL)
SELECT SKU, Date, cluster_id, CAST(fold AS INTEGER) AS fold, role FROM split
