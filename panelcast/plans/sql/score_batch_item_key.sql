-- All stores, series keyed by store and item: rows of the smallest registered segment, strict means.
WITH raw AS (
  SELECT Item, Store, Cat, Date,
         CASE WHEN isnan(Qty) THEN NULL ELSE Qty END AS Qty,
         CASE WHEN isnan(actuals) THEN NULL ELSE actuals END AS actuals,
         cluster_id,
         CASE WHEN isnan(RetailPrc) THEN NULL ELSE RetailPrc END AS RetailPrc,
         OnAd, FrontPg, Display, onD5X, onBXG, onMega, onMB, onDC, onFFD
  FROM demand_panel
  WHERE Item IS NOT NULL AND Date IS NOT NULL AND Store IS NOT NULL),
uniq AS (SELECT DISTINCT * FROM raw),
sound AS (SELECT Store, Item, Date FROM uniq GROUP BY Store, Item, Date HAVING count(*) = 1),
panel AS (SELECT u.* FROM uniq u JOIN sound s ON u.Store = s.Store AND u.Item = s.Item AND u.Date = s.Date),
reg AS (SELECT TRY_CAST(cluster_id AS INTEGER) AS seg, id, deployment_id, intercept, features, weights, impute
        FROM model_deployments WHERE regexp_full_match(cluster_id, '-?[0-9]+')),
first AS (SELECT min(seg) AS seg FROM reg),
grid AS (SELECT Item, Store, Cat, Date, Qty, actuals, cluster_id, RetailPrc, OnAd, FrontPg, Display, onD5X, onBXG, onMega, onMB, onDC, onFFD,
       CAST(lag(Qty, 3) OVER (PARTITION BY cluster_id, Store, Item ORDER BY Date) AS DOUBLE) AS lag_3,
       CAST(lag(Qty, 7) OVER (PARTITION BY cluster_id, Store, Item ORDER BY Date) AS DOUBLE) AS lag_7,
       CAST(lag(Qty, 14) OVER (PARTITION BY cluster_id, Store, Item ORDER BY Date) AS DOUBLE) AS lag_14,
       CAST(lag(Qty, 28) OVER (PARTITION BY cluster_id, Store, Item ORDER BY Date) AS DOUBLE) AS lag_28,
       CASE WHEN count(Qty) OVER (PARTITION BY cluster_id, Store, Item ORDER BY Date ROWS BETWEEN 5 PRECEDING AND 3 PRECEDING) = 3 THEN avg(Qty) OVER (PARTITION BY cluster_id, Store, Item ORDER BY Date ROWS BETWEEN 5 PRECEDING AND 3 PRECEDING) END AS rmean_3_3,
       CASE WHEN count(Qty) OVER (PARTITION BY cluster_id, Store, Item ORDER BY Date ROWS BETWEEN 9 PRECEDING AND 7 PRECEDING) = 3 THEN avg(Qty) OVER (PARTITION BY cluster_id, Store, Item ORDER BY Date ROWS BETWEEN 9 PRECEDING AND 7 PRECEDING) END AS rmean_7_3,
       CASE WHEN count(Qty) OVER (PARTITION BY cluster_id, Store, Item ORDER BY Date ROWS BETWEEN 16 PRECEDING AND 14 PRECEDING) = 3 THEN avg(Qty) OVER (PARTITION BY cluster_id, Store, Item ORDER BY Date ROWS BETWEEN 16 PRECEDING AND 14 PRECEDING) END AS rmean_14_3,
       CASE WHEN count(Qty) OVER (PARTITION BY cluster_id, Store, Item ORDER BY Date ROWS BETWEEN 30 PRECEDING AND 28 PRECEDING) = 3 THEN avg(Qty) OVER (PARTITION BY cluster_id, Store, Item ORDER BY Date ROWS BETWEEN 30 PRECEDING AND 28 PRECEDING) END AS rmean_28_3,
       CASE WHEN count(Qty) OVER (PARTITION BY cluster_id, Store, Item ORDER BY Date ROWS BETWEEN 9 PRECEDING AND 3 PRECEDING) = 7 THEN avg(Qty) OVER (PARTITION BY cluster_id, Store, Item ORDER BY Date ROWS BETWEEN 9 PRECEDING AND 3 PRECEDING) END AS rmean_3_7,
       CASE WHEN count(Qty) OVER (PARTITION BY cluster_id, Store, Item ORDER BY Date ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING) = 7 THEN avg(Qty) OVER (PARTITION BY cluster_id, Store, Item ORDER BY Date ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING) END AS rmean_7_7,
       CASE WHEN count(Qty) OVER (PARTITION BY cluster_id, Store, Item ORDER BY Date ROWS BETWEEN 20 PRECEDING AND 14 PRECEDING) = 7 THEN avg(Qty) OVER (PARTITION BY cluster_id, Store, Item ORDER BY Date ROWS BETWEEN 20 PRECEDING AND 14 PRECEDING) END AS rmean_14_7,
       CASE WHEN count(Qty) OVER (PARTITION BY cluster_id, Store, Item ORDER BY Date ROWS BETWEEN 34 PRECEDING AND 28 PRECEDING) = 7 THEN avg(Qty) OVER (PARTITION BY cluster_id, Store, Item ORDER BY Date ROWS BETWEEN 34 PRECEDING AND 28 PRECEDING) END AS rmean_28_7,
       CASE WHEN count(Qty) OVER (PARTITION BY cluster_id, Store, Item ORDER BY Date ROWS BETWEEN 16 PRECEDING AND 3 PRECEDING) = 14 THEN avg(Qty) OVER (PARTITION BY cluster_id, Store, Item ORDER BY Date ROWS BETWEEN 16 PRECEDING AND 3 PRECEDING) END AS rmean_3_14,
       CASE WHEN count(Qty) OVER (PARTITION BY cluster_id, Store, Item ORDER BY Date ROWS BETWEEN 20 PRECEDING AND 7 PRECEDING) = 14 THEN avg(Qty) OVER (PARTITION BY cluster_id, Store, Item ORDER BY Date ROWS BETWEEN 20 PRECEDING AND 7 PRECEDING) END AS rmean_7_14,
       CASE WHEN count(Qty) OVER (PARTITION BY cluster_id, Store, Item ORDER BY Date ROWS BETWEEN 27 PRECEDING AND 14 PRECEDING) = 14 THEN avg(Qty) OVER (PARTITION BY cluster_id, Store, Item ORDER BY Date ROWS BETWEEN 27 PRECEDING AND 14 PRECEDING) END AS rmean_14_14,
       CASE WHEN count(Qty) OVER (PARTITION BY cluster_id, Store, Item ORDER BY Date ROWS BETWEEN 41 PRECEDING AND 28 PRECEDING) = 14 THEN avg(Qty) OVER (PARTITION BY cluster_id, Store, Item ORDER BY Date ROWS BETWEEN 41 PRECEDING AND 28 PRECEDING) END AS rmean_28_14,
       CASE WHEN count(Qty) OVER (PARTITION BY cluster_id, Store, Item ORDER BY Date ROWS BETWEEN 30 PRECEDING AND 3 PRECEDING) = 28 THEN avg(Qty) OVER (PARTITION BY cluster_id, Store, Item ORDER BY Date ROWS BETWEEN 30 PRECEDING AND 3 PRECEDING) END AS rmean_3_28,
       CASE WHEN count(Qty) OVER (PARTITION BY cluster_id, Store, Item ORDER BY Date ROWS BETWEEN 34 PRECEDING AND 7 PRECEDING) = 28 THEN avg(Qty) OVER (PARTITION BY cluster_id, Store, Item ORDER BY Date ROWS BETWEEN 34 PRECEDING AND 7 PRECEDING) END AS rmean_7_28,
       CASE WHEN count(Qty) OVER (PARTITION BY cluster_id, Store, Item ORDER BY Date ROWS BETWEEN 41 PRECEDING AND 14 PRECEDING) = 28 THEN avg(Qty) OVER (PARTITION BY cluster_id, Store, Item ORDER BY Date ROWS BETWEEN 41 PRECEDING AND 14 PRECEDING) END AS rmean_14_28,
       CASE WHEN count(Qty) OVER (PARTITION BY cluster_id, Store, Item ORDER BY Date ROWS BETWEEN 55 PRECEDING AND 28 PRECEDING) = 28 THEN avg(Qty) OVER (PARTITION BY cluster_id, Store, Item ORDER BY Date ROWS BETWEEN 55 PRECEDING AND 28 PRECEDING) END AS rmean_28_28
  FROM panel WHERE cluster_id = (SELECT seg FROM first))
SELECT g.Date, g.Store, g.Item, intercept + coalesce(list_sum(list_transform(range(1, len(features) + 1), lambda i: weights[i] * coalesce(CASE features[i] WHEN 'lag_3' THEN CAST(g.lag_3 AS DOUBLE) WHEN 'lag_7' THEN CAST(g.lag_7 AS DOUBLE) WHEN 'lag_14' THEN CAST(g.lag_14 AS DOUBLE) WHEN 'lag_28' THEN CAST(g.lag_28 AS DOUBLE) WHEN 'rmean_3_3' THEN CAST(g.rmean_3_3 AS DOUBLE) WHEN 'rmean_7_3' THEN CAST(g.rmean_7_3 AS DOUBLE) WHEN 'rmean_14_3' THEN CAST(g.rmean_14_3 AS DOUBLE) WHEN 'rmean_28_3' THEN CAST(g.rmean_28_3 AS DOUBLE) WHEN 'rmean_3_7' THEN CAST(g.rmean_3_7 AS DOUBLE) WHEN 'rmean_7_7' THEN CAST(g.rmean_7_7 AS DOUBLE) WHEN 'rmean_14_7' THEN CAST(g.rmean_14_7 AS DOUBLE) WHEN 'rmean_28_7' THEN CAST(g.rmean_28_7 AS DOUBLE) WHEN 'rmean_3_14' THEN CAST(g.rmean_3_14 AS DOUBLE) WHEN 'rmean_7_14' THEN CAST(g.rmean_7_14 AS DOUBLE) WHEN 'rmean_14_14' THEN CAST(g.rmean_14_14 AS DOUBLE) WHEN 'rmean_28_14' THEN CAST(g.rmean_28_14 AS DOUBLE) WHEN 'rmean_3_28' THEN CAST(g.rmean_3_28 AS DOUBLE) WHEN 'rmean_7_28' THEN CAST(g.rmean_7_28 AS DOUBLE) WHEN 'rmean_14_28' THEN CAST(g.rmean_14_28 AS DOUBLE) WHEN 'rmean_28_28' THEN CAST(g.rmean_28_28 AS DOUBLE) WHEN 'RetailPrc' THEN CAST(g.RetailPrc AS DOUBLE) WHEN 'OnAd' THEN CAST(g.OnAd AS DOUBLE) WHEN 'FrontPg' THEN CAST(g.FrontPg AS DOUBLE) WHEN 'Display' THEN CAST(g.Display AS DOUBLE) WHEN 'onD5X' THEN CAST(g.onD5X AS DOUBLE) WHEN 'onBXG' THEN CAST(g.onBXG AS DOUBLE) WHEN 'onMega' THEN CAST(g.onMega AS DOUBLE) WHEN 'onMB' THEN CAST(g.onMB AS DOUBLE) WHEN 'onDC' THEN CAST(g.onDC AS DOUBLE) WHEN 'onFFD' THEN CAST(g.onFFD AS DOUBLE) WHEN 'Store' THEN CAST(g.Store AS DOUBLE) END, impute[i]))), 0.0) AS Qty_PREDICTION
FROM grid g JOIN reg r ON g.cluster_id = r.seg
