-- 28-day recursive forecast with strict means, every modelled segment.
-- Recursive CTE: one step per forecast row of each series; the state is the
-- list of targets so far, and each step appends the model's prediction.
WITH RECURSIVE raw AS (
  SELECT SKU, Item, Store, Cat, Date,
         CASE WHEN isnan(Qty) THEN NULL ELSE Qty END AS Qty,
         CASE WHEN isnan(actuals) THEN NULL ELSE actuals END AS actuals,
         cluster_id,
         CASE WHEN isnan(RetailPrc) THEN NULL ELSE RetailPrc END AS RetailPrc,
         OnAd, FrontPg, Display, onD5X, onBXG, onMega, onMB, onDC, onFFD
  FROM demand_panel WHERE SKU IS NOT NULL AND Date IS NOT NULL),
uniq AS (SELECT DISTINCT * FROM raw),
sound AS (SELECT SKU, Date FROM uniq GROUP BY SKU, Date HAVING count(*) = 1),
panel AS (SELECT u.* FROM uniq u JOIN sound s ON u.SKU = s.SKU AND u.Date = s.Date),
reg AS (SELECT TRY_CAST(cluster_id AS INTEGER) AS seg, deployment_id, intercept, features, weights, impute
        FROM model_deployments WHERE regexp_full_match(cluster_id, '-?[0-9]+')),
rows AS (SELECT p.* FROM panel p JOIN reg r ON p.cluster_id = r.seg WHERE p.Date <= DATE '2018-10-01' + INTERVAL 27 DAY),
ser AS (SELECT cluster_id, SKU,
               coalesce(list(CAST(Qty AS DOUBLE) ORDER BY Date) FILTER (WHERE Date < DATE '2018-10-01'), []) AS hist,
               list({'d': Date, 'a': actuals, 'RetailPrc': RetailPrc, 'OnAd': OnAd, 'FrontPg': FrontPg, 'Display': Display, 'onD5X': onD5X, 'onBXG': onBXG, 'onMega': onMega, 'onMB': onMB, 'onDC': onDC, 'onFFD': onFFD, 'Store': Store} ORDER BY Date) FILTER (WHERE Date >= DATE '2018-10-01') AS hz
        FROM rows GROUP BY cluster_id, SKU),
rec AS (
  SELECT cluster_id, SKU, 0 AS step, hist AS ys, len(hist) AS n_hist, hz FROM ser WHERE len(hz) > 0
  UNION ALL
  SELECT rec.cluster_id, rec.SKU, step + 1,
         list_append(ys, intercept + coalesce(list_sum(list_transform(range(1, len(features) + 1),
             lambda i: weights[i] * coalesce(CASE features[i] WHEN 'lag_3' THEN CASE WHEN len(ys) >= 3 THEN ys[len(ys) + 1 - 3] END WHEN 'lag_7' THEN CASE WHEN len(ys) >= 7 THEN ys[len(ys) + 1 - 7] END WHEN 'lag_14' THEN CASE WHEN len(ys) >= 14 THEN ys[len(ys) + 1 - 14] END WHEN 'lag_28' THEN CASE WHEN len(ys) >= 28 THEN ys[len(ys) + 1 - 28] END WHEN 'rmean_3_3' THEN CASE WHEN len(ys) - 5 >= 0 AND list_count(CASE WHEN len(ys) - 3 >= 0 THEN ys[greatest(len(ys) - 5, 0) + 1:len(ys) - 2] ELSE [] END) = 3 THEN list_avg(CASE WHEN len(ys) - 3 >= 0 THEN ys[greatest(len(ys) - 5, 0) + 1:len(ys) - 2] ELSE [] END) END WHEN 'rmean_7_3' THEN CASE WHEN len(ys) - 9 >= 0 AND list_count(CASE WHEN len(ys) - 7 >= 0 THEN ys[greatest(len(ys) - 9, 0) + 1:len(ys) - 6] ELSE [] END) = 3 THEN list_avg(CASE WHEN len(ys) - 7 >= 0 THEN ys[greatest(len(ys) - 9, 0) + 1:len(ys) - 6] ELSE [] END) END WHEN 'rmean_14_3' THEN CASE WHEN len(ys) - 16 >= 0 AND list_count(CASE WHEN len(ys) - 14 >= 0 THEN ys[greatest(len(ys) - 16, 0) + 1:len(ys) - 13] ELSE [] END) = 3 THEN list_avg(CASE WHEN len(ys) - 14 >= 0 THEN ys[greatest(len(ys) - 16, 0) + 1:len(ys) - 13] ELSE [] END) END WHEN 'rmean_28_3' THEN CASE WHEN len(ys) - 30 >= 0 AND list_count(CASE WHEN len(ys) - 28 >= 0 THEN ys[greatest(len(ys) - 30, 0) + 1:len(ys) - 27] ELSE [] END) = 3 THEN list_avg(CASE WHEN len(ys) - 28 >= 0 THEN ys[greatest(len(ys) - 30, 0) + 1:len(ys) - 27] ELSE [] END) END WHEN 'rmean_3_7' THEN CASE WHEN len(ys) - 9 >= 0 AND list_count(CASE WHEN len(ys) - 3 >= 0 THEN ys[greatest(len(ys) - 9, 0) + 1:len(ys) - 2] ELSE [] END) = 7 THEN list_avg(CASE WHEN len(ys) - 3 >= 0 THEN ys[greatest(len(ys) - 9, 0) + 1:len(ys) - 2] ELSE [] END) END WHEN 'rmean_7_7' THEN CASE WHEN len(ys) - 13 >= 0 AND list_count(CASE WHEN len(ys) - 7 >= 0 THEN ys[greatest(len(ys) - 13, 0) + 1:len(ys) - 6] ELSE [] END) = 7 THEN list_avg(CASE WHEN len(ys) - 7 >= 0 THEN ys[greatest(len(ys) - 13, 0) + 1:len(ys) - 6] ELSE [] END) END WHEN 'rmean_14_7' THEN CASE WHEN len(ys) - 20 >= 0 AND list_count(CASE WHEN len(ys) - 14 >= 0 THEN ys[greatest(len(ys) - 20, 0) + 1:len(ys) - 13] ELSE [] END) = 7 THEN list_avg(CASE WHEN len(ys) - 14 >= 0 THEN ys[greatest(len(ys) - 20, 0) + 1:len(ys) - 13] ELSE [] END) END WHEN 'rmean_28_7' THEN CASE WHEN len(ys) - 34 >= 0 AND list_count(CASE WHEN len(ys) - 28 >= 0 THEN ys[greatest(len(ys) - 34, 0) + 1:len(ys) - 27] ELSE [] END) = 7 THEN list_avg(CASE WHEN len(ys) - 28 >= 0 THEN ys[greatest(len(ys) - 34, 0) + 1:len(ys) - 27] ELSE [] END) END WHEN 'rmean_3_14' THEN CASE WHEN len(ys) - 16 >= 0 AND list_count(CASE WHEN len(ys) - 3 >= 0 THEN ys[greatest(len(ys) - 16, 0) + 1:len(ys) - 2] ELSE [] END) = 14 THEN list_avg(CASE WHEN len(ys) - 3 >= 0 THEN ys[greatest(len(ys) - 16, 0) + 1:len(ys) - 2] ELSE [] END) END WHEN 'rmean_7_14' THEN CASE WHEN len(ys) - 20 >= 0 AND list_count(CASE WHEN len(ys) - 7 >= 0 THEN ys[greatest(len(ys) - 20, 0) + 1:len(ys) - 6] ELSE [] END) = 14 THEN list_avg(CASE WHEN len(ys) - 7 >= 0 THEN ys[greatest(len(ys) - 20, 0) + 1:len(ys) - 6] ELSE [] END) END WHEN 'rmean_14_14' THEN CASE WHEN len(ys) - 27 >= 0 AND list_count(CASE WHEN len(ys) - 14 >= 0 THEN ys[greatest(len(ys) - 27, 0) + 1:len(ys) - 13] ELSE [] END) = 14 THEN list_avg(CASE WHEN len(ys) - 14 >= 0 THEN ys[greatest(len(ys) - 27, 0) + 1:len(ys) - 13] ELSE [] END) END WHEN 'rmean_28_14' THEN CASE WHEN len(ys) - 41 >= 0 AND list_count(CASE WHEN len(ys) - 28 >= 0 THEN ys[greatest(len(ys) - 41, 0) + 1:len(ys) - 27] ELSE [] END) = 14 THEN list_avg(CASE WHEN len(ys) - 28 >= 0 THEN ys[greatest(len(ys) - 41, 0) + 1:len(ys) - 27] ELSE [] END) END WHEN 'rmean_3_28' THEN CASE WHEN len(ys) - 30 >= 0 AND list_count(CASE WHEN len(ys) - 3 >= 0 THEN ys[greatest(len(ys) - 30, 0) + 1:len(ys) - 2] ELSE [] END) = 28 THEN list_avg(CASE WHEN len(ys) - 3 >= 0 THEN ys[greatest(len(ys) - 30, 0) + 1:len(ys) - 2] ELSE [] END) END WHEN 'rmean_7_28' THEN CASE WHEN len(ys) - 34 >= 0 AND list_count(CASE WHEN len(ys) - 7 >= 0 THEN ys[greatest(len(ys) - 34, 0) + 1:len(ys) - 6] ELSE [] END) = 28 THEN list_avg(CASE WHEN len(ys) - 7 >= 0 THEN ys[greatest(len(ys) - 34, 0) + 1:len(ys) - 6] ELSE [] END) END WHEN 'rmean_14_28' THEN CASE WHEN len(ys) - 41 >= 0 AND list_count(CASE WHEN len(ys) - 14 >= 0 THEN ys[greatest(len(ys) - 41, 0) + 1:len(ys) - 13] ELSE [] END) = 28 THEN list_avg(CASE WHEN len(ys) - 14 >= 0 THEN ys[greatest(len(ys) - 41, 0) + 1:len(ys) - 13] ELSE [] END) END WHEN 'rmean_28_28' THEN CASE WHEN len(ys) - 55 >= 0 AND list_count(CASE WHEN len(ys) - 28 >= 0 THEN ys[greatest(len(ys) - 55, 0) + 1:len(ys) - 27] ELSE [] END) = 28 THEN list_avg(CASE WHEN len(ys) - 28 >= 0 THEN ys[greatest(len(ys) - 55, 0) + 1:len(ys) - 27] ELSE [] END) END WHEN 'RetailPrc' THEN CAST(hz[step + 1].RetailPrc AS DOUBLE) WHEN 'OnAd' THEN CAST(hz[step + 1].OnAd AS DOUBLE) WHEN 'FrontPg' THEN CAST(hz[step + 1].FrontPg AS DOUBLE) WHEN 'Display' THEN CAST(hz[step + 1].Display AS DOUBLE) WHEN 'onD5X' THEN CAST(hz[step + 1].onD5X AS DOUBLE) WHEN 'onBXG' THEN CAST(hz[step + 1].onBXG AS DOUBLE) WHEN 'onMega' THEN CAST(hz[step + 1].onMega AS DOUBLE) WHEN 'onMB' THEN CAST(hz[step + 1].onMB AS DOUBLE) WHEN 'onDC' THEN CAST(hz[step + 1].onDC AS DOUBLE) WHEN 'onFFD' THEN CAST(hz[step + 1].onFFD AS DOUBLE) WHEN 'Store' THEN CAST(hz[step + 1].Store AS DOUBLE) END, impute[i]))), 0.0)),
         n_hist, hz
  FROM rec JOIN reg ON rec.cluster_id = reg.seg
  WHERE step < len(hz)),
done AS (SELECT cluster_id, SKU, ys[n_hist + 1:] AS preds, hz FROM rec WHERE step = len(hz)),
out AS (SELECT d.SKU, d.cluster_id, unnest(d.hz) AS h, unnest(d.preds) AS p FROM done d)
SELECT o.SKU, o.h.d AS Date, o.p AS Qty_predicted, o.h.a AS Qty_actuals, o.cluster_id, r.deployment_id
FROM out o JOIN reg r ON o.cluster_id = r.seg
