-- 7-day forecast whose features see negative history and predictions as 0.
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
rows AS (SELECT p.* FROM panel p JOIN reg r ON p.cluster_id = r.seg WHERE p.Date <= DATE '2018-10-01' + INTERVAL 6 DAY),
ser AS (SELECT cluster_id, SKU,
               coalesce(list(CAST(Qty AS DOUBLE) ORDER BY Date) FILTER (WHERE Date < DATE '2018-10-01'), []) AS hist,
               list({'d': Date, 'a': actuals, 'RetailPrc': RetailPrc, 'OnAd': OnAd, 'FrontPg': FrontPg, 'Display': Display, 'onD5X': onD5X, 'onBXG': onBXG, 'onMega': onMega, 'onMB': onMB, 'onDC': onDC, 'onFFD': onFFD, 'Store': Store} ORDER BY Date) FILTER (WHERE Date >= DATE '2018-10-01') AS hz
        FROM rows GROUP BY cluster_id, SKU),
rec AS (
  SELECT cluster_id, SKU, 0 AS step, hist AS ys, len(hist) AS n_hist, hz FROM ser WHERE len(hz) > 0
  UNION ALL
  SELECT rec.cluster_id, rec.SKU, step + 1,
         list_append(ys, intercept + coalesce(list_sum(list_transform(range(1, len(features) + 1),
             lambda i: weights[i] * coalesce(CASE features[i] WHEN 'lag_3' THEN CASE WHEN len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) >= 3 THEN list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)[len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) + 1 - 3] END WHEN 'lag_7' THEN CASE WHEN len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) >= 7 THEN list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)[len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) + 1 - 7] END WHEN 'lag_14' THEN CASE WHEN len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) >= 14 THEN list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)[len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) + 1 - 14] END WHEN 'lag_28' THEN CASE WHEN len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) >= 28 THEN list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)[len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) + 1 - 28] END WHEN 'rmean_3_3' THEN list_avg(CASE WHEN len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) - 3 >= 0 THEN list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)[greatest(len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) - 5, 0) + 1:len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) - 2] ELSE [] END) WHEN 'rmean_7_3' THEN list_avg(CASE WHEN len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) - 7 >= 0 THEN list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)[greatest(len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) - 9, 0) + 1:len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) - 6] ELSE [] END) WHEN 'rmean_14_3' THEN list_avg(CASE WHEN len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) - 14 >= 0 THEN list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)[greatest(len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) - 16, 0) + 1:len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) - 13] ELSE [] END) WHEN 'rmean_28_3' THEN list_avg(CASE WHEN len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) - 28 >= 0 THEN list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)[greatest(len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) - 30, 0) + 1:len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) - 27] ELSE [] END) WHEN 'rmean_3_7' THEN list_avg(CASE WHEN len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) - 3 >= 0 THEN list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)[greatest(len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) - 9, 0) + 1:len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) - 2] ELSE [] END) WHEN 'rmean_7_7' THEN list_avg(CASE WHEN len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) - 7 >= 0 THEN list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)[greatest(len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) - 13, 0) + 1:len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) - 6] ELSE [] END) WHEN 'rmean_14_7' THEN list_avg(CASE WHEN len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) - 14 >= 0 THEN list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)[greatest(len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) - 20, 0) + 1:len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) - 13] ELSE [] END) WHEN 'rmean_28_7' THEN list_avg(CASE WHEN len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) - 28 >= 0 THEN list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)[greatest(len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) - 34, 0) + 1:len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) - 27] ELSE [] END) WHEN 'rmean_3_14' THEN list_avg(CASE WHEN len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) - 3 >= 0 THEN list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)[greatest(len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) - 16, 0) + 1:len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) - 2] ELSE [] END) WHEN 'rmean_7_14' THEN list_avg(CASE WHEN len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) - 7 >= 0 THEN list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)[greatest(len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) - 20, 0) + 1:len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) - 6] ELSE [] END) WHEN 'rmean_14_14' THEN list_avg(CASE WHEN len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) - 14 >= 0 THEN list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)[greatest(len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) - 27, 0) + 1:len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) - 13] ELSE [] END) WHEN 'rmean_28_14' THEN list_avg(CASE WHEN len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) - 28 >= 0 THEN list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)[greatest(len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) - 41, 0) + 1:len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) - 27] ELSE [] END) WHEN 'rmean_3_28' THEN list_avg(CASE WHEN len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) - 3 >= 0 THEN list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)[greatest(len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) - 30, 0) + 1:len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) - 2] ELSE [] END) WHEN 'rmean_7_28' THEN list_avg(CASE WHEN len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) - 7 >= 0 THEN list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)[greatest(len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) - 34, 0) + 1:len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) - 6] ELSE [] END) WHEN 'rmean_14_28' THEN list_avg(CASE WHEN len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) - 14 >= 0 THEN list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)[greatest(len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) - 41, 0) + 1:len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) - 13] ELSE [] END) WHEN 'rmean_28_28' THEN list_avg(CASE WHEN len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) - 28 >= 0 THEN list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)[greatest(len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) - 55, 0) + 1:len(list_transform(ys, lambda v: CASE WHEN v < 0 THEN 0.0 ELSE v END)) - 27] ELSE [] END) WHEN 'RetailPrc' THEN CAST(hz[step + 1].RetailPrc AS DOUBLE) WHEN 'OnAd' THEN CAST(hz[step + 1].OnAd AS DOUBLE) WHEN 'FrontPg' THEN CAST(hz[step + 1].FrontPg AS DOUBLE) WHEN 'Display' THEN CAST(hz[step + 1].Display AS DOUBLE) WHEN 'onD5X' THEN CAST(hz[step + 1].onD5X AS DOUBLE) WHEN 'onBXG' THEN CAST(hz[step + 1].onBXG AS DOUBLE) WHEN 'onMega' THEN CAST(hz[step + 1].onMega AS DOUBLE) WHEN 'onMB' THEN CAST(hz[step + 1].onMB AS DOUBLE) WHEN 'onDC' THEN CAST(hz[step + 1].onDC AS DOUBLE) WHEN 'onFFD' THEN CAST(hz[step + 1].onFFD AS DOUBLE) WHEN 'Store' THEN CAST(hz[step + 1].Store AS DOUBLE) END, impute[i]))), 0.0)),
         n_hist, hz
  FROM rec JOIN reg ON rec.cluster_id = reg.seg
  WHERE step < len(hz)),
done AS (SELECT cluster_id, SKU, ys[n_hist + 1:] AS preds, hz FROM rec WHERE step = len(hz)),
out AS (SELECT d.SKU, d.cluster_id, unnest(d.hz) AS h, unnest(d.preds) AS p FROM done d)
SELECT o.SKU, o.h.d AS Date, o.p AS Qty_predicted, o.h.a AS Qty_actuals, o.cluster_id, r.deployment_id
FROM out o JOIN reg r ON o.cluster_id = r.seg
