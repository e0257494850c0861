-- Largest difference between the cumulative shares of learned and recent inputs, per segment and feature.
WITH learned AS (
  SELECT DISTINCT * FROM modelling_rows
  WHERE cluster_id IS NOT NULL AND Qty IS NOT NULL AND NOT isnan(Qty) AND Date < DATE '2018-10-01'),
raw AS (
  SELECT DISTINCT * REPLACE (CASE WHEN isnan(Qty) THEN NULL ELSE Qty END AS Qty,
                             CASE WHEN isnan(actuals) THEN NULL ELSE actuals END AS actuals,
                             CASE WHEN isnan(RetailPrc) THEN NULL ELSE RetailPrc END AS RetailPrc)
  FROM demand_panel WHERE SKU IS NOT NULL AND Date IS NOT NULL),
panel AS (SELECT * FROM raw QUALIFY count(*) OVER (PARTITION BY SKU, Date) = 1),
lags AS (
  SELECT *, lag(Qty, 3) OVER w AS lag_3, lag(Qty, 7) OVER w AS lag_7, lag(Qty, 14) OVER w AS lag_14, lag(Qty, 28) OVER w AS lag_28
  FROM panel WHERE cluster_id IS NOT NULL WINDOW w AS (PARTITION BY cluster_id, SKU ORDER BY Date)),
grid AS (
  SELECT *,
    avg(lag_3) OVER w3 AS rmean_3_3, avg(lag_7) OVER w3 AS rmean_7_3, avg(lag_14) OVER w3 AS rmean_14_3, avg(lag_28) OVER w3 AS rmean_28_3,
    avg(lag_3) OVER w7 AS rmean_3_7, avg(lag_7) OVER w7 AS rmean_7_7, avg(lag_14) OVER w7 AS rmean_14_7, avg(lag_28) OVER w7 AS rmean_28_7,
    avg(lag_3) OVER w14 AS rmean_3_14, avg(lag_7) OVER w14 AS rmean_7_14, avg(lag_14) OVER w14 AS rmean_14_14, avg(lag_28) OVER w14 AS rmean_28_14,
    avg(lag_3) OVER w28 AS rmean_3_28, avg(lag_7) OVER w28 AS rmean_7_28, avg(lag_14) OVER w28 AS rmean_14_28, avg(lag_28) OVER w28 AS rmean_28_28
  FROM lags
  WINDOW w3 AS (PARTITION BY cluster_id, SKU ORDER BY Date ROWS 2 PRECEDING), w7 AS (PARTITION BY cluster_id, SKU ORDER BY Date ROWS 6 PRECEDING),
         w14 AS (PARTITION BY cluster_id, SKU ORDER BY Date ROWS 13 PRECEDING), w28 AS (PARTITION BY cluster_id, SKU ORDER BY Date ROWS 27 PRECEDING)),
inputs AS (
  SELECT 0 AS side, cluster_id, CAST(COLUMNS('^(RetailPrc|OnAd|FrontPg|Display|on[A-Z].*|lag_.*|rmean_.*)$') AS DOUBLE) FROM learned
  UNION ALL BY NAME
  SELECT 1 AS side, cluster_id, CAST(COLUMNS('^(RetailPrc|OnAd|FrontPg|Display|on[A-Z].*|lag_.*|rmean_.*)$') AS DOUBLE) FROM grid
  WHERE Date BETWEEN DATE '2018-09-03' AND DATE '2018-09-30'),
long AS (
  SELECT side, cluster_id, feature, CASE WHEN isnan(value) THEN NULL ELSE round(value, 6) END AS value
  FROM inputs UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (side, cluster_id))))),
sizes AS (
  SELECT cluster_id, feature, count(*) FILTER (side = 0) AS r0, count(*) FILTER (side = 1) AS r1,
         count(value) FILTER (side = 0) AS n0, count(value) FILTER (side = 1) AS n1
  FROM long GROUP BY ALL HAVING r0 > 0 AND r1 > 0),
steps AS (
  SELECT cluster_id, feature, value, count(*) FILTER (side = 0) AS c0, count(*) FILTER (side = 1) AS c1
  FROM long WHERE value IS NOT NULL GROUP BY ALL),
running AS (
  SELECT cluster_id, feature, sum(c0) OVER w AS s0, sum(c1) OVER w AS s1
  FROM steps WINDOW w AS (PARTITION BY cluster_id, feature ORDER BY value))
SELECT z.cluster_id, z.feature, max(abs(s0 / nullif(n0, 0) - s1 / nullif(n1, 0))) AS ks,
       1 - any_value(n0) / any_value(r0) AS null_train, 1 - any_value(n1) / any_value(r1) AS null_recent
FROM sizes z LEFT JOIN running r ON z.cluster_id = r.cluster_id AND z.feature = r.feature
GROUP BY z.cluster_id, z.feature
