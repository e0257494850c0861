-- The 20 lag and partial rolling-mean features on every clean panel row with a segment.
WITH raw AS (
  SELECT SKU, Item, Store, Cat, Date,
         CASE WHEN isnan(Qty) THEN NULL ELSE Qty END AS Qty,
         CASE WHEN isnan(actuals) THEN NULL ELSE actuals END AS actuals,
         cluster_id,
         CASE WHEN isnan(RetailPrc) THEN NULL ELSE RetailPrc END AS RetailPrc,
         OnAd, FrontPg, Display, onD5X, onBXG, onMega, onMB, onDC, onFFD
  FROM demand_panel WHERE SKU IS NOT NULL AND Date IS NOT NULL),
uniq AS (SELECT DISTINCT * FROM raw),
sound AS (SELECT SKU, Date FROM uniq GROUP BY SKU, Date HAVING count(*) = 1),
panel AS (SELECT u.* FROM uniq u JOIN sound s ON u.SKU = s.SKU AND u.Date = s.Date)
SELECT SKU, Item, Store, Cat, Date, Qty, actuals, cluster_id, RetailPrc, OnAd, FrontPg, Display, onD5X, onBXG, onMega, onMB, onDC, onFFD,
       CAST(lag(Qty, 3) OVER (PARTITION BY cluster_id, SKU ORDER BY Date) AS DOUBLE) AS lag_3,
       CAST(lag(Qty, 7) OVER (PARTITION BY cluster_id, SKU ORDER BY Date) AS DOUBLE) AS lag_7,
       CAST(lag(Qty, 14) OVER (PARTITION BY cluster_id, SKU ORDER BY Date) AS DOUBLE) AS lag_14,
       CAST(lag(Qty, 28) OVER (PARTITION BY cluster_id, SKU ORDER BY Date) AS DOUBLE) AS lag_28,
       avg(Qty) OVER (PARTITION BY cluster_id, SKU ORDER BY Date ROWS BETWEEN 5 PRECEDING AND 3 PRECEDING) AS rmean_3_3,
       avg(Qty) OVER (PARTITION BY cluster_id, SKU ORDER BY Date ROWS BETWEEN 9 PRECEDING AND 7 PRECEDING) AS rmean_7_3,
       avg(Qty) OVER (PARTITION BY cluster_id, SKU ORDER BY Date ROWS BETWEEN 16 PRECEDING AND 14 PRECEDING) AS rmean_14_3,
       avg(Qty) OVER (PARTITION BY cluster_id, SKU ORDER BY Date ROWS BETWEEN 30 PRECEDING AND 28 PRECEDING) AS rmean_28_3,
       avg(Qty) OVER (PARTITION BY cluster_id, SKU ORDER BY Date ROWS BETWEEN 9 PRECEDING AND 3 PRECEDING) AS rmean_3_7,
       avg(Qty) OVER (PARTITION BY cluster_id, SKU ORDER BY Date ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING) AS rmean_7_7,
       avg(Qty) OVER (PARTITION BY cluster_id, SKU ORDER BY Date ROWS BETWEEN 20 PRECEDING AND 14 PRECEDING) AS rmean_14_7,
       avg(Qty) OVER (PARTITION BY cluster_id, SKU ORDER BY Date ROWS BETWEEN 34 PRECEDING AND 28 PRECEDING) AS rmean_28_7,
       avg(Qty) OVER (PARTITION BY cluster_id, SKU ORDER BY Date ROWS BETWEEN 16 PRECEDING AND 3 PRECEDING) AS rmean_3_14,
       avg(Qty) OVER (PARTITION BY cluster_id, SKU ORDER BY Date ROWS BETWEEN 20 PRECEDING AND 7 PRECEDING) AS rmean_7_14,
       avg(Qty) OVER (PARTITION BY cluster_id, SKU ORDER BY Date ROWS BETWEEN 27 PRECEDING AND 14 PRECEDING) AS rmean_14_14,
       avg(Qty) OVER (PARTITION BY cluster_id, SKU ORDER BY Date ROWS BETWEEN 41 PRECEDING AND 28 PRECEDING) AS rmean_28_14,
       avg(Qty) OVER (PARTITION BY cluster_id, SKU ORDER BY Date ROWS BETWEEN 30 PRECEDING AND 3 PRECEDING) AS rmean_3_28,
       avg(Qty) OVER (PARTITION BY cluster_id, SKU ORDER BY Date ROWS BETWEEN 34 PRECEDING AND 7 PRECEDING) AS rmean_7_28,
       avg(Qty) OVER (PARTITION BY cluster_id, SKU ORDER BY Date ROWS BETWEEN 41 PRECEDING AND 14 PRECEDING) AS rmean_14_28,
       avg(Qty) OVER (PARTITION BY cluster_id, SKU ORDER BY Date ROWS BETWEEN 55 PRECEDING AND 28 PRECEDING) AS rmean_28_28
FROM panel WHERE cluster_id IS NOT NULL
