-- Strict rolling means of each lag on the clean panel.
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
       CASE WHEN count(Qty) OVER (PARTITION BY cluster_id, SKU ORDER BY Date ROWS BETWEEN 5 PRECEDING AND 3 PRECEDING) = 3 THEN avg(Qty) OVER (PARTITION BY cluster_id, SKU ORDER BY Date ROWS BETWEEN 5 PRECEDING AND 3 PRECEDING) END AS rmean_3_3,
       CASE WHEN count(Qty) OVER (PARTITION BY cluster_id, SKU ORDER BY Date ROWS BETWEEN 9 PRECEDING AND 7 PRECEDING) = 3 THEN avg(Qty) OVER (PARTITION BY cluster_id, SKU ORDER BY Date ROWS BETWEEN 9 PRECEDING AND 7 PRECEDING) END AS rmean_7_3,
       CASE WHEN count(Qty) OVER (PARTITION BY cluster_id, SKU ORDER BY Date ROWS BETWEEN 16 PRECEDING AND 14 PRECEDING) = 3 THEN avg(Qty) OVER (PARTITION BY cluster_id, SKU ORDER BY Date ROWS BETWEEN 16 PRECEDING AND 14 PRECEDING) END AS rmean_14_3,
       CASE WHEN count(Qty) OVER (PARTITION BY cluster_id, SKU ORDER BY Date ROWS BETWEEN 30 PRECEDING AND 28 PRECEDING) = 3 THEN avg(Qty) OVER (PARTITION BY cluster_id, SKU ORDER BY Date ROWS BETWEEN 30 PRECEDING AND 28 PRECEDING) END AS rmean_28_3,
       CASE WHEN count(Qty) OVER (PARTITION BY cluster_id, SKU ORDER BY Date ROWS BETWEEN 9 PRECEDING AND 3 PRECEDING) = 7 THEN avg(Qty) OVER (PARTITION BY cluster_id, SKU ORDER BY Date ROWS BETWEEN 9 PRECEDING AND 3 PRECEDING) END AS rmean_3_7,
       CASE WHEN count(Qty) OVER (PARTITION BY cluster_id, SKU ORDER BY Date ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING) = 7 THEN avg(Qty) OVER (PARTITION BY cluster_id, SKU ORDER BY Date ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING) END AS rmean_7_7,
       CASE WHEN count(Qty) OVER (PARTITION BY cluster_id, SKU ORDER BY Date ROWS BETWEEN 20 PRECEDING AND 14 PRECEDING) = 7 THEN avg(Qty) OVER (PARTITION BY cluster_id, SKU ORDER BY Date ROWS BETWEEN 20 PRECEDING AND 14 PRECEDING) END AS rmean_14_7,
       CASE WHEN count(Qty) OVER (PARTITION BY cluster_id, SKU ORDER BY Date ROWS BETWEEN 34 PRECEDING AND 28 PRECEDING) = 7 THEN avg(Qty) OVER (PARTITION BY cluster_id, SKU ORDER BY Date ROWS BETWEEN 34 PRECEDING AND 28 PRECEDING) END AS rmean_28_7,
       CASE WHEN count(Qty) OVER (PARTITION BY cluster_id, SKU ORDER BY Date ROWS BETWEEN 16 PRECEDING AND 3 PRECEDING) = 14 THEN avg(Qty) OVER (PARTITION BY cluster_id, SKU ORDER BY Date ROWS BETWEEN 16 PRECEDING AND 3 PRECEDING) END AS rmean_3_14,
       CASE WHEN count(Qty) OVER (PARTITION BY cluster_id, SKU ORDER BY Date ROWS BETWEEN 20 PRECEDING AND 7 PRECEDING) = 14 THEN avg(Qty) OVER (PARTITION BY cluster_id, SKU ORDER BY Date ROWS BETWEEN 20 PRECEDING AND 7 PRECEDING) END AS rmean_7_14,
       CASE WHEN count(Qty) OVER (PARTITION BY cluster_id, SKU ORDER BY Date ROWS BETWEEN 27 PRECEDING AND 14 PRECEDING) = 14 THEN avg(Qty) OVER (PARTITION BY cluster_id, SKU ORDER BY Date ROWS BETWEEN 27 PRECEDING AND 14 PRECEDING) END AS rmean_14_14,
       CASE WHEN count(Qty) OVER (PARTITION BY cluster_id, SKU ORDER BY Date ROWS BETWEEN 41 PRECEDING AND 28 PRECEDING) = 14 THEN avg(Qty) OVER (PARTITION BY cluster_id, SKU ORDER BY Date ROWS BETWEEN 41 PRECEDING AND 28 PRECEDING) END AS rmean_28_14,
       CASE WHEN count(Qty) OVER (PARTITION BY cluster_id, SKU ORDER BY Date ROWS BETWEEN 30 PRECEDING AND 3 PRECEDING) = 28 THEN avg(Qty) OVER (PARTITION BY cluster_id, SKU ORDER BY Date ROWS BETWEEN 30 PRECEDING AND 3 PRECEDING) END AS rmean_3_28,
       CASE WHEN count(Qty) OVER (PARTITION BY cluster_id, SKU ORDER BY Date ROWS BETWEEN 34 PRECEDING AND 7 PRECEDING) = 28 THEN avg(Qty) OVER (PARTITION BY cluster_id, SKU ORDER BY Date ROWS BETWEEN 34 PRECEDING AND 7 PRECEDING) END AS rmean_7_28,
       CASE WHEN count(Qty) OVER (PARTITION BY cluster_id, SKU ORDER BY Date ROWS BETWEEN 41 PRECEDING AND 14 PRECEDING) = 28 THEN avg(Qty) OVER (PARTITION BY cluster_id, SKU ORDER BY Date ROWS BETWEEN 41 PRECEDING AND 14 PRECEDING) END AS rmean_14_28,
       CASE WHEN count(Qty) OVER (PARTITION BY cluster_id, SKU ORDER BY Date ROWS BETWEEN 55 PRECEDING AND 28 PRECEDING) = 28 THEN avg(Qty) OVER (PARTITION BY cluster_id, SKU ORDER BY Date ROWS BETWEEN 55 PRECEDING AND 28 PRECEDING) END AS rmean_28_28
FROM panel WHERE cluster_id IS NOT NULL
