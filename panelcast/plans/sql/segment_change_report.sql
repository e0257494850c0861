-- SKUs whose segment changes over time (clean panel).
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
panel AS (SELECT u.* FROM uniq u JOIN sound s ON u.SKU = s.SKU AND u.Date = s.Date),
seq AS (SELECT SKU, Date, cluster_id, lag(cluster_id) OVER (PARTITION BY SKU ORDER BY Date) AS prev
        FROM panel WHERE cluster_id IS NOT NULL)
SELECT SKU, count(DISTINCT cluster_id) AS n_segments,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> cluster_id) AS n_changes,
       min(Date) FILTER (WHERE prev IS NOT NULL AND prev <> cluster_id) AS first_change
FROM seq GROUP BY SKU HAVING count(*) FILTER (WHERE prev IS NOT NULL AND prev <> cluster_id) > 0
