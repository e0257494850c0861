-- Clean panel rows joined to the registry row whose segment text is an integer equal to theirs.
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
reg AS (SELECT id, deployment_id, TRY_CAST(cluster_id AS INTEGER) AS seg FROM model_deployments
        WHERE regexp_full_match(cluster_id, '-?[0-9]+'))
SELECT p.SKU, p.Date, p.cluster_id, r.id, r.deployment_id
FROM panel p JOIN reg r ON p.cluster_id = r.seg
