-- Panel actuals replaced by point-of-sale daily totals on the 28 forecast dates; new keys inserted.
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
lines AS (SELECT DISTINCT * FROM pos_lines),
daily AS (SELECT SKU, CAST(timezone('UTC', sold_at) AS DATE) AS Date, sum(qty) AS qty FROM lines GROUP BY 1, 2),
upd AS (SELECT * FROM daily WHERE Date BETWEEN DATE '2018-10-01' AND DATE '2018-10-28')
SELECT coalesce(p.SKU, u.SKU) AS SKU, coalesce(p.Date, u.Date) AS Date, coalesce(u.qty, p.actuals) AS actuals,
       p.Qty, p.cluster_id
FROM panel p FULL OUTER JOIN upd u ON p.SKU = u.SKU AND p.Date = u.Date
