-- Per SKU: history span, rows and missing days (clean panel, before the cutoff).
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
SELECT SKU, min(Date) AS first_date, max(Date) AS last_date, count(*) AS n_rows,
       CAST(date_diff('day', min(Date), max(Date)) + 1 - count(*) AS BIGINT) AS n_missing
FROM panel WHERE Date < DATE '2018-10-01' GROUP BY SKU
