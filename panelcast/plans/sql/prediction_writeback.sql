-- The service's predictions for 2018-10-01 written into the clean panel's target (null when missing).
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
bodies AS (SELECT file_id, deployment_ref,
                   list_filter(list_transform(string_split(regexp_replace(body, '^\x{FEFF}', ''), chr(10)),
                                              lambda l: regexp_replace(l, '\r$', '')),
                               lambda l: trim(l) <> '') AS lines
            FROM prediction_files),
headed AS (SELECT file_id, deployment_ref, lines,
                  list_transform(string_split(lines[1], ','), lambda f: trim(f, '"')) AS names
           FROM bodies),
data AS (SELECT file_id, deployment_ref, names, unnest(lines[2:]) AS line FROM headed),
fields AS (SELECT file_id, deployment_ref,
                  list_position(names, 'SKU') AS p_sku, list_position(names, 'Date') AS p_date,
                  list_position(names, 'Qty_PREDICTION') AS p_qty,
                  list_transform(string_split(line, ','), lambda f: CASE WHEN f LIKE '"%"' THEN f[2:-2] ELSE f END) AS f
           FROM data),
typed AS (SELECT file_id, deployment_ref, f[p_sku] AS SKU, TRY_CAST(f[p_date] AS DATE) AS Date, f[p_qty] AS q,
                 len(f) = 3 AND p_sku IS NOT NULL AND p_date IS NOT NULL AND p_qty IS NOT NULL AS shape_ok
          FROM fields),
parsed AS (SELECT file_id, deployment_ref, SKU, Date,
                  CASE WHEN q IN ('', 'NaN') THEN NULL ELSE TRY_CAST(q AS DOUBLE) END AS Qty_PREDICTION
           FROM typed
           WHERE shape_ok AND SKU IS NOT NULL AND SKU <> '' AND Date IS NOT NULL
             AND (q IN ('', 'NaN') OR TRY_CAST(q AS DOUBLE) IS NOT NULL)),
latest AS (SELECT SKU, Date, arg_max(Qty_PREDICTION, file_id) AS Qty_PREDICTION FROM parsed GROUP BY SKU, Date)
SELECT p.SKU, p.Item, p.Store, p.Cat, p.Date, CASE WHEN p.Date = DATE '2018-10-01' THEN l.Qty_PREDICTION ELSE p.Qty END AS Qty, p.actuals, p.cluster_id, p.RetailPrc, p.OnAd, p.FrontPg, p.Display, p.onD5X, p.onBXG, p.onMega, p.onMB, p.onDC, p.onFFD
FROM panel p LEFT JOIN latest l ON l.SKU = p.SKU AND l.Date = p.Date AND p.Date = DATE '2018-10-01'
