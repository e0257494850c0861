-- Per modelled segment: history rows with a quantity, their mean, and how many lie further from it than the model's error.
WITH raw AS (
  SELECT * REPLACE (CASE WHEN isnan(Qty) THEN NULL ELSE Qty END AS Qty,
                    CASE WHEN isnan(actuals) THEN NULL ELSE actuals END AS actuals,
                    CASE WHEN isnan(RetailPrc) THEN NULL ELSE RetailPrc END AS RetailPrc)
  FROM demand_panel WHERE SKU IS NOT NULL AND Date IS NOT NULL),
uniq AS (SELECT DISTINCT * FROM raw),
sound AS (SELECT SKU, Date FROM uniq GROUP BY SKU, Date HAVING count(*) = 1),
reg AS (SELECT TRY_CAST(cluster_id AS INTEGER) AS cluster_id, deployment_id, validation_rmse
        FROM model_deployments WHERE regexp_full_match(cluster_id, '-?[0-9]+')),
rows AS (SELECT cluster_id, CASE WHEN Date < DATE '2018-10-01' THEN Qty END AS Qty
         FROM uniq SEMI JOIN sound USING (SKU, Date) WHERE cluster_id IS NOT NULL),
means AS (SELECT cluster_id, count(Qty) AS n_rows, avg(Qty) AS mean_qty FROM rows GROUP BY cluster_id)
SELECT r.cluster_id, g.deployment_id, m.n_rows, m.mean_qty,
       count(CASE WHEN abs(r.Qty - m.mean_qty) > g.validation_rmse THEN 1 END) AS n_outside
FROM rows r JOIN means m ON r.cluster_id = m.cluster_id JOIN reg g ON r.cluster_id = g.cluster_id
GROUP BY ALL
