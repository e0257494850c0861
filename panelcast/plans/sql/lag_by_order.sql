-- Lags by delivery number within (segment, SKU); a row delivered twice under one number counts once.
WITH rows AS (
  SELECT DISTINCT row_no, SKU, Date, CASE WHEN isnan(Qty) THEN NULL ELSE Qty END AS Qty, cluster_id
  FROM delivered_rows)
SELECT SKU, Date, cluster_id, row_no, Qty,
       lag(Qty, 3) OVER w AS lag_3, lag(Qty, 7) OVER w AS lag_7, lag(Qty, 14) OVER w AS lag_14, lag(Qty, 28) OVER w AS lag_28
FROM rows WHERE cluster_id IS NOT NULL
WINDOW w AS (PARTITION BY cluster_id, SKU ORDER BY row_no)
