-- Registry rows breaking a rule, one row per rule broken.
WITH r AS (SELECT id, cluster_id, features, weights, impute,
                  CASE WHEN regexp_full_match(cluster_id, '-?[0-9]+') THEN TRY_CAST(cluster_id AS INTEGER) END AS seg
           FROM model_deployments),
dups AS (SELECT seg, count(*) AS n FROM r WHERE seg IS NOT NULL GROUP BY seg)
SELECT id, cluster_id, 'bad_segment' AS reason FROM r WHERE seg IS NULL
UNION ALL
SELECT id, cluster_id, 'duplicate_segment' FROM r JOIN dups USING (seg) WHERE n > 1
UNION ALL
SELECT id, cluster_id, 'misaligned' FROM r
WHERE features IS NULL OR weights IS NULL OR impute IS NULL
   OR len(features) <> len(weights) OR len(features) <> len(impute)
UNION ALL
SELECT id, cluster_id, 'bad_feature' FROM r
WHERE len(list_filter(coalesce(features, []), lambda f: f IS NULL OR NOT list_contains(['lag_3', 'lag_7', 'lag_14', 'lag_28', 'rmean_3_3', 'rmean_7_3', 'rmean_14_3', 'rmean_28_3', 'rmean_3_7', 'rmean_7_7', 'rmean_14_7', 'rmean_28_7', 'rmean_3_14', 'rmean_7_14', 'rmean_14_14', 'rmean_28_14', 'rmean_3_28', 'rmean_7_28', 'rmean_14_28', 'rmean_28_28', 'SKU', 'Item', 'Store', 'Cat', 'Date', 'Qty', 'actuals', 'cluster_id', 'RetailPrc', 'OnAd', 'FrontPg', 'Display', 'onD5X', 'onBXG', 'onMega', 'onMB', 'onDC', 'onFFD'], f))) > 0
