-- Per distinct panel segment, its registered model (nulls when it has none).
WITH reg AS (SELECT TRY_CAST(cluster_id AS INTEGER) AS seg, id, deployment_id, intercept, features, weights, impute
        FROM model_deployments WHERE regexp_full_match(cluster_id, '-?[0-9]+')),
segs AS (SELECT DISTINCT cluster_id FROM demand_panel WHERE cluster_id IS NOT NULL)
SELECT s.cluster_id, r.deployment_id, m.model_type, r.intercept, r.features, r.weights, m.feature_spec.mode AS mode
FROM segs s LEFT JOIN reg r ON r.seg = s.cluster_id LEFT JOIN model_deployments m ON m.id = r.id
