-- The registry row with the smallest integer segment.
WITH reg AS (SELECT id, project_id, deployment_id, url, TRY_CAST(cluster_id AS INTEGER) AS cluster_id
             FROM model_deployments WHERE regexp_full_match(cluster_id, '-?[0-9]+'))
SELECT * FROM reg WHERE cluster_id = (SELECT min(cluster_id) FROM reg)
