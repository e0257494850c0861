-- Distinct non-null segments of the modelling rows.
SELECT DISTINCT cluster_id FROM modelling_rows WHERE cluster_id IS NOT NULL
