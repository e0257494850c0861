-- Stored rows of segment 0.
SELECT * FROM demand_panel WHERE cluster_id = 0
