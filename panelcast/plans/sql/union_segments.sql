-- Stored rows with a segment: the union of all per-segment parts.
SELECT * FROM demand_panel WHERE cluster_id IS NOT NULL
