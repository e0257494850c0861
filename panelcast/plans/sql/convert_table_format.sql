-- Panel rows as stored.
SELECT * FROM demand_panel
