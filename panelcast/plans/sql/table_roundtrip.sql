-- Modelling rows as stored.
SELECT * FROM modelling_rows
