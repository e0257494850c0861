-- Stored rows on the 28 forecast dates.
SELECT * FROM demand_panel WHERE Date BETWEEN DATE '2018-10-01' AND DATE '2018-10-28'
