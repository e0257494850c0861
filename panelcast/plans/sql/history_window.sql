-- Stored rows from 59 days before to 28 days after the cutoff.
SELECT * FROM demand_panel WHERE Date BETWEEN DATE '2018-08-03' AND DATE '2018-10-29'
