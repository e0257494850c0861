-- Daily point-of-sale totals per SKU, replayed lines counted once.
WITH lines AS (SELECT DISTINCT * FROM pos_lines)
SELECT SKU, CAST(timezone('UTC', sold_at) AS DATE) AS Date, sum(qty) AS qty, count(*) AS n_lines,
       sum(qty * unit_price) AS revenue
FROM lines GROUP BY 1, 2
