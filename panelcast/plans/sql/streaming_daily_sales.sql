-- Daily totals of lines that arrived within 48 hours after their sale day, replays once.
WITH lines AS (SELECT DISTINCT * FROM pos_lines),
days AS (SELECT SKU, CAST(timezone('UTC', sold_at) AS DATE) AS Date, Store, qty, unit_price, arrived_at,
                timezone('UTC', arrived_at) < CAST(CAST(timezone('UTC', sold_at) AS DATE) + INTERVAL 1 DAY AS TIMESTAMP)
                                              + INTERVAL 48 HOUR AS timely
         FROM lines)
SELECT SKU, Date, sum(qty) AS qty, count(*) AS n_lines FROM days WHERE timely GROUP BY SKU, Date
