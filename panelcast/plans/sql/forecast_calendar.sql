-- Forecast dates from the winning first_date and horizon settings.
WITH win AS (SELECT key, arg_max(value, seq) AS value FROM run_settings GROUP BY key),
first AS (SELECT CAST(value AS DATE) AS d FROM win WHERE key = 'first_date'),
h AS (SELECT CAST(value AS INTEGER) AS n FROM win WHERE key = 'horizon')
SELECT CAST(s AS INTEGER) AS step, CAST(first.d + (s - 1) * INTERVAL 1 DAY AS DATE) AS Date,
       strftime(first.d + (s - 1) * INTERVAL 1 DAY, '%Y-%m-%d') AS date_text
FROM first, h, range(1, h.n + 1) t(s)
