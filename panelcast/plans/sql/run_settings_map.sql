-- One map from every exact key to the value of its highest seq.
WITH win AS (SELECT key, arg_max(value, seq) AS value FROM run_settings GROUP BY key)
SELECT map_from_entries(list({'k': key, 'v': value})) AS settings FROM win
