-- Every registry row once per storage format, unchanged.
SELECT f.format, m.* FROM model_deployments m, (VALUES ('parquet'), ('orc'), ('json')) f(format)
