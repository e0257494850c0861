-- Run labels split into name, segment text, integer segment and run time.
SELECT id,
       CASE WHEN strpos(project_name, ' cluster: ') > 0 THEN string_split(project_name, ' cluster: ')[1] END AS name,
       nullif(split_part(project_name, ' ', 3), '') AS segment_text,
       CASE WHEN regexp_full_match(split_part(project_name, ' ', 3), '-?[0-9]+')
            THEN TRY_CAST(split_part(project_name, ' ', 3) AS INTEGER) END AS segment,
       try_strptime(nullif(regexp_extract(project_name, 'Time: (.*)$', 1), ''), '%y-%m-%d %H:%M:%S') AS run_time
FROM model_deployments
